"""Build name lookup tables. Feeds are denormalized and repeat names on every row, sometimes inconsistently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.keys import all_not_null
from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize

# Maps the prefix of each id/name column pair in the game table to its entity type.
_ENTITY_TYPE_BY_PREFIX = {"awayteam": "team", "hometeam": "team", "venue": "venue"}


def team_and_venue_names(game: DataFrame) -> DataFrame:
    """Return the name history of each team and venue. The current name is the latest, with ties broken by frequency."""
    entity_structs = (
        F.struct(
            F.lit(entity_type).alias("entity"),
            F.col(f"{prefix}id").alias("entity_id"),
            F.col(f"{prefix}name").alias("entity_name"),
        )
        for prefix, entity_type in _ENTITY_TYPE_BY_PREFIX.items()
    )
    name_stats = materialize(
        game.select("officialdate", F.inline(F.array(*entity_structs)))
        .where(all_not_null(["entity_id", "entity_name", "officialdate"]))
        .groupBy("entity", "entity_id", "entity_name")
        .agg(
            F.count("*").alias("mentions"),
            F.min("officialdate").alias("first_date"),
            F.max("officialdate").alias("last_date"),
        )
    )
    sort_key = F.struct(-F.unix_date("last_date"), -F.col("mentions"), "entity_name")
    current_names = name_stats.groupBy("entity", "entity_id").agg(
        F.min_by("entity_name", sort_key).alias("current_name")
    )
    return lookup_join(name_stats, current_names, ["entity", "entity_id"]).select(
        *name_stats.columns,
        (F.col("entity_name") == F.col("current_name")).alias("is_current"),
    )


def runner_directory(runner_play: DataFrame) -> DataFrame:
    """Return each runner id's most frequent name, spelling count, and the number of other ids sharing that name."""
    # Grouping sets count plays by spelling and by game in one shuffle, without collecting any runner's rows.
    play_counts = runner_play.groupingSets(
        [["runnerid", "runnerfullname"], ["runnerid", "gamepk"]],
        "runnerid",
        "runnerfullname",
        "gamepk",
    ).agg(F.count("*").alias("lines"))
    name = F.col("runnerfullname")
    runners = materialize(
        play_counts.groupBy("runnerid").agg(
            F.min_by(
                name, F.when(name.isNotNull(), F.struct(-F.col("lines"), name))
            ).alias("usual_name"),
            F.count(name).alias("spellings"),
            F.sum(F.when(F.col("gamepk").isNotNull(), F.col("lines"))).alias("plays"),
            F.count("gamepk").alias("games"),
        )
    )
    named_runners = runners.where(F.col("usual_name").isNotNull())
    duplicate_name_counts = named_runners.groupBy("usual_name").agg(
        (F.count("*") - 1).alias("namesakes")
    )
    return lookup_join(runners, duplicate_name_counts, ["usual_name"], "left").select(
        "runnerid",
        "usual_name",
        "spellings",
        F.zeroifnull("namesakes").alias("namesakes"),
        "plays",
        "games",
    )
