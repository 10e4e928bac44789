"""Elo ratings, updated at the end of every week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.teams import played_team_games
from scorebook.operators.frames import concat_frames
from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 8.0
ELO_SCALE = 400.0


def weekly_elo_ratings(game: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every Monday-to-Sunday week in which it played.

    Expected scores use the start-of-week ratings, so the order of games within a week doesn't matter.
    A win scores 1 and a tie 0.5. Each week is one distributed step; only the list of weeks is collected to the driver.
    """
    matchups = (
        played_team_games(game.where(F.col("officialdate").isNotNull()))
        .groupBy(
            F.date_sub("officialdate", F.weekday("officialdate")).alias("week_start"),
            "team_id",
            "opponent_id",
        )
        .agg(
            F.count("*").alias("games"),
            F.sum((F.signum("margin") + 1) / 2).alias("results"),
        )
    )
    matchups = materialize(matchups.sortWithinPartitions("week_start"), "pairings")
    ratings = materialize(
        matchups.select("team_id")
        .distinct()
        .withColumn("rating", F.lit(INITIAL_RATING))
    )
    expected_score = 1 / (
        1 + 10 ** ((F.col("opponent_rating") - F.col("rating")) / ELO_SCALE)
    )
    rating_delta = K_FACTOR * (F.col("results") - F.col("games") * expected_score)
    history = [matchups.withColumn("rating", F.lit(INITIAL_RATING)).limit(0)]
    for (week_start,) in sorted(matchups.select("week_start").distinct().collect()):
        week_df = matchups.where(F.col("week_start") == week_start)
        week_df = lookup_join(
            week_df, ratings.toDF("opponent_id", "opponent_rating"), ["opponent_id"]
        )
        week_df = lookup_join(week_df, ratings, ["team_id"])
        team_deltas = week_df.groupBy("team_id").agg(
            F.sum("games").alias("games"), F.sum(rating_delta).alias("gain")
        )
        updated_ratings = materialize(
            ratings.join(team_deltas, "team_id", "left").withColumn(
                "rating", F.col("rating") + F.zeroifnull("gain")
            )
        )
        history.append(
            updated_ratings.where(F.col("games") > 0).withColumn(
                "week_start", F.lit(week_start)
            )
        )
        ratings = updated_ratings.select("team_id", "rating")
    return concat_frames(
        [
            week_df.select("team_id", "week_start", "games", "rating")
            for week_df in history
        ]
    )
