"""Load reconciliation: report the outcome for every raw row and game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.keys import all_not_null
from scorebook.operators.frames import concat_labelled
from scorebook.plans.season import Season
from scorebook.schemas import GAME, LINESCORE, RUNNER_PLAY, TABLES, TableSpec


def load_counts(season: Season) -> DataFrame:
    """Count raw rows and games per table by outcome: ``loaded`` or a rejection reason."""

    def make_outcome(outcome: Column, row_count: Column) -> Column:
        return F.struct(outcome.alias("outcome"), row_count.alias("lines"))

    total_rows = F.col("delivered")
    keyed_rows = F.col("keyed")
    distinct_keys = F.col("keys")
    accepted = F.array(
        make_outcome(F.lit("null_key"), total_rows - keyed_rows),
        make_outcome(F.lit("repeated_key"), keyed_rows - distinct_keys),
        make_outcome(F.lit("loaded"), distinct_keys),
    )
    counts = F.when(F.col("refusal").isNull(), accepted).otherwise(
        F.array(make_outcome(F.col("refusal"), total_rows))
    )
    return (
        _snapshots_with_rejection_reason(season)
        .select("table_name", "gamepk", F.inline(counts))
        .where(F.col("lines") > 0)
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("lines").alias("row_count"), F.count_distinct("gamepk").alias("games")
        )
    )


def skipped_games(season: Season) -> DataFrame:
    """Return the games with no line score or no plays loaded, and the unknown games referenced by orphan rows."""

    def summarize_table(spec: TableSpec) -> Column:
        in_table = F.col("table_name") == spec.name
        rejection_reason = F.col("refusal")
        reason = (
            F.when(
                F.count_if(in_table & (rejection_reason == "no_game")) > 0, "unlisted"
            )
            .when(F.count("latest") == 0, None)
            .when(F.count_if(in_table) == 0, "no_rows")
            .when(
                F.count_if(in_table & (rejection_reason == "team_count")) > 0,
                "team_count",
            )
            .when(
                F.count_if(in_table & rejection_reason.isNull()) == 0, "other_snapshot"
            )
            .when(
                F.count_if(in_table & rejection_reason.isNull() & (F.col("keyed") > 0))
                == 0,
                "null_key",
            )
        )
        raw_count = F.zeroifnull(F.sum(F.when(in_table, F.col("delivered"))))
        return F.struct(
            F.lit(spec.name).alias("table_name"),
            reason.alias("reason"),
            raw_count.alias("raw_rows"),
        )

    return (
        _snapshots_with_rejection_reason(season)
        .where(F.col("gamepk").isNotNull())
        .groupBy("gamepk")
        .agg(
            F.array(summarize_table(LINESCORE), summarize_table(RUNNER_PLAY)).alias(
                "verdicts"
            )
        )
        .select("gamepk", F.inline("verdicts"))
        .where(F.col("reason").isNotNull())
        .select("table_name", "gamepk", "reason", "raw_rows")
    )


def _snapshots_with_rejection_reason(season: Season) -> DataFrame:
    """Return one row per table, game and snapshot, with the reason in ``refusal`` if the builder rejects the snapshot.

    Each raw table is scanned once, and a game's window partition holds at most three rows per calendar day.
    """
    counts = concat_labelled(
        "table_name",
        {
            spec.name: _count_rows_and_keys(season.raw(spec.source), spec)
            for spec in TABLES
        },
    )
    latest = F.max(F.when(F.col("table_name") == GAME.name, F.col("snapshot"))).over(
        Window.partitionBy("gamepk")
    )
    rejection_reason = (
        F.when(F.col("gamepk").isNull() | F.col("latest").isNull(), "no_game")
        .when(F.col("snapshot") != F.col("latest"), "other_snapshot")
        .when(~F.col("two_teams"), "team_count")
    )
    return counts.withColumn("latest", latest).withColumn("refusal", rejection_reason)


def _count_rows_and_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows (``delivered``), rows with non-null keys (``keyed``) and distinct ``keys`` per game and snapshot."""
    key_count = (
        F.lit(1).cast("long") if spec is GAME else F.count_distinct(*spec.key[1:])
    )
    aggs = [
        F.count("*").alias("delivered"),
        F.count_if(all_not_null(spec.key)).alias("keyed"),
        key_count.alias("keys"),
    ]
    if spec is LINESCORE:
        team = F.col("battingteamid")
        aggs.append(
            ((F.count_distinct(team) == 2) & (F.count_if(team.isNull()) == 0)).alias(
                "two_teams"
            )
        )
    return df.groupBy("gamepk", "snapshot").agg(*aggs)
