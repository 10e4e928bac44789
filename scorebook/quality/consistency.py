"""Cross-table consistency checks for each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.bases import BASE_ORDER, is_run, normalize_base
from scorebook.functions.keys import any_of, all_not_null
from scorebook.functions.scores import total_runs

BASE_COLUMNS = ("start_text", "end_text", "outbase")


def reconcile_scores(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Return the games whose final score does not match the run totals in ``linescore`` or ``runner_play``.

    A table with no rows for a game does not count as a mismatch.
    """
    linescore_totals = linescore.groupBy("gamepk").agg(
        *(
            F.zeroifnull(F.sum(F.when(F.col("half") == half, F.col("runs")))).alias(
                name
            )
            for half, name in enumerate(["line_away", "line_home"])
        )
    )
    runner_totals = runner_play.groupBy("gamepk").agg(
        F.count_if(is_run(F.col("endbase"), F.col("is_out"))).alias("runner_runs")
    )
    return (
        game.select("gamepk", "awayteamscore", "hometeamscore")
        .where(all_not_null(["awayteamscore", "hometeamscore"]))
        .join(linescore_totals, "gamepk", "left")
        .join(runner_totals, "gamepk", "left")
        .where(
            (F.col("line_away") != F.col("awayteamscore"))
            | (F.col("line_home") != F.col("hometeamscore"))
            | (F.col("runner_runs") != total_runs())
        )
    )


def check_inning_sequence(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """Return the games with unreliable running totals: sequence gaps, the wrong batting team, or null runs mid-game."""
    inning_window = Window.partitionBy("gamepk").orderBy("inning", "half")
    half_inning_number = 2 * F.col("inning").cast("long") + F.col("half") - 1
    expected_team = F.when(F.col("half") == 0, F.col("awayteamid")).otherwise(
        F.col("hometeamid")
    )
    violations = {
        "breaks": half_inning_number
        != F.lag(half_inning_number, default=0).over(inning_window) + 1,
        "wrong_team": F.col("battingteamid") != expected_team,
        "early_blanks": F.col("runs").isNull()
        & F.lead("inning").over(inning_window).isNotNull(),
    }
    return (
        linescore.join(game.select("gamepk", "awayteamid", "hometeamid"), "gamepk")
        .withColumns(violations)
        .groupBy("gamepk")
        .agg(*(F.count_if(name).alias(name) for name in violations))
        .where(any_of(F.col(name) > 0 for name in violations))
    )


def audit_base_spellings(raw_runners: DataFrame) -> DataFrame:
    """List every base spelling in the raw data with its normalized value, to help detect new spellings."""
    return (
        raw_runners.groupBy(*BASE_COLUMNS, "snapshot")
        .agg(F.count("*").alias("lines"))
        .unpivot(["snapshot", "lines"], list(BASE_COLUMNS), "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(
            F.sum("lines").alias("row_count"), F.min("snapshot").alias("first_snapshot")
        )
        .withColumn("normalized", normalize_base(F.col("raw_value")))
        .withColumn("is_known", F.col("normalized").isin(*BASE_ORDER))
        .select(
            "column_name",
            "raw_value",
            "normalized",
            "is_known",
            "row_count",
            "first_snapshot",
        )
    )
