"""Build the six standard reports from stored tables and publish them in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import concat_labelled
from scorebook.operators.running import with_running_totals
from scorebook.reports import runners, wins
from scorebook.schemas import TABLES
from scorebook.session import run_together
from scorebook.sources.target import Target, register_views
from scorebook.sources.warehouse import Overwrite, Warehouse
from scorebook.workspace import materialize

# The subject id, subject name and primary metric columns of each report.
_SUMMARY_COLUMNS = {
    "top_teams_by_wins": ("team_id", "team", "wins"),
    "stolen_base_leaders": ("runnerid", "runnerfullname", "stolen_bases"),
    "extra_base_leaders": ("runnerid", "runnerfullname", "extra_bases_taken"),
    "largest_comeback": ("team_id", "team_name", "max_deficit"),
    "comeback_win_leaders": ("team_id", "team_name", "come_from_behind_wins"),
    "aggressive_runners": ("runnerid", "runnerfullname", "aggressive_run_percentage"),
}


def standard_reports(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> dict[str, DataFrame]:
    """Return the six reports by name, with default thresholds and limits. The two large tables are scanned once."""
    # Keep gamepk for steals, since the stolen base report only counts regular-season games.
    steal_gamepk = F.when(
        runners.counter_conditions()["successful_stolen_bases"], F.col("gamepk")
    )
    shared_dfs = {
        "tallies": runners.runner_counters(
            runner_play.withColumn("gamepk", steal_gamepk),
            [*runners.RUNNER_KEY, "gamepk"],
        ),
        "comebacks": wins.filter_comebacks(wins.winner_deficits(game, linescore)),
    }
    counters, comebacks = run_together(
        game.sparkSession, lambda name: materialize(shared_dfs[name], name), shared_dfs
    ).values()

    def sum_by_runner(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in (*runners.counter_conditions(), "total_plays")
        )
        return df.groupBy(*runners.RUNNER_KEY).agg(*sums)

    steals = runners.join_plays_to_games(
        counters.where(F.col("gamepk").isNotNull()), wins.filter_game_type(game)
    )
    return {
        "top_teams_by_wins": wins.top_teams_by_wins(game),
        "stolen_base_leaders": runners.rank_by_steals(sum_by_runner(steals)),
        "extra_base_leaders": runners.rank_by_extra_bases(sum_by_runner(counters)),
        "largest_comeback": wins.rank_by_deficit(comebacks),
        "comeback_win_leaders": wins.rank_by_comebacks(comebacks),
        "aggressive_runners": runners.rank_by_aggressiveness(sum_by_runner(counters)),
    }


def publish_reports(tables: Target, output_dir: str) -> Warehouse:
    """Write each report to its own directory in a single commit, and register the three tables as SQL views.

    Files don't preserve row order, so each report gets a ``row_order`` column to sort by.
    """
    register_views(tables, TABLES)
    reports = standard_reports(*(tables.scan_table(spec.name) for spec in TABLES))
    warehouse = Warehouse(tables.spark, output_dir)
    row_order = F.monotonically_increasing_id()
    warehouse.commit(
        *(
            Overwrite(name, df.withColumn("row_order", row_order))
            for name, df in reports.items()
        )
    )
    return warehouse


def read_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the published reports by name, each in its original row order."""
    return {
        report: warehouse.scan_table(report).orderBy("row_order").drop("row_order")
        for report in _SUMMARY_COLUMNS
    }


def summarize_reports(warehouse: Warehouse) -> DataFrame:
    """Union all published reports into one table: ``(report, place, subject_id, subject_name, amount)``."""
    summaries = {
        report: warehouse.scan_table(report).select(
            "row_order",
            F.col(id_col).alias("subject_id"),
            F.col(name_col).alias("subject_name"),
            F.col(metric_col).cast("double").alias("amount"),
        )
        for report, (id_col, name_col, metric_col) in _SUMMARY_COLUMNS.items()
    }
    ranked = with_running_totals(
        concat_labelled("report", summaries),
        ["report"],
        ["row_order"],
        {"place": F.lit(1)},
    )
    return ranked.select(
        "report", F.col("place").cast("int"), "subject_id", "subject_name", "amount"
    )
