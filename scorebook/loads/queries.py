"""Run each load type from a data directory into a new warehouse. Each function takes ``(spark, data_dir)``.

Several are recovery scenarios that simulate a reset, rerun or interruption and report the resulting table state.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.loads import batches, feeds, incremental, resumable, sample
from scorebook.loads.punctuality import filter_on_time_rows
from scorebook.operators.frames import concat_labelled, empty_frame
from scorebook.reports.publish import summarize_reports
from scorebook.schemas import GAME, GAMES, TABLES
from scorebook.sources.database import configured_database
from scorebook.sources.raw_tables import (
    read_deliveries,
    read_raw,
    read_season,
    restore_folders,
)
from scorebook.sources.warehouse import Warehouse, new_warehouse
from scorebook.workspace import materialize, new_folder

_REPORT_DIGEST_SCHEMA = (
    "report STRING, place INT, subject_id BIGINT, subject_name STRING, amount DOUBLE"
)
_LOAD_SUMMARY_SCHEMA = """
    table_name STRING, row_count BIGINT, games BIGINT, column_count INT,
    games_found BIGINT, quarantined_rows BIGINT, skipped_inputs BIGINT
"""


def load_feed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's CSV folders in strict mode and report each table's status and row count."""
    report = feeds.load_feeds(
        restore_folders(spark, data_dir), new_warehouse(spark, "tables")
    )
    return report.drop("games_found")


def append_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append each monthly batch to the ``game`` table twice and report whether each attempt was accepted."""
    monthly = materialize(
        batches.monthly_batches(read_raw(spark, data_dir, GAMES)), "batches"
    )
    warehouse = new_warehouse(spark, "tables")
    results = [
        (attempt, *astuple(result))
        for attempt in (1, 2)
        for result in batches.try_append_batches(monthly, warehouse)
    ]
    return spark.createDataFrame(
        results,
        "attempt INT, batch STRING, offered_rows BIGINT, conflicting_keys BIGINT, accepted BOOLEAN, stored_rows BIGINT",
    )


def merge_new_snapshots(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2030-07-01"
) -> DataFrame:
    """Load the snapshots before ``cutoff_date``, merge the rest twice, and report the action taken for each game."""
    season = read_season(spark, data_dir)
    warehouse = new_warehouse(spark, "tables")
    is_new = F.col("snapshot") >= cutoff_date
    incremental.merge_snapshots(season.where(~is_new), warehouse)
    changed = incremental.merge_snapshots(season.where(is_new), warehouse)
    incremental.merge_snapshots(season.where(is_new), warehouse)
    return changed.join(incremental.stored_games(warehouse), "gamepk", "right").fillna(
        {"action": "kept"}
    )


def withdraw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season, withdraw its latest snapshot, and report the action taken for each affected game."""
    season = read_season(spark, data_dir)
    warehouse = new_warehouse(spark, "tables")
    incremental.merge_snapshots(season, warehouse)
    last_snapshot = season.raw(GAMES).agg(F.max("snapshot")).first()[0] or ""
    games = incremental.withdraw_snapshot(season, last_snapshot, warehouse)
    restored = incremental.stored_games(warehouse).select(
        F.lit("restored").alias("action"), "*"
    )
    return games.join(restored, "gamepk", "left").fillna(
        {"action": "deleted", "halves": 0, "plays": 0}
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load halfway through ``linescore``, rerun it twice, and summarize the stored tables."""
    root = new_folder(spark, "tables")
    for max_slices in (3, None, None):
        resumable.resume_load(
            read_season(spark, data_dir),
            Warehouse(spark, root),
            slices=2,
            max_slices=max_slices,
        )
    warehouse = Warehouse(spark, root)
    completed = resumable.completed_tables(warehouse)
    summaries = {
        spec.name: warehouse.scan_table(spec.name)
        .groupBy(*spec.key)
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_distinct("gamepk").alias("games"),
            F.lit(completed[spec.name]).alias("completed_in_run"),
        )
        for spec in TABLES
    }
    return concat_labelled("table_name", summaries)
