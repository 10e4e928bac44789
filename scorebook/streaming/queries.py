"""Streaming queries that run over a whole data directory. Each function takes ``(spark, data_dir)``.

Rows are replayed in chunks in arrival order, and the stream is stopped and restarted between chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.sources.raw_tables import (
    ARCHIVE_SCHEMA,
    ARCHIVE_TABLE,
    read_archive,
    read_raw,
)
from scorebook.sources.warehouse import Warehouse, new_warehouse
from scorebook.streaming import files, live_tables, settled
from scorebook.streaming.arrivals import ParquetStreamSource, parquet_stream
from scorebook.streaming.batches import LiveTable
from scorebook.streaming.replay import replay


def stream_feed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in arrival order and count the stored rows per feed, snapshot and kind."""
    warehouse = new_warehouse(spark, "ingest")

    def start_query(landing_dir: str) -> StreamingQuery:
        return files.ingest_files(
            parquet_stream(spark, f"{landing_dir}/{ARCHIVE_TABLE}", ARCHIVE_SCHEMA),
            warehouse,
        )

    replay(
        spark,
        {ARCHIVE_TABLE: read_archive(spark, data_dir)},
        F.unix_seconds("modified_at"),
        start_query,
    )
    return files.count_ingested_rows(warehouse)


def stream_game_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ``game`` table, with each row's source snapshot."""
    return _backfill_and_read(spark, data_dir, live_tables.CURRENT_GAMES)


def stream_team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live regular-season wins per team, net of wins retracted by later snapshots."""
    return _backfill_and_read(spark, data_dir, live_tables.TEAM_WINS)


def stream_running_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ``linescore`` table."""
    return _backfill_and_read(spark, data_dir, live_tables.RUNNING_SCORES)


def stream_comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of come-from-behind wins."""
    return _backfill_and_read(spark, data_dir, live_tables.COMEBACK_WINS)


def stream_runner_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live base-running counts per runner."""
    return _backfill_and_read(spark, data_dir, live_tables.RUNNER_COUNTERS)


def stream_incomplete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game snapshots that are still missing their listing, half-innings or plays."""
    return _backfill_and_read(spark, data_dir, live_tables.INCOMPLETE_DELIVERIES)


def stream_weekly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live game and run totals over sliding seven-day windows."""
    return _backfill_and_read(spark, data_dir, live_tables.WEEKLY_SCORING)


def stream_settled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game as settled (after three days without updates) or waiting, with its late correction count."""
    return settled.game_statuses(_backfill(spark, data_dir, settled.settled_games()))


def _backfill(spark: SparkSession, data_dir: str, table: LiveTable) -> Warehouse:
    warehouse = new_warehouse(spark, table.name)
    raw_dfs = {
        kind.raw_table: read_raw(spark, data_dir, kind).select(*table.columns(kind))
        for kind in table.inputs
    }
    replay(
        spark,
        raw_dfs,
        F.col("src_seq"),
        lambda landing_dir: table.follow(ParquetStreamSource(landing_dir), warehouse),
    )
    return warehouse


def _backfill_and_read(
    spark: SparkSession, data_dir: str, table: LiveTable
) -> DataFrame:
    return _backfill(spark, data_dir, table).scan_table(table.name)
