"""Streaming ingestion of CSV files into the three raw tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators.frames import concat_labelled
from scorebook.plans.feed_season import pooled_src_seq
from scorebook.plans.season import Season
from scorebook.quality.files import unusable_files
from scorebook.schemas import KINDS
from scorebook.sources.feed import (
    FOLDER_KEY,
    ArchiveFeed,
    Feed,
    scan_files,
    snapshot_of,
)
from scorebook.sources.folders import FolderFeed
from scorebook.sources.partitions import (
    append_to_day_partitions,
    day_partition,
    collect_partitions,
)
from scorebook.sources.warehouse import Change, Warehouse
from scorebook.streaming.arrivals import stream_new_files
from scorebook.streaming.batches import Batch, start_stream

UNUSABLE_FILES = "unusable_files"


def ingest_files(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse a stream of ``(file_path, file_text)`` into the raw tables, ingesting each file exactly once.

    Empty or unreadable files are recorded in ``unusable_files`` and don't fail the stream.
    """

    def update(batch: Batch) -> list[Change]:
        return _parse(ArchiveFeed(batch.keep(batch.rows)), warehouse)

    return start_stream(
        files_df.select("file_path", "file_text"), update, warehouse, interval
    )


def ingest_folders(feed: FolderFeed, warehouse: Warehouse) -> StreamingQuery:
    """Like :func:`ingest_files`, but for the feed's files that the warehouse hasn't ingested yet."""

    def update(batch: Batch) -> list[Change]:
        return _parse(
            replace(feed, files=batch.keep(batch.rows)).fetched(batch.keep), warehouse
        )

    return start_stream(stream_new_files(feed, warehouse), update, warehouse)


def ingested_season(warehouse: Warehouse) -> Season:
    """Build a season from all rows ingested so far, for use in batch jobs."""
    return Season(
        lambda kind: warehouse.scan_table(kind.raw_table).withColumn(
            "src_seq", pooled_src_seq()
        )
    )


def count_ingested_rows(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows and distinct games for each feed, snapshot and file kind."""
    raw_df = concat_labelled(
        "kind", {kind.name: warehouse.scan_table(kind.raw_table) for kind in KINDS}
    )
    return raw_df.groupBy(*FOLDER_KEY, "kind").agg(
        F.count("*").alias("row_count"), F.count_distinct("gamepk").alias("games")
    )


def _parse(feed: Feed, warehouse: Warehouse) -> list[Change]:
    partitions = collect_partitions(
        feed.listing().withColumn("snapshot", snapshot_of("file_path")), day_partition()
    )
    # Don't report missing files, as they may arrive in a later batch.
    unusable_df = unusable_files(feed).where(F.col("reason") != "missing")
    tables = {kind.raw_table: scan_files(feed, kind) for kind in KINDS} | {
        UNUSABLE_FILES: unusable_df
    }
    return [
        append_to_day_partitions(warehouse, table, df, partitions)
        for table, df in tables.items()
    ]
