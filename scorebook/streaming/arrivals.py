"""Streaming sources. Each is rate-limited so that a backlog is processed in micro-batches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.operators.frames import concat_labelled
from scorebook.plans.feed_season import pooled_src_seq
from scorebook.schemas import FileKind
from scorebook.sources.feed import scan_files, snapshot_of
from scorebook.sources.filesystem import Folder
from scorebook.sources.folders import FILE_SCHEMA, FolderFeed
from scorebook.sources.warehouse import Warehouse

BATCH_BYTES = 8 << 30

# A manifest lists new CSV files. These limit the manifests per micro-batch and the files per manifest.
_MANIFESTS_PER_BATCH = 100
_FILES_PER_MANIFEST = 2_000

# By default Spark ignores files that are more than a week older than the latest one it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

Inputs = Mapping[FileKind, Sequence[str]]


class StreamSource(Protocol):
    """A streaming source of raw rows. ``inputs`` maps each file kind to the columns to read."""

    def stream(self, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
        """Return the streaming DataFrame to ingest into this warehouse."""

    def rows(self, batch_df: DataFrame, inputs: Inputs) -> DataFrame:
        """Return the raw rows for one micro-batch of the stream, labelled with a ``kind`` column."""


@dataclass(frozen=True)
class ParquetStreamSource:
    """Streams rows from Parquet files arriving in ``<landing>/raw_games`` and the other raw table folders."""

    landing: str
    batch_bytes: int = BATCH_BYTES

    def stream(self, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
        def read_stream(kind: FileKind) -> DataFrame:
            folder = f"{self.landing}/{kind.raw_table}"
            return parquet_stream(
                warehouse.spark, folder, kind.raw_schema, self.batch_bytes
            ).select(*inputs[kind])

        return concat_labelled(
            "kind", {kind.name: read_stream(kind) for kind in inputs}
        )

    def rows(self, batch_df: DataFrame, inputs: Inputs) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class CsvStreamSource:
    """Streams rows from a feed's CSV files that the warehouse hasn't ingested yet."""

    feed: FolderFeed

    def stream(self, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
        return stream_new_files(self.feed, warehouse)

    def rows(self, batch_df: DataFrame, inputs: Inputs) -> DataFrame:
        batch_feed = replace(self.feed, files=batch_df)
        dfs_by_kind = {
            kind: scan_files(batch_feed, kind).withColumn("src_seq", pooled_src_seq())
            for kind in inputs
        }
        return concat_labelled(
            "kind",
            {kind.name: df.select(*inputs[kind]) for kind, df in dfs_by_kind.items()},
        )


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream rows from Parquet files arriving in a folder or any of its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=batch_bytes)
        .parquet(folder)
    )


def stream_new_files(feed: FolderFeed, warehouse: Warehouse) -> DataFrame:
    """Write manifests of the feed's new files to the warehouse's inbox, and return the inbox as a stream.

    Spark's built-in file source would list and track every file on the driver, and skip empty and hidden files.
    Here it only tracks the manifests, which are written by tasks.
    """
    spark = warehouse.spark
    inbox = Folder(warehouse.spark, f"{warehouse.root}/inbox")
    inbox.create()
    new_files_df = feed.files.join(
        spark.read.schema(FILE_SCHEMA).parquet(inbox.location), "path", "anti"
    )
    if not new_files_df.isEmpty():
        # Sort by snapshot so that each micro-batch affects few date partitions.
        sorted_df = new_files_df.orderBy(snapshot_of("file_path"), "path")
        sorted_df.write.option("maxRecordsPerFile", _FILES_PER_MANIFEST).parquet(
            inbox.location, mode="append"
        )
    reader = spark.readStream.schema(FILE_SCHEMA).options(
        **_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=_MANIFESTS_PER_BATCH
    )
    return reader.parquet(inbox.location)
