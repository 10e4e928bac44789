"""Readers for the Parquet tables in a data directory: typed raw records and an archive of unparsed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.season import Season
from scorebook.schemas import FileKind
from scorebook.sources.folders import FolderFeed, unpack_archive
from scorebook.workspace import new_folder

ARCHIVE_TABLE = "feed_files"
ARCHIVE_SCHEMA = "file_path STRING, modified_at TIMESTAMP, file_text STRING"


def read_raw(spark: SparkSession, data_dir: str, kind: FileKind) -> DataFrame:
    """Read the typed, uncleaned records for one file kind."""
    return spark.read.schema(kind.raw_schema).parquet(
        f"{data_dir}/{kind.raw_table}.parquet"
    )


def read_season(spark: SparkSession, data_dir: str) -> Season:
    """The season in ``raw_games.parquet``, ``raw_linescores.parquet`` and ``raw_runners.parquet``."""
    return Season(lambda kind: read_raw(spark, data_dir, kind))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table, which has one row per delivered file with its relative path and full text."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/{ARCHIVE_TABLE}.parquet"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery log, which records when the raw rows for each file kind, snapshot and game arrived."""
    schema = "kind STRING, snapshot STRING, gamepk BIGINT, arrived_at TIMESTAMP"
    return spark.read.schema(schema).parquet(f"{data_dir}/deliveries.parquet")


def restore_folders(
    spark: SparkSession, data_dir: str, kind: FileKind | None = None
) -> FolderFeed:
    """Extract archived files into their snapshot folders, optionally filtering by the file name of ``kind``."""
    files_df = read_archive(spark, data_dir)
    if kind:
        files_df = files_df.where(F.col("file_path").endswith(kind.file_name))
    return unpack_archive(files_df, new_folder(spark, "feeds"))
