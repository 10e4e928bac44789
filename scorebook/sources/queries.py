"""Queries over the feed files in a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import GAMES, LINESCORES, RUNNERS
from scorebook.sources import feed
from scorebook.sources.raw_tables import read_archive, restore_folders


def discover_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed's snapshot folders and which of the three expected files each contains."""
    return feed.discover_snapshots(restore_folders(spark, data_dir))


def scan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all games files as typed records."""
    return feed.scan_files(restore_folders(spark, data_dir, GAMES), GAMES)


def scan_linescores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all linescore files as typed records."""
    return feed.scan_files(restore_folders(spark, data_dir, LINESCORES), LINESCORES)


def scan_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runner files as typed records, numbered in file order."""
    return feed.scan_files(restore_folders(spark, data_dir, RUNNERS), RUNNERS)


def locate_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source folder and files to load for each feed and game."""
    return feed.locate_game_files(
        feed.scan_files(feed.ArchiveFeed(read_archive(spark, data_dir)), GAMES)
    )
