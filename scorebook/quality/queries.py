"""Data quality queries over a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.quality import accounting, consistency, files, tables
from scorebook.schemas import RUNNERS
from scorebook.sources.feed import ArchiveFeed
from scorebook.sources.raw_tables import read_archive, read_raw, read_season
from scorebook.sources.warehouse import new_warehouse


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the list of expected files that are missing, empty or rejected."""
    skipped = files.skipped_files(ArchiveFeed(read_archive(spark, data_dir)))
    return new_warehouse(spark, "audit").store("skipped_files", skipped)


def skipped_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and games that are skipped when loading the feeds."""
    return files.skipped_inputs(ArchiveFeed(read_archive(spark, data_dir)))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source files whose columns differ from the expected header."""
    return files.header_drift(ArchiveFeed(read_archive(spark, data_dir)))


def check_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source values that can't be cast to their column's type."""
    return files.check_csv_types(ArchiveFeed(read_archive(spark, data_dir)))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate or incomplete primary keys that would fail a strict load."""
    return tables.check_primary_keys(read_season(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return tables.check_required_columns(read_season(spark, data_dir))


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count max-length violations and malformed UUIDs per column."""
    return tables.check_value_limits(read_season(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows loaded into each table, and the dropped rows by reason."""
    return accounting.load_counts(read_season(spark, data_dir))


def skipped_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with no line score or no plays loaded, along with the reason."""
    return accounting.skipped_games(read_season(spark, data_dir))


def reconcile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games whose final score, line score and runner plays don't reconcile."""
    season = read_season(spark, data_dir)
    return consistency.reconcile_scores(
        season.game, season.linescore, season.runner_play
    )


def check_inning_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line scores with inning gaps, the wrong batting team or null runs mid-game."""
    season = read_season(spark, data_dir)
    return consistency.check_inning_sequence(season.game, season.linescore)


def base_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw spelling of a base with its normalized value."""
    return consistency.audit_base_spellings(read_raw(spark, data_dir, RUNNERS))
