"""Approximate queries over a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.frames import concat_labelled
from scorebook.plans.builders import current_runner_movements
from scorebook.schemas import KINDS, RUNNERS
from scorebook.sketches import activity, profile
from scorebook.sources.raw_tables import read_raw, read_season
from scorebook.sources.warehouse import new_warehouse


def approx_active_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily runner sketches and merge them to estimate distinct runners per month and for the season."""
    sketches = activity.daily_runner_sketches(
        read_season(spark, data_dir).plays_with("officialdate")
    )
    return activity.approx_active_runners(
        new_warehouse(spark, "sketches").store("daily_runners", sketches)
    )


def approx_game_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate game length quantiles, in at-bats, for each game type."""
    season = read_season(spark, data_dir)
    return activity.approx_game_length_quantiles(
        current_runner_movements(season.raw(RUNNERS), season.latest), season.game
    )


def approx_frequent_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent runner ids (heavy hitters) in the raw data."""
    return profile.approx_frequent_runners(read_raw(spark, data_dir, RUNNERS))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts, maximum string length and approximate distinct count for every raw column."""
    profiles = {
        kind.raw_table: profile.profile_columns(read_raw(spark, data_dir, kind))
        for kind in KINDS
    }
    return concat_labelled("table_name", profiles)
