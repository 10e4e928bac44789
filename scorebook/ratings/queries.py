"""League and rating queries over a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.ratings import adjusted, elo, leagues, odds
from scorebook.sources.raw_tables import read_season


def league_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of teams linked by games."""
    return leagues.league_components(read_season(spark, data_dir).game)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's run-margin rating, adjusted for strength of schedule."""
    return adjusted.schedule_adjusted_ratings(read_season(spark, data_dir).game)


def weekly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating by week."""
    return elo.weekly_elo_ratings(read_season(spark, data_dir).game)


def first_place_odds(
    spark: SparkSession, data_dir: str, played_before: date = date(2030, 8, 1)
) -> DataFrame:
    """Return each team's expected wins and probability of finishing first in its league."""
    return odds.first_place_odds(read_season(spark, data_dir).game, played_before)
