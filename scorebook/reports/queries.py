"""Standard report queries over a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from scorebook.reports import runners, wins
from scorebook.reports.publish import publish_reports, summarize_reports
from scorebook.sources.raw_tables import read_season
from scorebook.sources.warehouse import new_warehouse
from scorebook.workspace import new_folder


def top_teams_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five teams with the most regular-season wins."""
    return wins.top_teams_by_wins(read_season(spark, data_dir).game)


def stolen_base_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runners with 35 or more regular-season steals."""
    return runners.rank_by_steals(
        runners.season_counters(read_season(spark, data_dir), wins.REGULAR_SEASON)
    )


def extra_base_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten runners who most often took an extra base on a single or a double."""
    return runners.rank_by_extra_bases(runner_counters(spark, data_dir))


def largest_comeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game whose winner overcame the largest deficit."""
    season = read_season(spark, data_dir)
    return wins.largest_comeback(season.game, season.linescore)


def comeback_win_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five teams with the most come-from-behind wins."""
    season = read_season(spark, data_dir)
    return wins.comeback_win_leaders(season.game, season.linescore)


def aggressive_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most aggressive runners, ranked by advance, steal and extra-base rates."""
    return runners.rank_by_aggressiveness(runner_counters(spark, data_dir))


def game_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner of each decided game."""
    return wins.game_winners(read_season(spark, data_dir).game)


def winner_deficits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game winner's lowest score margin at the start of its half-innings."""
    season = read_season(spark, data_dir)
    return wins.winner_deficits(season.game, season.linescore)


def runner_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each runner's aggressive advances, steals, times caught stealing, extra bases and plays."""
    return runners.season_counters(read_season(spark, data_dir))
