"""Build and write the three tables for a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.builders import games_without_two_teams
from scorebook.schemas import GAME, LINESCORE, LINESCORES, RUNNER_PLAY
from scorebook.sources.raw_tables import read_season
from scorebook.sources.warehouse import Overwrite, new_warehouse


def build_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``game`` table and read it back."""
    return new_warehouse(spark, "tables").store(
        GAME.name, read_season(spark, data_dir).game
    )


def build_linescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``linescore`` table and read it back. Also record the games skipped for an invalid team count."""
    season = read_season(spark, data_dir)
    warehouse = new_warehouse(spark, "tables")
    warehouse.commit(
        Overwrite(LINESCORE.name, season.linescore),
        Overwrite(
            "skipped_linescores",
            games_without_two_teams(season.raw(LINESCORES), season.latest),
        ),
    )
    return warehouse.scan_table(LINESCORE.name)


def build_runner_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``runner_play`` table and read it back."""
    return new_warehouse(spark, "tables").store(
        RUNNER_PLAY.name, read_season(spark, data_dir).runner_play
    )
