"""Revision and name history queries over a data folder. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.history import names, revisions
from scorebook.operators.frames import concat_frames
from scorebook.schemas import GAMES, RUNNERS
from scorebook.sources.raw_tables import read_raw, read_season
from scorebook.sources.warehouse import Overwrite, new_warehouse


def game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history of every game."""
    history = revisions.game_history(read_raw(spark, data_dir, GAMES))
    return new_warehouse(spark, "history").store("game_history", history)


def play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that each game's latest snapshot added, removed or changed."""
    return revisions.play_corrections(
        read_raw(spark, data_dir, GAMES), read_raw(spark, data_dir, RUNNERS)
    )


def wins_as_known_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's point-in-time regular-season wins as of each month end."""
    return revisions.wins_as_known_by_month(read_raw(spark, data_dir, GAMES))


def postponed_game_makeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postponed game with its outcome and delay in days."""
    return revisions.postponed_game_makeups(read_raw(spark, data_dir, GAMES))


def team_and_venue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ``team`` and ``venue`` lookup tables and return their union."""
    entity_names = names.team_and_venue_names(read_season(spark, data_dir).game)
    entities = ("team", "venue")
    warehouse = new_warehouse(spark, "lookups")
    warehouse.commit(
        *(
            Overwrite(entity, entity_names.where(F.col("entity") == entity))
            for entity in entities
        )
    )
    return concat_frames(warehouse.scan_table(entity) for entity in entities)


def runner_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the ``runner`` lookup table."""
    runner_lookup = names.runner_directory(read_season(spark, data_dir).runner_play)
    return new_warehouse(spark, "lookups").store("runner", runner_lookup)
