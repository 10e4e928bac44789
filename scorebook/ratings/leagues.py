"""Leagues inferred as connected components of the graph with teams as nodes and games as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components
from scorebook.operators.joins import lookup_join


def league_components(game: DataFrame) -> DataFrame:
    """Return each team with its component's smallest team id and size. Games of any type or state count as edges."""
    team_cols = ("awayteamid", "hometeamid")
    # least and greatest skip nulls, so a game with a null opponent becomes a self-loop.
    edges = game.select(
        F.least(*team_cols).alias("a"), F.greatest(*team_cols).alias("b")
    ).where(F.col("a").isNotNull())
    teams = connected_components(edges).toDF("team_id", "group_id")
    return lookup_join(
        teams,
        teams.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )
