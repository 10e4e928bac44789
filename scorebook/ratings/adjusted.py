"""Run-margin ratings adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.teams import played_team_games
from scorebook.operators.linear import solve_conjugate_gradient
from scorebook.reports.wins import filter_game_type
from scorebook.workspace import materialize

# Regularize the ratings by crediting every team with this many ties against an average team.
REGULARIZATION_GAMES = 10
AVERAGE_RATING = 100.0

# The matrix is diagonally dominant by REGULARIZATION_GAMES, so this residual bounds every rating's error.
MAX_ERROR = 1e-9
_MAX_RESIDUAL = MAX_ERROR * REGULARIZATION_GAMES


def schedule_adjusted_ratings(game: DataFrame) -> DataFrame:
    """Compute each team's regular-season ``rating``: its mean run margin plus the mean rating of its opponents."""
    matchups = materialize(
        played_team_games(filter_game_type(game))
        .groupBy("team_id", "opponent_id")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("run_margin"))
    )
    team_totals = matchups.groupBy("team_id").agg(
        *(F.sum(name).alias(name) for name in ("games", "run_margin"))
    )
    equations = team_totals.select(
        "team_id", F.col("games") + REGULARIZATION_GAMES, "run_margin"
    ).toDF("node", "diagonal", "target")
    edges = matchups.select("team_id", "opponent_id", "games").toDF(
        "node", "neighbor", "weight"
    )
    solution = solve_conjugate_gradient(equations, edges, _MAX_RESIDUAL)
    return team_totals.join(
        solution.select("node", F.col("x") + AVERAGE_RATING).toDF("team_id", "rating"),
        "team_id",
    )
