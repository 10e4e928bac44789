"""Expressions over scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def side_won(score: Column, opponent_score: Column) -> Column:
    """Return whether a team outscored its opponent, regardless of game state. Ties and null scores are not wins."""
    return score > opponent_score


def total_runs() -> Column:
    """Sum both scores of a ``game`` row, casting to long first to avoid integer overflow on extreme values."""
    return F.col("awayteamscore").cast("long") + F.col("hometeamscore")
