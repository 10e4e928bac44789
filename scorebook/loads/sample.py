"""Deterministic game-level sampling of a season."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.plans.season import Season


def sample_games(season: Season, fraction: float = 0.1, seed: int = 0) -> Season:
    """Sample approximately ``fraction`` of the games, keeping all rows of each sampled game.

    Sampling uses a hash of ``gamepk``, so it is stable across reruns and as games are added. Each of the three
    tables is filtered at scan time, and they stay consistent without a join.
    """
    normalized_hash = F.xxhash64("gamepk", F.lit(seed)) / 2.0**64 + 0.5
    return season.where(normalized_hash < fraction)
