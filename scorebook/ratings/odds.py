"""Monte Carlo simulation of the rest of the regular season."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.teams import explode_by_team
from scorebook.operators.joins import lookup_join
from scorebook.ratings.leagues import league_components
from scorebook.reports.wins import filter_game_type
from scorebook.session import sent_with_tasks
from scorebook.workspace import materialize

# Smoothing prior: every team starts the season with this many pseudo-wins and pseudo-losses.
PRIOR_RESULTS = 10

_DRAWS_PER_TASK = 200_000_000
_DRAW_RANGE = 2**32
_TEAMS_PER_BLOCK = 256
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def first_place_odds(
    game: DataFrame, played_before: date, trials: int = 12_000, seed: int = 0
) -> DataFrame:
    """Return each team's record before a cutoff date, exact ``expected_wins`` and league ``first_place_chance``.

    A team's strength is its smoothed win/loss ratio, and its win probability in a remaining game is its share of the
    two teams' combined strength. ``first_place_chance`` is the fraction of trials in which it has the most wins, with
    ties broken at random; the standard error is at most ``0.5 / sqrt(trials)``. Each random draw is a hash of the
    seed, game and trial, so a game's outcome is consistent for both teams across partitions and reruns.
    """
    game = materialize(game.drop("awayteamname", "hometeamname", "venuename"), "games")
    scheduled = filter_game_type(game).where(
        "officialdate IS NOT NULL AND awayteamid != hometeamid"
    )
    team_games = explode_by_team(scheduled)
    is_played = F.col("officialdate") < played_before
    team_records = team_games.groupBy("team_id").agg(
        F.count_if(is_played & (F.col("margin") > 0)).alias("wins"),
        F.count_if(is_played & (F.col("margin") < 0)).alias("losses"),
        F.count_if(~is_played).alias("remaining_games"),
    )
    teams = materialize(league_components(game).join(team_records, "team_id"), "teams")
    win_probs = materialize(
        _build_win_probabilities(teams, team_games.where(~is_played)), "outlook"
    )

    expected_wins = win_probs.groupBy("team_id").agg(
        F.sum(F.col("certain") + F.col("chance")).alias("expected_wins")
    )
    winners = _trial_winners(teams, win_probs, trials, seed)
    first_place_rates = winners.groupBy("team_id").agg(
        (F.count("*") / trials).alias("share")
    )
    projections = teams.join(expected_wins, "team_id").join(
        first_place_rates, "team_id", "left"
    )
    return projections.withColumn("first_place_chance", F.zeroifnull("share")).drop(
        "share", "group_size"
    )


def _build_win_probabilities(teams: DataFrame, remaining: DataFrame) -> DataFrame:
    """Return, per team, one row of wins to date (``certain``) and a win probability (``chance``) per remaining game."""
    strength = (F.col("wins") + PRIOR_RESULTS) / (F.col("losses") + PRIOR_RESULTS)
    remaining = lookup_join(
        remaining,
        teams.select("team_id", "group_id", strength.alias("own")),
        ["team_id"],
    )
    remaining = lookup_join(
        remaining,
        teams.select("team_id", strength).toDF("opponent_id", "other"),
        ["opponent_id"],
    )
    game_probs = remaining.selectExpr(
        "group_id",
        "team_id",
        "gamepk",
        "side = 'home' AS at_home",
        "0L AS certain",
        "own / (own + other) AS chance",
    )
    return game_probs.union(
        teams.selectExpr("group_id", "team_id", "NULL", "true", "wins", "0D")
    )


def _trial_winners(
    teams: DataFrame, win_probs: DataFrame, trials: int, seed: int
) -> DataFrame:
    """Return the first-place ``team_id`` for each group and trial.

    A team's win counts for all trials are shuffled as one vector. Each group is split into blocks of teams, and only
    each block's per-trial leaders are expanded into rows.
    """

    def derive_seed(namespace: str, key_col: str) -> Column:
        return F.xxhash64(F.lit(f"{namespace} {seed}"), key_col).alias("seed")

    # Range partitioning co-locates a team's games for map-side aggregation, but can still split a skewed team.
    num_partitions = max(
        win_probs.count() * trials // _DRAWS_PER_TASK,
        win_probs.sparkSession.sparkContext.defaultParallelism,
    )
    tallies = (
        win_probs.repartitionByRange(num_partitions, "team_id", "gamepk")
        .sortWithinPartitions("team_id")
        .select(
            F.col("team_id").cast("long"),
            derive_seed("game", "gamepk"),
            "at_home",
            "certain",
            "chance",
        )
        .mapInPandas(
            partial(_simulate_games, trials=trials), "team_id BIGINT, wins BINARY"
        )
    )
    block = F.pmod(
        F.xxhash64("team_id"), F.ceil(F.col("group_size") / _TEAMS_PER_BLOCK)
    ).alias("block")
    return (
        tallies.join(
            teams.select("team_id", "group_id", block, derive_seed("lot", "team_id")),
            "team_id",
        )
        .repartition(num_partitions, "group_id", "block")
        .groupBy("group_id", "block")
        .applyInPandas(
            _block_leaders, "group_id BIGINT, trial INT, team_id BIGINT, score BIGINT"
        )
        .groupBy("group_id", "trial")
        .agg(F.max_by("team_id", "score").alias("team_id"))
    )


@sent_with_tasks
def _simulate_games(
    batches: Iterator[pd.DataFrame], trials: int
) -> Iterator[pd.DataFrame]:
    """Simulate the games in each batch and yield each team's partial win counts per trial."""
    for batch in batches:
        for team_id, games in batch.groupby("team_id"):
            wins = np.full(trials, games["certain"].sum(), np.int32)
            for seed, at_home, win_prob in zip(
                games["seed"], games["at_home"], games["chance"]
            ):
                uniform = (trial_draws(seed, trials) + 0.5) / _DRAW_RANGE
                wins += (uniform if at_home else 1 - uniform) < win_prob
            yield pd.DataFrame({"team_id": [team_id], "wins": [wins.tobytes()]})


@sent_with_tasks
def _block_leaders(tallies: pd.DataFrame) -> pd.DataFrame:
    """Return a block's top team in each trial, with a ``score`` that orders by wins, then by a random tiebreaker."""
    scores = {}
    for team_id, seed, packed_wins in zip(
        tallies["team_id"], tallies["seed"], tallies["wins"]
    ):
        wins = np.frombuffer(packed_wins, np.int32).astype(np.int64)
        if team_id not in scores:
            scores[team_id] = trial_draws(seed, len(wins)).astype(np.int64)
        scores[team_id] += wins * _DRAW_RANGE
    score_matrix = np.stack(list(scores.values()))
    return pd.DataFrame(
        {
            "group_id": tallies["group_id"].iloc[0],
            "trial": np.arange(1, score_matrix.shape[1] + 1, dtype=np.int32),
            "team_id": np.array(list(scores))[score_matrix.argmax(axis=0)],
            "score": score_matrix.max(axis=0),
        }
    )


def trial_draws(seed: int, trials: int) -> np.ndarray:
    """Return the low 32 bits of ``xxhash64(..., trial)`` per 1-based trial, where ``seed`` is ``xxhash64(...)``."""
    prime1, prime2, prime3, _, prime5 = map(np.uint64, _XXHASH_PRIMES)
    state = np.arange(1, trials + 1, dtype=np.uint64) * prime1
    state ^= np.uint64((int(seed) + int(prime5) + 4) % 2**64)
    state = (state << np.uint64(23) | state >> np.uint64(41)) * prime2 + prime3
    for shift, prime in ((33, prime2), (29, prime3)):
        state ^= state >> np.uint64(shift)
        state *= prime
    return (state ^ state >> np.uint64(32)).astype(np.uint32)
