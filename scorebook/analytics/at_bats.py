"""Derive the base-out state before each at-bat, which the feeds don't provide, and each state's run expectancy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebook.functions.bases import FIRST, SECOND, THIRD, is_run, out_flag
from scorebook.session import sent_with_tasks

OUTS_PER_HALF = 3

# ``bases`` is a bitmask: the sum of these values over the occupied bases.
BASE_VALUES = {FIRST: 1, SECOND: 2, THIRD: 4}
BASE_STATES = 8
STATES = OUTS_PER_HALF * BASE_STATES

_NO_LATER_AT_BAT = 2**31 - 1
_PLAYS_PER_TASK = 500_000


def at_bat_innings(
    runner_play: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per at-bat with ``aggregates`` over its plays and its starting ``inning``, ``half`` and ``outs``.

    These three are derived from the game's cumulative count of prior outs, after aggregating plays to at-bats.
    """
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"outs_made": F.count_if("is_out"), **aggregates}.items()
    )
    return _with_innings(
        runner_play.groupBy("gamepk", "atbatindex").agg(*agg_exprs), aggregates
    )


def _with_innings(at_bats: DataFrame, agg_cols: Iterable[str]) -> DataFrame:
    prior_window = (
        Window.partitionBy("gamepk")
        .orderBy("atbatindex")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        at_bats.withColumn(
            "outs_before", F.coalesce(F.sum("outs_made").over(prior_window), F.lit(0))
        )
        .withColumn("halves_before", F.expr(f"outs_before div {OUTS_PER_HALF}"))
        .select(
            "gamepk",
            "atbatindex",
            F.expr("halves_before div 2 + 1").cast("int").alias("inning"),
            (F.col("halves_before") % 2).cast("int").alias("half"),
            (F.col("outs_before") % OUTS_PER_HALF).cast("int").alias("outs"),
            *agg_cols,
        )
    )


def at_bat_states(runner_play: DataFrame) -> DataFrame:
    """Return each at-bat's ``inning`` and ``half``, its starting ``outs`` and ``bases``, and the ``runs`` scored in it.

    A safe runner occupies a base through the at-bat of their next movement. A base is therefore occupied if the running
    maximum of that index over the half-inning's prior at-bats reaches the current one, so no runner list is needed.
    """
    # These rows compress so well that sizing partitions by shuffle bytes would leave each task millions to sort.
    num_partitions = max(
        runner_play.count() // _PLAYS_PER_TASK + 1,
        runner_play.sparkSession.sparkContext.defaultParallelism,
    )
    # Salt by runner hash, so that a game is shuffled to one partition only after pre-aggregating by at-bat and salt.
    salted_plays = runner_play.withColumn(
        "lane", F.pmod(F.xxhash64("runnerid"), F.lit(num_partitions))
    )
    runner_window = Window.partitionBy("gamepk", "lane", "runnerid").orderBy(
        "atbatindex", "playindex"
    )
    plays = salted_plays.repartition(num_partitions, "gamepk", "lane")
    plays = plays.withColumn(
        "next_move", F.lead("atbatindex", default=_NO_LATER_AT_BAT).over(runner_window)
    )
    safe_base = F.when(~out_flag(F.col("is_out")), F.col("endbase"))
    occupied_until = {
        f"held_{base}": F.max(F.when(safe_base == base, F.col("next_move")))
        for base in BASE_VALUES
    }
    counts = {
        "outs_made": F.count_if("is_out"),
        "runs": F.count_if(is_run(F.col("endbase"), F.col("is_out"))),
    }
    totals = (
        plays.groupBy("gamepk", "lane", "atbatindex")
        .agg(*(expr.alias(name) for name, expr in (counts | occupied_until).items()))
        .repartition(num_partitions, "gamepk")
        .groupBy("gamepk", "atbatindex")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            *(F.max(name).alias(name) for name in occupied_until),
        )
    )
    at_bats = _with_innings(totals, ["runs", *occupied_until])

    prior_window = _half_inning_window().rowsBetween(Window.unboundedPreceding, -1)
    bases = sum(
        F.when(
            F.max(f"held_{base}").over(prior_window) >= F.col("atbatindex"), base_mask
        ).otherwise(0)
        for base, base_mask in BASE_VALUES.items()
    )
    return at_bats.select(
        "gamepk", "atbatindex", "inning", "half", "outs", bases.alias("bases"), "runs"
    )


def run_expectancy(states: DataFrame) -> DataFrame:
    """Compute the mean runs scored in the rest of the half-inning per base-out state, given :func:`at_bat_states`."""
    # A reverse cumulative sum takes one pass; an unbounded-following frame would take one pass per row.
    reverse_window = Window.partitionBy("gamepk", "inning", "half").orderBy(
        F.desc("atbatindex")
    )
    return (
        states.withColumn("remaining", F.sum("runs").over(reverse_window))
        .groupBy("outs", "bases")
        .agg(
            F.count("*").alias("at_bats"),
            F.avg("remaining").alias("mean_runs"),
            F.avg((F.col("remaining") > 0).cast("int")).alias("scoring_share"),
        )
    )


def team_run_expectancy_chain(states: DataFrame, game: DataFrame) -> DataFrame:
    """Compute each team's run expectancy per state as an absorbing Markov chain, given :func:`at_bat_states`.

    Spark counts each team's transitions (at most 24 x 25 rows), and a pandas UDF solves that team's 24 equations.
    """
    state = F.col("outs") * BASE_STATES + F.col("bases")
    batting_team = F.when(F.col("half") == 0, F.col("awayteamid")).otherwise(
        F.col("hometeamid")
    )
    transitions = (
        states.withColumns(
            {
                "state": state,
                "successor": F.lead(state, default=STATES).over(_half_inning_window()),
            }
        )
        .join(game.select("gamepk", "awayteamid", "hometeamid"), "gamepk")
        .withColumn("team_id", batting_team)
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id", "state", "successor")
        .agg(F.count("*").alias("at_bats"), F.sum("runs").alias("runs"))
    )
    return transitions.groupBy("team_id").applyInPandas(
        _solve_markov_chain,
        "team_id BIGINT, outs INT, bases INT, at_bats BIGINT, expected_runs DOUBLE",
    )


@sent_with_tasks
def _solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
    """Solve for one team's expected runs. Every half-inning ends in the absorbing state, so the solution is unique."""
    counts = np.zeros((STATES, STATES + 1), dtype=np.int64)
    counts[transitions["state"], transitions["successor"]] = transitions["at_bats"]
    runs = np.bincount(
        transitions["state"], weights=transitions["runs"], minlength=STATES
    )
    at_bats = counts.sum(axis=1)
    observed = np.flatnonzero(at_bats)
    return pd.DataFrame(
        {
            "team_id": transitions["team_id"].iloc[0],
            "outs": observed // BASE_STATES,
            "bases": observed % BASE_STATES,
            "at_bats": at_bats[observed],
            "expected_runs": np.linalg.solve(
                np.diag(at_bats[observed]) - counts[np.ix_(observed, observed)],
                runs[observed],
            ),
        }
    )


def _half_inning_window() -> WindowSpec:
    return Window.partitionBy("gamepk", "inning", "half").orderBy("atbatindex")
