"""Run values of each runner's steal and extra-base attempts, measured in expected runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.at_bats import (
    BASE_VALUES,
    OUTS_PER_HALF,
    at_bat_states,
    run_expectancy,
)
from scorebook.functions.bases import FIRST, HOME, SECOND, THIRD
from scorebook.functions.plays import is_steal_attempt
from scorebook.operators.joins import lookup_join
from scorebook.schemas import RUNNER_PLAY
from scorebook.workspace import materialize

# Feeds encode home plate as 4B when a runner is put out there.
BASE_NUMBERS = {FIRST: 1, SECOND: 2, THIRD: 3, HOME: 4, "4B": 4}
ROUTINE_ADVANCES = {"Single": 1, "Double": 2}

_OUT = 0


def baserunning_run_values(runner_play: DataFrame) -> DataFrame:
    """Compute each runner's attempts (``tries``), outs (``put_out``), and runs gained from steals and advances.

    An attempt gains the run value of its outcome minus that of the base the runner would routinely have had. Run values
    come from the season's own run expectancy with no other runners on. Attempts needing an unobserved state are dropped.
    """
    start = _map_values("startbase", BASE_NUMBERS)
    end = _map_values("endbase", BASE_NUMBERS)
    is_steal = is_steal_attempt(F.col("movementreason"), F.col("is_out")).eqNullSafe(
        True
    )
    routine_end = start + F.when(is_steal, 0).otherwise(
        _map_values("eventtype", ROUTINE_ADVANCES)
    )
    is_attempt = (
        (start < BASE_NUMBERS[HOME])
        & end.isNotNull()
        & F.col("is_out").isNotNull()
        & (is_steal | (end > routine_end))
    )
    attempt_cols = (
        is_steal.alias("is_steal"),
        F.when(is_attempt, routine_end).alias("routine"),
    )
    plays = materialize(
        runner_play.select(*RUNNER_PLAY.key, "endbase", "is_out", *attempt_cols),
        "plays",
    )
    states = materialize(at_bat_states(plays), "at-bats")

    run_values = _run_values_by_outs_and_base(run_expectancy(states))[F.col("outs")]
    gain = (
        run_values[F.when(F.col("is_out"), _OUT).otherwise(end)]
        - run_values[F.col("routine")]
    )
    return (
        lookup_join(
            plays.where(F.col("routine").isNotNull()), states, ["gamepk", "atbatindex"]
        )
        .withColumn("gain", gain)
        .where(F.col("gain").isNotNull())
        .groupBy("runnerid")
        .agg(
            F.count("*").alias("tries"),
            F.count_if("is_out").alias("put_out"),
            F.sum(F.when(F.col("is_steal"), F.col("gain")).otherwise(0.0)).alias(
                "steal_runs"
            ),
            F.sum(F.when(~F.col("is_steal"), F.col("gain")).otherwise(0.0)).alias(
                "advance_runs"
            ),
        )
    )


def _run_values_by_outs_and_base(expectancy: DataFrame) -> Column:
    """Build a run value lookup array indexed by outs, then outcome (out, each base, run). Collects at most 24 rows."""
    runs_by_state = {
        (row.outs, row.bases): row.mean_runs for row in expectancy.collect()
    } | {(OUTS_PER_HALF, 0): 0.0}

    def get_expected_runs(outs: int, bases: int) -> Column:
        return F.lit(runs_by_state.get((outs, bases))).cast("double")

    def build_outcome_values(outs: int) -> Column:
        on_base_values = (
            get_expected_runs(outs, base_mask) for base_mask in BASE_VALUES.values()
        )
        return F.array(
            get_expected_runs(outs + 1, 0),
            *on_base_values,
            1 + get_expected_runs(outs, 0),
        )

    return F.array(*map(build_outcome_values, range(OUTS_PER_HALF)))


def _map_values(col_name: str, mapping: dict[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col(col_name) == key, value) for key, value in mapping.items())
    )
