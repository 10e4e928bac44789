"""Append batches of games to a table while enforcing key uniqueness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import month_of
from scorebook.plans.builders import build_game
from scorebook.schemas import GAME
from scorebook.sources.target import Target, create_missing_tables


@dataclass(frozen=True)
class BatchAppendResult:
    """The result of one batch append attempt. ``stored_rows`` is the table's row count afterwards."""

    batch: str
    offered_rows: int
    conflicting_keys: int
    accepted: bool
    stored_rows: int


def monthly_batches(raw_games: DataFrame) -> DataFrame:
    """Build one ``batch`` per snapshot month, containing that month's latest record for each game."""
    by_month = raw_games.withColumn("batch", month_of(F.col("snapshot")))
    return build_game(by_month, ["batch", "gamepk"]).select("batch", *GAME.columns)


def try_append_batches(batches: DataFrame, target: Target) -> list[BatchAppendResult]:
    """Append the batches to the ``game`` table in order, rejecting a whole batch if any of its keys already exists.

    Only an accepted batch changes the table, so a single join checks all pending batches, and they are rechecked
    only after an append. One row per batch is collected to the driver.
    """
    create_missing_tables(target, [GAME])
    stored_rows = target.scan_table(GAME.name).count()
    results = []
    pending = _count_conflicts(batches, target)
    while pending:
        batch, batch_size, conflicting_keys = pending.pop(0)
        accepted = conflicting_keys == 0
        if accepted:
            target.append(
                {GAME.name: batches.where(F.col("batch") == batch).drop("batch")}
            )
            stored_rows += batch_size
            pending = _count_conflicts(batches.where(F.col("batch") > batch), target)
        results.append(
            BatchAppendResult(
                batch, batch_size, conflicting_keys, accepted, stored_rows
            )
        )
    return results


def _count_conflicts(batches: DataFrame, target: Target) -> list[tuple[str, int, int]]:
    existing_keys = target.scan_table(GAME.name).select(
        "gamepk", F.lit(True).alias("stored")
    )
    counts = (
        batches.join(existing_keys, "gamepk", "left")
        .groupBy("batch")
        .agg(F.count("*"), F.count("stored"))
    )
    return sorted(tuple(row) for row in counts.collect())
