"""State for live tables: buffered raw rows, and running totals that support retractions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.keys import any_of
from scorebook.operators.joins import lookup_join, split_by_key_match
from scorebook.plans.builders import build_game
from scorebook.plans.season import Season
from scorebook.schemas import GAMES, FileKind
from scorebook.sources.partitions import (
    day_partition,
    collect_partitions,
    record_snapshots,
    rewrite_partitions,
    read_table_or_empty,
    with_stored_snapshots,
)
from scorebook.sources.warehouse import PARTITION_COLUMN, Change, Overwrite
from scorebook.streaming.batches import Batch
from scorebook.workspace import materialize

BUFFERED_ROWS = "held_rows"

_GAME_SNAPSHOT_KEY = ("gamepk", "snapshot")


@dataclass(frozen=True, eq=False)
class AffectedGames:
    """The games affected by a micro-batch, with their state ``before`` and ``after`` it.

    ``games`` has each game's ``stored`` and new ``snapshot``, and ``days`` has the partitions of both. ``changes``
    update the buffered rows, and must be committed together with any results derived from them.
    """

    games: DataFrame
    days: Collection[str]
    before: Season
    after: Season
    changes: list[Change]


def merge_with_buffered_rows(batch: Batch) -> AffectedGames:
    """Merge a micro-batch of raw rows with the buffered rows for the same games.

    The buffer holds each game's latest listing, plus the half-innings and plays of that snapshot and of later ones
    whose listing hasn't arrived yet. Older rows are permanently superseded and are evicted. The batch jobs' builders
    then run on just the affected games, so a live table always matches its batch counterpart.
    """
    warehouse = batch.warehouse
    is_listing = F.col("kind") == GAMES.name
    batch_keys_df = materialize(
        batch.rows.groupBy(*_GAME_SNAPSHOT_KEY).agg(
            F.bool_or(is_listing).alias("lists")
        ),
        "delivered-games",
    )
    latest_listed_df = batch_keys_df.groupBy("gamepk").agg(
        F.max(F.when(F.col("lists"), F.col("snapshot"))).alias("listed")
    )
    games_df = batch.keep(
        with_stored_snapshots(latest_listed_df, warehouse).withColumn(
            "snapshot", F.greatest("listed", "stored")
        )
    )

    incoming_df = batch.rows.withColumn(PARTITION_COLUMN, day_partition())
    game_partitions = collect_partitions(
        games_df, day_partition("stored"), day_partition("snapshot")
    )
    buffer_partitions = game_partitions | collect_partitions(
        batch_keys_df, day_partition()
    )
    buffered_df, unaffected_df = split_by_key_match(
        read_table_or_empty(incoming_df, warehouse, BUFFERED_ROWS, buffer_partitions),
        games_df.select("gamepk"),
    )

    # Filter on distinct (gamepk, snapshot) keys to avoid shuffling the raw rows for the join with games.
    all_keys_df = (
        buffered_df.select(*_GAME_SNAPSHOT_KEY)
        .union(batch_keys_df.select(*_GAME_SNAPSHOT_KEY))
        .distinct()
    )
    keys_with_latest_df = lookup_join(
        all_keys_df,
        games_df.select("gamepk", F.col("snapshot").alias("latest")),
        ["gamepk"],
    )
    retained_keys_df = keys_with_latest_df.where(
        F.col("latest").isNull() | (F.col("snapshot") >= F.col("latest"))
    ).drop("latest")
    retained_df, _ = split_by_key_match(
        buffered_df.union(incoming_df), retained_keys_df
    )
    current_df = retained_df.where(~is_listing).union(
        build_game(retained_df.where(is_listing))
    )
    changes = [
        rewrite_partitions(BUFFERED_ROWS, unaffected_df, current_df, buffer_partitions),
        record_snapshots(games_df, warehouse),
    ]
    return AffectedGames(
        games_df,
        game_partitions,
        _season_from_buffer(buffered_df),
        _season_from_buffer(retained_df),
        changes,
    )


def net_change(
    before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``after_df`` minus ``before_df`` per key for every non-key column, omitting all-zero deltas."""
    negated_cols = {
        name: -F.col(name) for name in after_df.columns if name not in key_cols
    }
    return _nonzero_sums_by_key(
        after_df.unionByName(before_df.withColumns(negated_cols)), key_cols
    )


def add_to_totals(
    batch: Batch,
    table: str,
    delta_df: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
) -> Overwrite:
    """Return an overwrite that adds ``delta_df`` to the totals in the affected partitions and drops all-zero rows."""
    delta_df = batch.keep(delta_df.withColumn(PARTITION_COLUMN, partition_expr))
    affected_partitions = collect_partitions(delta_df, F.col(PARTITION_COLUMN))
    totals_df = _nonzero_sums_by_key(
        read_table_or_empty(
            delta_df, batch.warehouse, table, affected_partitions
        ).union(delta_df),
        [*key_cols, PARTITION_COLUMN],
    )
    return Overwrite(table, totals_df, affected_partitions)


def _nonzero_sums_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    sums_df = df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return sums_df.where(any_of(F.col(name) != 0 for name in value_cols))


def _season_from_buffer(buffered_df: DataFrame) -> Season:
    def select_raw_rows(kind: FileKind) -> DataFrame:
        # Columns that the live table doesn't read aren't buffered, but the builders expect them, so fill with nulls.
        select_exprs = (
            (
                name
                if name in buffered_df.columns
                else f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            )
            for name, data_type in kind.columns.items()
        )
        return buffered_df.where(F.col("kind") == kind.name).selectExpr(
            "src_seq", "snapshot", *select_exprs
        )

    return Season(select_raw_rows)
