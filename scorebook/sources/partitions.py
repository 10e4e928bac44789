"""Incremental updates to warehouse tables that overwrite only the affected partitions.

A game's rows are partitioned by the date of their source snapshot, so new deliveries don't touch older partitions.
Narrow lookup tables, such as the one that maps each game to its snapshot, are hash-partitioned by key.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.csv_text import convert
from scorebook.operators.frames import empty_frame
from scorebook.operators.joins import lookup_join, split_by_key_match
from scorebook.operators.versions import latest_snapshot
from scorebook.schemas import DATE, GAME_SNAPSHOT
from scorebook.session import MAX_OPEN_FILES
from scorebook.sources.warehouse import (
    PARTITION_COLUMN,
    Overwrite,
    Warehouse,
    rebalance_by_partition,
)

NUM_BUCKETS = 32
UNDATED_PARTITION = "undated"
MAX_FILES_PER_PARTITION = 16


def day_partition(snapshot_column: str = "snapshot") -> Column:
    """Return the date partition for a snapshot column. Nulls and non-date values map to ``UNDATED_PARTITION``."""
    return F.when(
        convert(snapshot_column, DATE).isNotNull(), F.col(snapshot_column)
    ).otherwise(UNDATED_PARTITION)


def hash_partition(*key_columns: str, buckets: int = NUM_BUCKETS) -> Column:
    """Assign each row to one of ``buckets`` partitions by hashing the key columns."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(buckets)).cast("string")


def collect_partitions(rows: DataFrame, *partitions: Column) -> set[str]:
    """Collect the distinct partition values. The result is bounded by the number of buckets or calendar days."""
    return {
        name
        for (name,) in rows.select(F.explode(F.array(*partitions))).distinct().collect()
    }


def read_table_or_empty(
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
    partitions: Collection[str] | None,
) -> DataFrame:
    """Read the columns of ``rows`` from some or all partitions of a table. The result is empty if it doesn't exist."""
    if warehouse.has_table(table):
        return warehouse.scan_partitions(table, partitions).select(*rows.columns)
    return empty_frame(warehouse.spark, rows.schema)


def append_to_day_partitions(
    warehouse: Warehouse, table: str, rows: DataFrame, days: Collection[str]
) -> Overwrite:
    """Build an overwrite that appends rows to their snapshot date partitions, which must all be in ``days``."""
    new_rows = rows.withColumn(PARTITION_COLUMN, day_partition())
    return Overwrite(
        table,
        read_table_or_empty(new_rows, warehouse, table, days).union(new_rows),
        days,
    )


def replace_games(
    warehouse: Warehouse,
    table: str,
    games: DataFrame,
    rows: DataFrame,
    partitions: Collection[str] | None,
) -> Overwrite:
    """Build an overwrite replacing the rows of ``games``. If given, ``partitions`` must cover their old and new rows."""
    retained = lookup_join(
        read_table_or_empty(rows, warehouse, table, partitions),
        games.select("gamepk"),
        ["gamepk"],
        "anti",
    )
    return Overwrite(table, retained.union(rows), partitions)


def splice_games(
    warehouse: Warehouse,
    table: str,
    games: DataFrame,
    rows: DataFrame,
    partitions: Collection[str],
) -> Overwrite:
    """Build an overwrite like :func:`replace_games`, for a large partitioned table with many rows per game.

    Updates spanning more than ``MAX_OPEN_FILES`` partitions, such as a full season, are written in bundles.
    """
    _, retained = split_by_key_match(
        read_table_or_empty(rows, warehouse, table, partitions), games.select("gamepk")
    )
    if len(partitions) > MAX_OPEN_FILES:
        return Overwrite(table, retained.union(rows), partitions, bundled=True)
    return rewrite_partitions(table, retained, rows, partitions)


def rewrite_partitions(
    table: str, retained: DataFrame, rows: DataFrame, partitions: Collection[str]
) -> Overwrite:
    """Build an overwrite of ``partitions`` from their ``retained`` existing rows and the new ``rows``.

    Retained rows are copied without a shuffle unless their file count exceeds the compaction threshold.
    """
    if 0 < len(retained.inputFiles()) <= MAX_FILES_PER_PARTITION * len(partitions):
        return Overwrite(
            table,
            retained.union(rebalance_by_partition(rows)),
            partitions,
            clustered=True,
        )
    return Overwrite(table, retained.union(rows), partitions)


def stored_snapshots(
    warehouse: Warehouse, buckets: Collection[str] | None = None
) -> DataFrame:
    """Return one ``(gamepk, snapshot)`` row per game, deduplicating games recorded by multiple appends."""
    snapshots = warehouse.scan_partitions(GAME_SNAPSHOT, buckets).drop(PARTITION_COLUMN)
    return (
        snapshots
        if warehouse.is_partitioned(GAME_SNAPSHOT)
        else latest_snapshot(snapshots, ["gamepk"])
    )


def with_stored_snapshots(games: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a ``stored`` column with the snapshot that each game was last loaded from, or null if there is none."""
    if not warehouse.has_table(GAME_SNAPSHOT):
        return games.withColumn("stored", F.lit(None).cast("string"))
    snapshots = stored_snapshots(
        warehouse, collect_partitions(games, hash_partition("gamepk"))
    )
    return lookup_join(games, snapshots.toDF("gamepk", "stored"), ["gamepk"], "left")


def record_snapshots(games: DataFrame, warehouse: Warehouse) -> Overwrite:
    """Build an overwrite that upserts each game's ``snapshot`` if it differs from ``stored``. Null deletes the entry."""
    changed = games.where(~F.col("snapshot").eqNullSafe(F.col("stored"))).withColumn(
        PARTITION_COLUMN, hash_partition("gamepk")
    )
    rows = changed.select("gamepk", "snapshot", PARTITION_COLUMN).where(
        F.col("snapshot").isNotNull()
    )
    return replace_games(
        warehouse,
        GAME_SNAPSHOT,
        changed,
        rows,
        collect_partitions(changed, F.col(PARTITION_COLUMN)),
    )
