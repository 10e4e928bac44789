"""Incremental, per-game table updates that read and rewrite only the affected snapshot date partitions.

Every warehouse load records each game's source snapshot in ``game_snapshot``. A full load writes unpartitioned
tables, which the first merge or withdrawal partitions by day; a warehouse populated by merges is partitioned from the
start. An audit scans every row anyway, so its backfill leaves unpartitioned tables unpartitioned.

Without a ``quarantine``, rows are written without validation. With one, only valid rows go to the tables, and invalid
rows replace their games' previously quarantined rows. Both then match the output of a full load with a quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.loads.full import judge_rows, quarantine_table, with_bad_columns
from scorebook.operators.frames import concat_labelled
from scorebook.operators.joins import lookup_join, split_by_key_match
from scorebook.plans.season import Season
from scorebook.quality.stored import row_differences
from scorebook.schemas import (
    GAME,
    GAME_SNAPSHOT,
    LINESCORE,
    RUNNER_PLAY,
    TABLES,
    TableSpec,
)
from scorebook.session import run_together
from scorebook.sources.partitions import (
    UNDATED_PARTITION,
    day_partition,
    hash_partition,
    collect_partitions,
    record_snapshots,
    replace_games,
    splice_games,
    stored_snapshots,
    with_stored_snapshots,
)
from scorebook.sources.target import create_missing_tables
from scorebook.sources.warehouse import PARTITION_COLUMN, Overwrite, Warehouse
from scorebook.workspace import materialize

AUDIT_DIFFERENCES = "audit_differences"

_WITHDRAWN_SNAPSHOTS_KEY = "withdrawn_snapshots"
_TABLE_NAMES = [spec.name for spec in TABLES]


class UnknownSnapshots(LookupError):
    """Raised when the warehouse contains games but no record of their source snapshots."""


def merge_snapshots(
    deliveries: Season, warehouse: Warehouse, quarantine: Warehouse | None = None
) -> DataFrame:
    """Upsert complete delivered files into the tables and return ``(gamepk, action)`` for the changed games.

    A new game is ``inserted``. A game listed in a snapshot newer than the stored one is ``replaced``, along with all
    its half-innings and plays. A game is ``amended`` if a file for its stored snapshot arrives late or is redelivered
    with different rows. Everything else is ignored, so merges are idempotent and order-independent.
    """
    _ensure_tables(warehouse)
    deliveries = _without_withdrawn(deliveries, warehouse)
    keys = {
        spec.name: deliveries.raw(spec.source).select("gamepk", "snapshot")
        for spec in TABLES
    }
    incoming = materialize(
        concat_labelled("table_name", keys).dropna().distinct(), "delivered-games"
    )
    incoming = materialize(
        with_stored_snapshots(incoming, warehouse), "delivered-games"
    )

    is_newer = F.col("stored").isNull() | (F.col("snapshot") > F.col("stored"))
    newer_games = incoming.where((F.col("table_name") == GAME.name) & is_newer)
    upserts = _explode_table_names(
        newer_games.groupBy("gamepk", "stored").agg(F.max("snapshot").alias("snapshot"))
    )
    amended = _find_amended_games(
        incoming.where(F.col("snapshot") == F.col("stored")),
        deliveries,
        warehouse,
        quarantine,
    )
    changes = _apply_changes(
        upserts.unionByName(amended), deliveries, warehouse, quarantine
    )

    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(is_newer, "replaced")
        .otherwise("amended")
    )
    return changes.select("gamepk", action.alias("action")).distinct()


def withdraw_snapshot(
    season: Season,
    snapshot: str,
    warehouse: Warehouse,
    quarantine: Warehouse | None = None,
) -> DataFrame:
    """Roll back a snapshot and return the ``gamepk`` of each game that was loaded from it.

    Those games revert to their latest remaining snapshot in ``season``, or are deleted if they have none.
    The withdrawal is recorded in the warehouse, so later merges, withdrawals and backfills exclude the snapshot.
    """
    _ensure_tables(warehouse)
    withdrawn = sorted(
        {snapshot, *warehouse.progress.get(_WITHDRAWN_SNAPSHOTS_KEY, [])}
    )
    remaining = season.where(~F.col("snapshot").isin(withdrawn))
    games = (
        stored_snapshots(warehouse)
        .toDF("gamepk", "stored")
        .where(F.col("stored") == snapshot)
    )
    rollbacks = _explode_table_names(games.join(remaining.latest, "gamepk", "left"))
    return (
        _apply_changes(
            rollbacks,
            remaining,
            warehouse,
            quarantine,
            {_WITHDRAWN_SNAPSHOTS_KEY: withdrawn},
        )
        .select("gamepk")
        .distinct()
    )


def audit_and_backfill(
    season: Season, warehouse: Warehouse, quarantine: Warehouse | None = None
) -> DataFrame:
    """Reconcile the tables against a full build of the season and backfill only the games that differ.

    The :func:`row_differences` for each ``table_name`` are written to ``audit_differences`` before the backfill, and
    returned. If there are none, nothing is written. Works regardless of how the tables were loaded.
    """
    season = _without_withdrawn(season, warehouse)
    mismatches = _union_by_table(
        warehouse,
        lambda spec: _find_mismatched_games(
            warehouse.scan_table(spec.name), season, spec, quarantine
        ),
    )
    differences = materialize(mismatches, "differences")
    if differences.isEmpty():
        return differences
    differences = warehouse.store(AUDIT_DIFFERENCES, differences)

    if not warehouse.has_table(GAME_SNAPSHOT):
        warehouse.store(GAME_SNAPSHOT, season.latest)
    stored = stored_snapshots(warehouse).toDF("gamepk", "stored")
    games = materialize(season.latest.join(stored, "gamepk", "full"), "audited-games")
    row_changes = lookup_join(
        differences.select("gamepk", "table_name"), games, ["gamepk"], "left"
    )
    # A game that reappears unchanged in a new snapshot keeps its rows, but they move to that snapshot's partition.
    snapshot_changes = _explode_table_names(
        games.where(~F.col("snapshot").eqNullSafe(F.col("stored")))
    )
    _apply_changes(
        row_changes.unionByName(snapshot_changes).distinct(),
        season,
        warehouse,
        quarantine,
        by_day=False,
    )
    return differences


def stored_games(warehouse: Warehouse) -> DataFrame:
    """Return each stored game's ``snapshot``, scores, and ``halves`` and ``plays`` counts."""
    games = stored_snapshots(warehouse).join(warehouse.scan_table(GAME.name), "gamepk")
    return with_child_counts(
        games.select("gamepk", "snapshot", "awayteamscore", "hometeamscore"), warehouse
    )


def with_child_counts(games: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``halves`` and ``plays``, the child table row counts for each ``gamepk``."""
    for name, spec in {"halves": LINESCORE, "plays": RUNNER_PLAY}.items():
        counts = (
            warehouse.scan_table(spec.name)
            .groupBy("gamepk")
            .agg(F.count("*").alias(name))
        )
        games = games.join(counts, "gamepk", "left").withColumn(
            name, F.zeroifnull(name)
        )
    return games


def _ensure_tables(warehouse: Warehouse) -> None:
    """Ensure that the three tables and ``game_snapshot`` exist."""
    create_missing_tables(warehouse, TABLES)
    if not warehouse.has_table(GAME_SNAPSHOT):
        games = warehouse.scan_table(GAME.name)
        if not games.isEmpty():
            raise UnknownSnapshots(
                f"{warehouse.root} has no {GAME_SNAPSHOT} table; load it from a season again."
            )
        empty_snapshots = games.select(
            "gamepk", F.lit("").alias("snapshot"), F.lit("").alias(PARTITION_COLUMN)
        )
        warehouse.commit(Overwrite(GAME_SNAPSHOT, empty_snapshots))


def _without_withdrawn(season: Season, warehouse: Warehouse) -> Season:
    return season.where(
        ~F.col("snapshot").isin(warehouse.progress.get(_WITHDRAWN_SNAPSHOTS_KEY, []))
    )


def _explode_table_names(games: DataFrame) -> DataFrame:
    return games.withColumn("table_name", F.explode(F.lit(_TABLE_NAMES)))


def _union_by_table(
    warehouse: Warehouse, build_df: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    results = run_together(warehouse.spark, build_df, TABLES)
    return concat_labelled(
        "table_name", {spec.name: df for spec, df in results.items()}
    )


def _find_mismatched_games(
    stored: DataFrame, season: Season, spec: TableSpec, quarantine: Warehouse | None
) -> DataFrame:
    """Return the games whose stored rows differ from the season's. With a quarantine, also compare row validity."""
    if quarantine is None:
        return row_differences(stored, season.table(spec), spec)
    valid_df = stored.select(*spec.columns, F.lit("").alias("bad_columns"))
    actual_df = valid_df.unionByName(
        quarantine.scan_or_empty(quarantine_table(spec), valid_df.schema)
    )
    return row_differences(actual_df, with_bad_columns(season.build(spec), spec), spec)


def _find_amended_games(
    redelivered: DataFrame,
    deliveries: Season,
    warehouse: Warehouse,
    quarantine: Warehouse | None,
) -> DataFrame:
    """Return the (table, game) pairs that were redelivered under their stored snapshot with different rows."""
    partitions = collect_partitions(redelivered, day_partition())
    if not partitions:
        return redelivered

    def diff_table(spec: TableSpec) -> DataFrame:
        games = redelivered.where(F.col("table_name") == spec.name)
        stored, _ = split_by_key_match(
            warehouse.scan_partitions(spec.name, partitions), games.select("gamepk")
        )
        return _find_mismatched_games(stored, deliveries.as_of(games), spec, quarantine)

    return redelivered.join(
        _union_by_table(warehouse, diff_table), ["table_name", "gamepk"], "semi"
    )


def _apply_changes(
    changes: DataFrame,
    season: Season,
    warehouse: Warehouse,
    quarantine: Warehouse | None,
    progress: dict[str, list[str]] | None = None,
    by_day: bool = True,
) -> DataFrame:
    """Apply ``(table_name, gamepk, stored, snapshot)`` changes in a single commit and return them.

    Each change replaces a game's rows from the ``stored`` snapshot with its rows for ``snapshot`` in ``season``.
    The quarantine is committed first, so a job that fails between the two commits detects the same changes on retry.
    """
    changes = materialize(changes, "changes")
    if changes.isEmpty() and not progress:
        return changes
    _partition_by_day(warehouse, _TABLE_NAMES if by_day else [])

    def build_overwrites(spec: TableSpec) -> tuple[Overwrite, Overwrite | None]:
        games = changes.where(F.col("table_name") == spec.name)
        new_rows = season.as_of(games).build(spec)
        partition_col = day_partition().alias(PARTITION_COLUMN)
        if quarantine is None:
            return (
                _replace(
                    warehouse,
                    spec,
                    games,
                    new_rows.select(*spec.columns, partition_col),
                ),
                None,
            )
        valid_df, invalid_df = judge_rows(new_rows, spec, [partition_col])
        return _replace(warehouse, spec, games, valid_df), _build_quarantine_overwrite(
            quarantine, spec, games, invalid_df
        )

    table_writes, quarantine_writes = zip(
        *run_together(warehouse.spark, build_overwrites, TABLES).values()
    )
    snapshot_write = record_snapshots(
        changes.where(F.col("table_name") == GAME.name), warehouse
    )
    if quarantine is not None:
        quarantine.commit(*quarantine_writes)
    warehouse.commit(*table_writes, snapshot_write, progress=progress)
    return changes


def _replace(
    warehouse: Warehouse, spec: TableSpec, games: DataFrame, rows: DataFrame
) -> Overwrite:
    """Build an overwrite replacing the rows of ``games`` in their partitions, or in the full table if unpartitioned."""
    if warehouse.is_partitioned(spec.name):
        partitions = collect_partitions(
            games, day_partition("stored"), day_partition("snapshot")
        )
        return (replace_games if spec is GAME else splice_games)(
            warehouse, spec.name, games, rows, partitions
        )
    _, unchanged_df = split_by_key_match(
        warehouse.scan_table(spec.name), games.select("gamepk")
    )
    return Overwrite(
        spec.name, unchanged_df.select(*spec.columns).union(rows.drop(PARTITION_COLUMN))
    )


def _build_quarantine_overwrite(
    quarantine: Warehouse, spec: TableSpec, games: DataFrame, invalid_df: DataFrame
) -> Overwrite:
    """Build an overwrite replacing the quarantined rows of ``games``, hash-partitioned so no snapshot is needed."""
    table = quarantine_table(spec)
    bucket = hash_partition("gamepk")
    is_partitioned = quarantine.has_table(table) and quarantine.is_partitioned(table)
    buckets = collect_partitions(games, bucket) if is_partitioned else None
    rows = replace_games(quarantine, table, games, invalid_df, buckets).rows
    return Overwrite(table, rows.withColumn(PARTITION_COLUMN, bucket), buckets)


def _partition_by_day(warehouse: Warehouse, tables: list[str]) -> None:
    """Partition ``tables`` by snapshot date and ``game_snapshot`` by hash, unless all are already partitioned."""
    if all(map(warehouse.is_partitioned, [*tables, GAME_SNAPSHOT])):
        return
    snapshots = stored_snapshots(warehouse)
    game_partitions = snapshots.select(
        "gamepk", day_partition().alias(PARTITION_COLUMN)
    )
    fallback = {
        PARTITION_COLUMN: F.coalesce(PARTITION_COLUMN, F.lit(UNDATED_PARTITION))
    }
    warehouse.commit(
        *(
            Overwrite(
                table,
                lookup_join(
                    warehouse.scan_table(table), game_partitions, ["gamepk"], "left"
                ).withColumns(fallback),
            )
            for table in tables
        ),
        Overwrite(
            GAME_SNAPSHOT,
            snapshots.withColumn(PARTITION_COLUMN, hash_partition("gamepk")),
        ),
    )
