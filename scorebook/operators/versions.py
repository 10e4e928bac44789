"""Snapshot selection and record deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.keys import all_not_null
from scorebook.operators.bloom import might_contain
from scorebook.workspace import materialize

_HASHES_PER_TASK = 500_000
# Keys estimated to have at least this many rows are treated as duplicates without an exact count.
_HOT_KEY_ROWS = 100_000
_SAMPLE_FRACTION = 0.001


def latest_snapshot(
    df: DataFrame, key: Sequence[str], version_column: str = "snapshot"
) -> DataFrame:
    """Return the latest version of each key, skipping rows with a null in any key column."""
    return (
        df.where(all_not_null(key))
        .groupBy(*key)
        .agg(F.max(version_column).alias(version_column))
    )


def restrict_to_snapshot(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys and versions in ``snapshots``, such as the output of :func:`latest_snapshot`.

    There is no fallback to another version. ``snapshots`` grows with the data, so it has no broadcast hint.
    """
    return df.join(snapshots, snapshots.columns, "left_semi")


def dedupe_keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = ("src_seq",),
    keys_first: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``.

    Spark applies the rank filter before and after the shuffle, so each task emits at most one row per key
    and heavily duplicated keys do not cause skew.

    Use ``keys_first`` for wide rows with few duplicates. It counts key hashes eagerly and shuffles only the
    potential duplicates. The result is the same as long as ``df`` is deterministic.
    """
    if keys_first:
        maybe_duplicate = _is_duplicate_candidate(df, F.xxhash64(*key))
        return df.where(~maybe_duplicate).union(
            dedupe_keep_last(df.where(maybe_duplicate), key, order_by)
        )
    recency_window = Window.partitionBy(*key).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_recency", F.row_number().over(recency_window))
        .where("_recency = 1")
        .drop("_recency")
    )


def _is_duplicate_candidate(df: DataFrame, key_hash: Column) -> Column:
    """Return a predicate that matches every row with a duplicate key hash, plus a few false positives.

    Hashes are repartitioned into fixed-size tasks before counting. Map-side aggregation would hold all of a task's
    keys in memory while combining very few. A sample determines the partition count and the hot keys to exclude from
    the shuffle. It only affects how work is distributed: no duplicate hash is missed, whichever rows are sampled.
    """
    hashes = df.select(key_hash.alias("hash"))
    count = F.col("count")
    sample_counts = hashes.sample(_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    hot_hash = F.when(count >= _HOT_KEY_ROWS * _SAMPLE_FRACTION, F.col("hash"))
    sample_size, hot_hashes = sample_counts.agg(
        F.zeroifnull(F.sum(count)), F.collect_list(hot_hash)
    ).first()

    num_partitions = int(sample_size / _SAMPLE_FRACTION) // _HASHES_PER_TASK + 1
    counts = (
        hashes.where(~F.col("hash").isin(hot_hashes))
        .repartition(num_partitions, "hash")
        .groupBy("hash")
        .count()
    )
    duplicate_hashes = materialize(
        counts.where(count > 1).select("hash"), "repeated-keys"
    )
    return key_hash.isin(hot_hashes) | might_contain(key_hash, duplicate_hashes)
