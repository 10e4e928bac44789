"""Joins that handle key skew and avoid shuffling wide rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.keys import all_of
from scorebook.workspace import materialize

# About 150 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 2_000_000
# Keys with a few short value columns need about twice the memory.
MAX_BROADCAST_EXCEPTIONS = MAX_BROADCAST_ROWS // 2


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using a null-safe inner, left, semi or anti join.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A plain join loses this optimization when ``lookup`` was just aggregated
    by the key, or the result is about to be. A null-safe join keeps it, because it shuffles on expressions of the key.
    """
    key_aliases = {name: f"{name}_{uuid.uuid4().hex}" for name in key}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    stored: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Otherwise joins shuffle it."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def split_by_key_match(
    rows: DataFrame, keys: DataFrame, max_keys: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` by a null-safe match on all columns of ``keys``.

    Intended for wide tables with many rows per key. The distinct keys are looked up eagerly, and ``rows`` is then
    joined to the smaller of the matched and unmatched key sets. It is shuffled only if both sets exceed
    ``max_keys``. ``rows`` is read more than once, so it must be deterministic.
    """
    key = keys.columns
    flagged_keys = keys.distinct().withColumn("_matched", F.lit(True))
    key_matches = materialize(
        lookup_join(rows.select(*key).distinct(), flagged_keys, key, "left"), "keys"
    )
    total_count, matched_count = key_matches.agg(
        F.count("*"), F.count("_matched")
    ).first()
    most_keys_match = 2 * matched_count > total_count
    minority_count = min(matched_count, total_count - matched_count)
    majority, minority = rows, rows.limit(0)
    if minority_count:
        minority_keys = key_matches.where(
            F.col("_matched").isNull() == most_keys_match
        ).select(*key)
        minority_keys = (
            F.broadcast(minority_keys) if minority_count <= max_keys else minority_keys
        )
        majority, minority = (
            lookup_join(rows, minority_keys, key, how) for how in ("anti", "semi")
        )
    return (majority, minority) if most_keys_match else (minority, majority)


def join_by_exception(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    max_keys: int = MAX_BROADCAST_EXCEPTIONS,
) -> DataFrame:
    """Run an inner :func:`lookup_join` of wide rows to a narrow table in which many keys share the same values.

    The distinct keys are looked up eagerly. The most common result becomes the default, and only keys with a different
    result are broadcast. ``rows`` is shuffled only if there are more than ``max_keys`` such exceptions. It is read
    more than once, so it must be deterministic.
    """
    value_columns = [name for name in lookup.columns if name not in key]
    if not value_columns:
        matched, _ = split_by_key_match(rows, lookup, max_keys)
        return matched
    lookup_structs = lookup.select(*key, F.struct(*value_columns).alias("_match"))
    key_matches = materialize(
        lookup_join(rows.select(*key).distinct(), lookup_structs, key, "left"), "keys"
    )
    most_common = (
        key_matches.groupBy("_match").count().orderBy(F.desc("count")).limit(1)
    )
    default_match = materialize(
        most_common.select(F.col("_match").alias("_usual")), "usual-values"
    ).scalar()
    exceptions = key_matches.where(
        ~F.col("_match").eqNullSafe(default_match)
    ).withColumn("_listed", F.lit(True))
    if exceptions.count() > max_keys:
        return lookup_join(rows, lookup, key)
    joined = lookup_join(rows, F.broadcast(exceptions), key, "left")
    joined = joined.withColumn(
        "_match", F.when(F.col("_listed"), F.col("_match")).otherwise(default_match)
    )
    return joined.where(F.col("_match").isNotNull()).select(*rows.columns, "_match.*")
