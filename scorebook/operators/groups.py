"""Group-level filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join


def groups_with_distinct(
    df: DataFrame, key: Sequence[str], column: str, expected: int
) -> DataFrame:
    """Return the keys of groups where ``column`` has exactly ``expected`` distinct values and no nulls."""
    distinct_values = df.select(*key, column).distinct()
    counts = distinct_values.groupBy(*key).agg(
        F.count("*").alias("_values"), F.count(column).alias("_known")
    )
    return counts.where(
        (F.col("_values") == expected) & (F.col("_known") == expected)
    ).select(*key)


def keep_groups_with_distinct(
    df: DataFrame, key: Sequence[str], column: str, expected: int
) -> DataFrame:
    """Filter ``df`` to the groups returned by :func:`groups_with_distinct`."""
    return lookup_join(df, groups_with_distinct(df, key, column, expected), key, "semi")
