"""Top-k and ranking operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.running import with_running_totals
from scorebook.workspace import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None) -> DataFrame:
    """Sort by ``order_by`` and limit to ``k`` rows if given. With a limit, each task keeps only its local top ``k``."""
    ranked = df.orderBy(*order_by)
    return ranked if k is None else ranked.limit(k)


def with_rank_counts(df: DataFrame, value_column: str) -> DataFrame:
    """Add the counts of rows with a lower value (``rows_below``), a higher one (``rows_above``) and ``rows_in_all``.

    Values must be non-null. Rows are aggregated by value before sorting, so frequent values do not cause skew.
    """
    df = materialize(df)
    histogram = df.groupBy(value_column).agg(F.count("*").alias("_equal"))
    total_rows = df.agg(F.count("*")).scalar()
    rank_counts = with_running_totals(
        histogram, [], [value_column], {"_up_to": F.col("_equal")}
    ).select(
        value_column,
        (F.col("_up_to") - F.col("_equal")).alias("rows_below"),
        (total_rows - F.col("_up_to")).alias("rows_above"),
        total_rows.alias("rows_in_all"),
    )
    return lookup_join(df, rank_counts, [value_column])
