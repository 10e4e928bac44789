"""Single-pass profiling of raw data before a load, without shuffling the input rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from scorebook.schemas import TEXT
from scorebook.sketches.activity import HLL_LG_CONFIG_K

# The frequent-items sketch tracks this many ids, which bounds each count's error at 0.04% of the total.
MAX_TRACKED_IDS = 10_000


def approx_frequent_runners(
    raw_runners: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return runner ids with an estimated frequency of at least ``min_share``, such as unknown-player placeholders."""
    most_frequent = F.call_function(
        "approx_top_k",
        "runnerid",
        F.lit(math.ceil(1 / min_share)),
        F.lit(MAX_TRACKED_IDS),
    )
    return (
        raw_runners.where(F.col("runnerid").isNotNull())
        .agg(most_frequent.alias("most_frequent"), F.count("*").alias("total_rows"))
        .select(
            F.inline("most_frequent").alias("runnerid", "estimated_rows"), "total_rows"
        )
        .where(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row and null counts, maximum string length and approximate distinct count."""

    def build_profile_expr(field: StructField) -> str:
        column = f"`{field.name}`"
        max_len = f"max(length({column}))" if field.dataType == TEXT else "int(NULL)"
        # Hash each value, because sketches accept only integers and non-empty strings.
        sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LG_CONFIG_K})"
        return f"struct('{field.name}', count(*), count(*) - count({column}), {max_len}, hll_sketch_estimate({sketch}))"

    profiles = df.selectExpr(
        f"array({', '.join(map(build_profile_expr, df.schema))}) AS profiles"
    )
    return profiles.selectExpr(
        "inline(profiles) AS (column_name, row_count, null_count, max_length, distinct_values)"
    )
