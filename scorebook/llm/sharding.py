"""Deterministically shuffle rows into equal-sized shards using a Feistel permutation of the row numbers.

A row's shard and slot depend only on its row number, the row count and the seed. A new epoch therefore needs no sort,
and slots are assigned without collecting a shard into a single task. Everything here runs in the JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import temp_column_name
from scorebook.workspace import materialize

FEISTEL_ROUNDS = 8

# Cycle walking never revisits an out-of-range value. For up to 1,024 rows there are fewer such values than this
# limit; for larger inputs, each step lands out of range with probability below 1/16.
_MAX_CYCLE_WALK_STEPS = 64


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number`` and the ``shard`` and ``slot`` derived from its seeded permutation, all zero-based.

    Shard sizes differ by at most one row, and slots are contiguous. The result doesn't depend on how the input is
    partitioned or ordered. Every row gets its own slot, including duplicates and rows with null, empty or long
    values; see :func:`number_rows` for tie-breaking. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, row_count = number_rows(df, order_by)
    position_col = temp_column_name()
    shuffled = numbered.withColumn(
        position_col, permute_index(F.col("row_number"), row_count, seed)
    )
    shard_columns = {
        "shard": (F.col(position_col) % shards).cast("int"),
        "slot": _integer_divide(F.col(position_col), shards),
    }
    return shuffled.withColumns(shard_columns).drop(position_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write one Parquet partition ``shard=N`` per shard. Reading its files in name order gives rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a contiguous, zero-based ``row_number`` and return the result with its row count.

    Rows are sorted by ``order_by``, nulls first, with ties broken by a hash of all columns. Identical rows are split
    by source partition so that heavy duplication can't overload a single task.
    """
    hash_col, source_partition_col, partition_col, monotonic_id_col = (
        temp_column_name() for _ in range(4)
    )
    hashable_columns = (_to_hashable(name, dtype) for name, dtype in df.dtypes)
    keyed = df.withColumns(
        {
            hash_col: F.xxhash64(*hashable_columns),
            source_partition_col: F.spark_partition_id(),
        }
    )
    ordered = keyed.repartitionByRange(
        *order_by, hash_col, source_partition_col
    ).sortWithinPartitions(*order_by, hash_col)
    with_ids = ordered.withColumns(
        {
            partition_col: F.spark_partition_id(),
            monotonic_id_col: F.monotonically_increasing_id(),
        }
    )
    materialized = materialize(
        with_ids.drop(hash_col, source_partition_col), "numbered"
    )

    # Collects only one row per partition to the driver.
    partition_stats = sorted(
        materialized.groupBy(partition_col)
        .agg(F.min(monotonic_id_col), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, first_id, partition_size in partition_stats:
        offsets[partition_id], row_count = (
            row_count - first_id,
            row_count + partition_size,
        )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_col
    )
    return (
        materialized.withColumn("row_number", F.col(monotonic_id_col) + offset).drop(
            partition_col, monotonic_id_col
        ),
        row_count,
    )


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map an index in ``[0, count)`` through a seeded permutation of that range.

    The Feistel network's domain size is the smallest perfect square that covers the range (Black and Rogaway, CT-RSA
    2002). Out-of-range results are permuted again until they are in range (cycle walking), preserving the bijection.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, right), F.lit(radix)
        )
        return right * radix + (left + round_hash) % radix

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, feistel_round
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
        apply_feistel(index.cast("long")),
        lambda value, _: F.when(value < count, value).otherwise(apply_feistel(value)),
        lambda value: F.when(value < count, value).otherwise(
            F.raise_error("The cycle walk did not end.")
        ),
    )


def _to_hashable(name: str, dtype: str) -> Column:
    """Return the column, cast to string if it contains maps or variants, which Spark can't hash."""
    column = F.col(f"`{name.replace('`', '``')}`")
    return column.cast("string") if re.search(r"\b(map<|variant\b)", dtype) else column


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
