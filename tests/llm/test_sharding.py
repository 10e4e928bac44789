"""Tests that the shuffle is a deterministic permutation and produces balanced shards."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import corpus, edge_case_rows
from tests.support import assert_same_rows, collect_sorted, settings


def permuted_ids(spark, count, seed):
    return [
        index
        for _, index in collect_sorted(
            spark.range(count).select("id", permute_index(F.col("id"), count, seed))
        )
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 962, 1_025, 10_001])
def test_permute_index_is_bijective(spark, count):
    assert sorted(permuted_ids(spark, count, seed=count)) == list(range(count))


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    first = permuted_ids(spark, 5_000, seed=0)
    second = permuted_ids(spark, 5_000, seed=1)
    correlations = np.corrcoef([range(5_000), first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    assert np.bincount(np.array(first[:2_000]) % 10).min() > 160


def test_very_large_row_counts_do_not_overflow(spark):
    count = 2**62 + 1
    actual = collect_sorted(
        spark.range(count - 100, count).select(
            permute_index(F.col("id"), count, seed=0)
        )
    )
    assert len(set(actual)) == 100 and all(0 <= index < count for (index,) in actual)


def test_shard_slots_are_contiguous_and_independent_of_input_order_and_partitioning(
    spark,
):
    rows = [
        *edge_case_rows(),
        *((n, "text") for n in range(60)),
        *[(7, "a hot row")] * 40,
    ]
    columns = ("row_number", "doc_id", "text", "shard", "slot")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assignments = collect_sorted(
            assign_shards(corpus(spark, rows, partitions=5), shards=4), *columns
        )
    assert assignments == collect_sorted(
        assign_shards(corpus(spark, rows[::-1], partitions=1), shards=4), *columns
    )
    assert [row[0] for row in assignments] == list(range(len(rows)))
    assert [row[1] for row in assignments] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sorted(4 * slot + shard for *_, shard, slot in assignments) == list(
        range(len(rows))
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    df = spark.range(300).select(
        F.col("id").alias("doc_id"), F.create_map(F.lit(1), F.lit(2)).alias("a.map")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_shards(assign_shards(df, shards=3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(100))


@pytest.mark.parametrize(
    "metadata", ["map('n', id)", "parse_json(string(id))", "array(struct(map(id, 1)))"]
)
def test_assignment_is_deterministic_for_rows_differing_only_in_map_or_variant(
    spark, metadata
):
    def collect_assignments(ids_df):
        df = ids_df.selectExpr("7 AS doc_id", f"{metadata} AS metadata")
        return collect_sorted(
            assign_shards(df, shards=3).selectExpr("string(metadata)", "shard", "slot")
        )

    assert collect_assignments(spark.range(12)) == collect_assignments(
        spark.range(11, -1, -1, numPartitions=1)
    )


def test_empty_input(spark):
    assert assign_shards(corpus(spark, []), shards=4).collect() == []


def test_shuffled_shards_reports_size_and_checksum_per_document(spark, tmp_path):
    corpus(spark, [(1, "é"), (2, None), (3, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = queries.shuffled_shards(spark, str(tmp_path)).drop(
        "shard", "row_number"
    )
    expected_stats = [(1, 18, zlib.crc32("é".encode())), (2, 16, 0), (3, 16, 0)]
    assert_same_rows(actual_df, [(*row, "rows", 0, None) for row in expected_stats])
