"""Tests comparing the generic operators with brute-force results on skewed data."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.operators.components import connected_components
from scorebook.operators.constraints import check_primary_key
from scorebook.operators.frames import concat_frames, lowercase_columns, project_renamed
from scorebook.operators.joins import lookup_join
from scorebook.operators.linear import solve_conjugate_gradient
from scorebook.operators.ranking import with_rank_counts
from scorebook.operators.running import with_running_totals, with_lookback
from tests.support import assert_same_rows, collect_sorted

VALUES_BY_KEY = {
    "hot": Random(0).choices(range(-5, 6), k=300),
    "short": [4, -1],
    "single": [7],
}


@pytest.fixture
def series(spark):
    rows = [
        (key, n, value)
        for key, values in VALUES_BY_KEY.items()
        for n, value in enumerate(values, start=1)
    ]
    return spark.createDataFrame(
        Random(1).sample(rows, len(rows)), "key STRING, n BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("blocks", [1, 7])
def test_running_totals_accumulate_across_blocks(series, blocks):
    totals = with_running_totals(
        series, ["key"], ["n"], {"place": F.lit(1), "total": F.col("value")}, blocks
    )
    expected = [
        (key, n, n, total)
        for key, values in VALUES_BY_KEY.items()
        for n, total in enumerate(accumulate(values), 1)
    ]
    assert collect_sorted(totals, "key", "n", "place", "total") == expected


def test_running_totals_without_partition_key_are_global(series):
    numbered_df = with_running_totals(
        series, [], ["key", "n"], {"place": F.lit(1)}, blocks=5
    )
    assert [
        row_number
        for *_, row_number in collect_sorted(numbered_df, "key", "n", "place")
    ] == list(range(1, 304))


@pytest.mark.parametrize("block_rows", [3, 16])
def test_lookback_window_spans_block_boundaries(series, block_rows):
    def rolling_sum(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-3, 0))}

    expected = [
        (key, n, sum(v[max(n - 4, 0) : n]))
        for key, v in VALUES_BY_KEY.items()
        for n in range(1, len(v) + 1)
    ]
    assert (
        collect_sorted(
            with_lookback(series, ["key"], "n", 3, rolling_sum, block_rows),
            "key",
            "n",
            "recent",
        )
        == expected
    )


def test_rank_counts_are_equal_for_ties(series):
    values = [value for values in VALUES_BY_KEY.values() for value in values]
    expected = [
        (v, sum(x < v for x in values), sum(x > v for x in values), len(values))
        for v in values
    ]
    assert_same_rows(with_rank_counts(series, "value").drop("key", "n"), expected)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = Random(2).sample(range(200), 200)
    star = [2**60 + n for n in range(30)]
    isolated = [-1]
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star),
        (-1, -1),
        (chain[1], chain[0]),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert_same_rows(
        components,
        [(node, min(nodes)) for nodes in (isolated, chain, star) for node in nodes],
    )


def test_conjugate_gradient_matches_direct_solver(spark):
    weights = np.array([[0, 900, 1, 0], [900, 0, 2, 0], [1, 2, 0, 0], [0, 0, 0, 0]])
    diagonal = weights.sum(axis=1) + 1
    targets = [5, -7, 2, 3]
    equations = spark.createDataFrame(
        zip(range(4), diagonal.tolist(), targets), "node INT, diagonal INT, target INT"
    )
    edges = spark.createDataFrame(
        [(a, b, int(weights[a, b])) for a, b in np.argwhere(weights).tolist()],
        "node INT, neighbor INT, weight INT",
    )
    expected = np.linalg.solve(np.diag(diagonal) - weights, targets)
    assert_same_rows(
        solve_conjugate_gradient(equations, edges, 1e-9), enumerate(expected.tolist())
    )
    with pytest.raises(ArithmeticError):
        solve_conjugate_gradient(equations, edges, 1e-9, max_steps=1)


def test_primary_key_violations_are_classified_by_precedence(spark):
    batch_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, None), (1, None), (2, 1), (3, 1)], "a INT, b INT"
    )
    existing_df = spark.createDataFrame([(1, 1), (2, 1)], "a INT, b INT")
    assert collect_sorted(check_primary_key(batch_df, ["a", "b"], existing_df)) == [
        (1, 1, "repeated", 2),
        (1, None, "null_key", 2),
        (2, 1, "already_stored", 1),
    ]


def test_dataframes_are_projected_and_unioned_by_column_name(spark):
    df = lowercase_columns(
        spark.createDataFrame([("Walk", "walk")], "event STRING, eventType STRING")
    )
    renamed_df = project_renamed(df, {"event": "eventtype"})
    assert renamed_df.columns == ["eventtype"]
    assert collect_sorted(concat_frames([renamed_df, df]), "event", "eventtype") == [
        ("Walk", "walk"),
        (None, "Walk"),
    ]


def test_lookup_join_is_null_safe_and_preserves_other_columns(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "id INT, _twin_id STRING"
    )
    lookup_df = spark.createDataFrame([(1, 10), (None, 30)], "id INT, value INT")
    assert collect_sorted(lookup_join(df, lookup_df, ["id"], "left")) == [
        (1, "a", 10),
        (2, "b", None),
        (None, "c", 30),
    ]
