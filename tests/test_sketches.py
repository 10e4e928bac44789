"""Tests that sketch estimates are within tolerance of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook.schemas import KINDS
from scorebook.sketches import queries
from scorebook.sketches.activity import approx_active_runners, daily_runner_sketches
from scorebook.sketches.profile import approx_frequent_runners
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["unruly_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.03, abs=1)


def test_active_runners(spark, data_dir):
    game_dates = dict(
        collect_sorted(run_sql("game", data_dir), "gamepk", "officialdate")
    )
    runners_by_period = defaultdict(list)
    for gamepk, runner_id in collect_sorted(
        run_sql("runner_play", data_dir), "gamepk", "runnerid"
    ):
        for period in (
            ("all", f"{game_dates[gamepk]:%Y-%m}") if game_dates[gamepk] else ()
        ):
            runners_by_period[period].append(runner_id)
    expected = [
        (period, approx_count(len(set(ids))), len(ids))
        for period, ids in sorted(runners_by_period.items())
    ]
    assert collect_sorted(queries.approx_active_runners(spark, data_dir)) == expected


def test_daily_sketches_have_bounded_size_and_count_distinct_runners(spark):
    date_expr = "date_add(DATE '2030-04-01', int(id % 7)) AS officialdate"
    daily_sketches = daily_runner_sketches(
        spark.range(600_000).selectExpr(date_expr, "id % 200000 AS runnerid")
    )
    assert daily_sketches.agg(F.max(F.length("runner_sketch"))).first()[0] < 17_000
    expected = [
        (period, approx_count(200_000), 600_000) for period in ("2030-04", "all")
    ]
    assert collect_sorted(approx_active_runners(daily_sketches)) == expected


def test_game_length_quantiles(spark, data_dir):
    at_bats = set(
        collect_sorted(
            run_sql("plays_with_game_type", data_dir),
            "gametype",
            "gamepk",
            "atbatindex",
        )
    )
    lengths = defaultdict(list)
    for (gametype, _), length in Counter(
        row[:2] for row in at_bats if row[0] is not None
    ).items():
        lengths[gametype].append(length)

    quantiles = collect_sorted(queries.approx_game_length_quantiles(spark, data_dir))
    expected = [
        (gametype, p, len(lengths[gametype]))
        for gametype in sorted(lengths)
        for p in (10, 50, 90, 99)
    ]
    assert [row[:3] for row in quantiles] == expected
    for gametype, percentile, game_count, length in quantiles:
        assert length in lengths[gametype]
        assert (
            100 * sum(other <= length for other in lengths[gametype])
            >= (percentile - 1) * game_count
        )
        assert (
            100 * sum(other < length for other in lengths[gametype])
            <= (percentile + 1) * game_count
        )


def test_frequent_runners_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    runner_id = (
        F.when(bucket < 330, -1)
        .when(bucket < 341, -2)
        .when(bucket < 345, -3)
        .when(bucket < 990, F.col("id"))
    )
    actual = collect_sorted(
        approx_frequent_runners(
            spark.range(500_000).select(runner_id.alias("runnerid"))
        )
    )
    assert actual == [
        (-2, pytest.approx(5_500, abs=200), 495_000),
        (-1, pytest.approx(165_000, abs=200), 495_000),
    ]


def test_frequent_runners_match_exact_season_counts(spark, data_dir):
    counts = Counter(
        pq.read_table(f"{data_dir}/raw_runners.parquet")["runnerid"]
        .drop_null()
        .to_pylist()
    )
    expected = [
        (runner_id, n, counts.total())
        for runner_id, n in sorted(counts.items())
        if n >= 0.0075 * counts.total()
    ]
    assert collect_sorted(queries.approx_frequent_runners(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "data_dir", ["unruly_dir", "sample_dir", "empty_dir"], indirect=True
)
def test_feed_profile(spark, data_dir):
    expected = {}
    for kind in KINDS:
        table = pq.read_table(f"{data_dir}/{kind.raw_table}.parquet")
        for name in table.column_names:
            values = set(table[name].drop_null().to_pylist())
            max_length = (
                max(map(len, values), default=None)
                if pa.types.is_string(table[name].type)
                else None
            )
            expected[kind.raw_table, name] = (
                len(table),
                table[name].null_count,
                max_length,
                approx_count(len(values)),
            )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted(queries.approx_feed_profile(spark, data_dir))
    } == expected
