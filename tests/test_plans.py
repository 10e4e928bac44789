"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from scorebook.plans.builders import build_runner_play
from scorebook.registry import all_queries
from scorebook.reports.queries import comeback_win_leaders, runner_counters
from scorebook.schemas import RUNNERS
from scorebook.sources.feed import ArchiveFeed, scan_files
from scorebook.sources.raw_tables import read_archive
from tests.support import DAY_1, runner_movement, explain_plan, make_season, settings

DECLARATIVE_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__.split(".")[1] in ("analytics", "quality", "reports")
    and name != "team_run_expectancy_chain"
]


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def all_plans(spark, empty_dir, monkeypatch):
    """Return a function that captures the plans of a query's result and its intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def explain_query(name):
        final_plan = explain_plan(all_queries()[name](spark, empty_dir))
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return explain_query


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_no_python_udf_cartesian_product_forced_broadcast_or_unpartitioned_window(
    all_plans, name
):
    plan = all_plans(name)
    assert not re.search(r"Python|Pandas|Cartesian|Broadcast", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    "name", ["aggressive_runners", "extra_base_leaders", "stolen_base_leaders"]
)
def test_runner_reports_prune_flag_source_columns_before_shuffle(all_plans, name):
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput .*", all_plans(name)))
    assert "runnerfullname#" in shuffle_inputs
    assert not re.search(
        r"\b(event|eventtype|movementreason|start_text|end_text|outbase|startbase)#",
        shuffle_inputs,
    )


@pytest.mark.parametrize(
    ("name", "column", "scans"),
    [
        ("stolen_base_leaders", "snapshot", 2),
        ("load_counts", "snapshot", 3),
        ("skipped_games", "snapshot", 3),
        ("check_primary_keys", "snapshot", 5),
    ],
)
def test_no_redundant_table_scans(all_plans, name, column, scans):
    assert (
        len(re.findall(rf"\) Scan parquet \nOutput .*\b(?:{column})#", all_plans(name)))
        == scans
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, unruly_dir):
    (scan,) = (
        node
        for node in explain_plan(runner_counters(spark, unruly_dir)).split("\n\n")
        if "raw_runners" in node
    )
    assert "IsNotNull(runnerid)" in scan
    assert "playid" not in scan and "responsiblepitcherid" not in scan


def test_partial_deduplication_runs_before_shuffle(unruly):
    for table in (unruly.game, unruly.linescore, unruly.runner_play):
        assert re.search(
            r"row_number\(\), 1, Partial\n\n\(\d+\) Exchange", explain_plan(table)
        )


def test_snapshot_join_and_running_totals_share_one_shuffle(unruly):
    exchanges = re.findall(r"\) Exchange\nInput .*", explain_plan(unruly.linescore))
    assert sum("leftonbase" in exchange for exchange in exchanges) == 2


def test_leaderboard_avoids_global_sort(spark, unruly_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        comeback_win_leaders(spark, unruly_dir)
    )


def test_files_are_parsed_once_without_shuffle(spark, unruly_dir):
    parsed_df = scan_files(ArchiveFeed(read_archive(spark, unruly_dir)), RUNNERS).where(
        "gamepk > 0 AND isout"
    )
    assert "Exchange" not in get_plan_operators(parsed_df)
    assert explain_plan(parsed_df).count("from_csv") == 1


def test_skew_join_splits_large_game_across_tasks(spark):
    template_df = make_season(
        spark, [], legs=[runner_movement(0, 0, 0, None, "1B")]
    ).raw(RUNNERS)
    number = F.col("number")
    movements_df = template_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    ).repartition(12)
    movements_df = movements_df.withColumns(
        {
            "gamepk": F.when(number % 3 > 0, number % 500).otherwise(0),
            "runnerid": number,
        }
    )
    latest_snapshots_df = spark.range(500).select(
        F.col("id").alias("gamepk"), F.lit(DAY_1).alias("snapshot")
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, scaled_down_conf):
        partition_sizes = (
            build_runner_play(movements_df, latest_snapshots_df)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(size for _, size in partition_sizes.collect()) < 10_000
        assert "skew=true" in explain_plan(partition_sizes)
