"""Test that jobs minimize shuffle volume while returning the same rows as a full shuffle."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from random import Random

import pytest
from pyspark.sql import functions as F

from scorebook.analytics import at_bats
from scorebook.operators.bloom import might_contain
from scorebook.operators.frames import concat_labelled
from scorebook.operators.joins import split_by_key_match
from scorebook.plans.builders import build_runner_play
from scorebook.registry import all_queries
from scorebook.schemas import RUNNER_PLAY, RUNNERS
from scorebook.sources.raw_tables import read_raw
from scorebook.streaming.batches import Batch
from scorebook.streaming.live_tables import RUNNER_COUNTERS
from tests import bulky_season
from tests.support import (
    assert_same_rows,
    write_data_folder,
    make_feed_files,
    game,
    runner_movement,
    collect_sorted,
    run_sql,
    settings,
    stages_of,
)


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    return bulky_season.write(tmp_path_factory.mktemp("bulky"))


@pytest.fixture
def shuffles_of_plays(spark, bulky_dir) -> Callable[[str, str], float]:
    """Return a function that checks a query against its reference SQL and returns shuffle bytes / total runner row bytes."""

    def measure_shuffle_ratio(query_name: str, relation: str) -> float:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_of(
            spark
        ) as stages:
            result = all_queries()[query_name](spark, bulky_dir).toArrow()
        assert_same_rows(
            result, run_sql(relation, bulky_dir).select(result.column_names)
        )
        return (
            sum(stage.shuffleWriteBytes() for stage in stages)
            / bulky_season.TOTAL_PADDING_BYTES
        )

    return measure_shuffle_ratio


@pytest.mark.parametrize(("max_words", "most_others"), [(1, 30_000), (100_000, 300)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most_others):
    hashes_df = spark.range(30_000).select(F.xxhash64("id").alias("hash"))
    matches = collect_sorted(
        spark.range(60_000).where(might_contain(F.xxhash64("id"), hashes_df, max_words))
    )
    assert matches[:30_000] == [(n,) for n in range(30_000)]
    assert len(matches) - 30_000 <= most_others


@pytest.mark.parametrize("max_keys", [0, 10])
@pytest.mark.parametrize(
    "wanted", [[], [1, 1, 9], [None], [1, 2, 3], [1, 2, None], [1, 2, 3, None]]
)
def test_split_by_key_match_separates_matched_and_unmatched_rows(
    spark, wanted, max_keys
):
    rows = list(enumerate([1, 1, 2, 3, None, None]))
    keys_df = spark.createDataFrame([(key,) for key in wanted], "id INT")
    matched_df, unmatched_df = split_by_key_match(
        spark.createDataFrame(rows, "n INT, id BIGINT"), keys_df, max_keys
    )
    assert collect_sorted(matched_df) == [row for row in rows if row[1] in wanted]
    assert collect_sorted(unmatched_df) == [row for row in rows if row[1] not in wanted]


def test_keys_first_does_not_change_output_with_duplicate_rows(unruly):
    runners_df = unruly.raw(RUNNERS).union(unruly.raw(RUNNERS).where("src_seq % 3 = 0"))
    results = (
        build_runner_play(runners_df, unruly.latest, keys_first=keys_first)
        for keys_first in (True, False)
    )
    assert_same_rows(*(plays_df.select(*RUNNER_PLAY.columns) for plays_df in results))


def test_build_shuffles_only_rows_with_duplicate_keys(shuffles_of_plays):
    assert shuffles_of_plays("build_runner_play", "runner_play") < 0.3


def test_merge_shuffles_each_play_once_and_rerun_adds_minimal_shuffle(
    shuffles_of_plays,
):
    assert shuffles_of_plays("merge_new_snapshots", "merge_new_snapshots") < 1.4


def test_resumable_load_stages_slices_without_shuffle(shuffles_of_plays):
    assert shuffles_of_plays("resume_interrupted_load", "resume_interrupted_load") < 0.3


def test_micro_batch_does_not_reshuffle_rows_of_unaffected_games(
    spark, bulky_dir, warehouse
):
    table = RUNNER_COUNTERS
    raw_dfs = {
        kind.name: read_raw(spark, bulky_dir, kind).select(*table.columns(kind))
        for kind in table.inputs
    }
    with stages_of(spark) as stages, ExitStack() as cleanup:
        for remainder in (0, 1):
            batch_df = concat_labelled("kind", raw_dfs).where(
                F.col("gamepk") % 2 == remainder
            )
            warehouse.commit(*table.update(Batch(batch_df, warehouse, cleanup)))
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < 1.4 * bulky_season.TOTAL_PADDING_BYTES
    )
    assert_same_rows(
        warehouse.scan_table(table.name), run_sql("runner_counters", bulky_dir)
    )


def test_at_bat_states_partition_count_scales_with_play_count(
    unruly, unruly_dir, monkeypatch
):
    monkeypatch.setattr(at_bats, "_PLAYS_PER_TASK", unruly.runner_play.count() // 20)
    states_df = at_bats.at_bat_states(unruly.runner_play)
    assert states_df.rdd.getNumPartitions() >= 20
    assert_same_rows(
        at_bats.run_expectancy(states_df), run_sql("run_expectancy", unruly_dir)
    )


def test_feed_load_avoids_shuffling_plays(spark, tmp_path):
    # Pad runnerfullname with 100 bytes of synthetic random data so that it doesn't compress.
    movements = [
        runner_movement(
            1, n, 5, None, "1B", runnerfullname=Random(n).randbytes(50).hex()
        )
        for n in range(5_000)
    ]
    data_dir = write_data_folder(
        tmp_path, [], files=make_feed_files("league", [game(1)], legs=movements)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), stages_of(
        spark
    ) as stages:
        report = collect_sorted(
            all_queries()["load_feed_folders"](spark, data_dir),
            "table_name",
            "stored_rows",
        )
    assert report == [("game", 1), ("linescore", 0), ("runner_play", len(movements))]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 50 * len(movements)


def test_withdrawal_shuffles_plays_only_to_partition_by_day(shuffles_of_plays):
    assert shuffles_of_plays("withdraw_snapshot", "withdraw_snapshot") < 1.4


def test_last_leg_lines_shuffles_keys_instead_of_full_rows(shuffles_of_plays):
    assert shuffles_of_plays("last_leg_lines", "last_leg_lines") < 0.3


def test_joining_plays_to_games_shuffles_at_most_once(shuffles_of_plays):
    assert shuffles_of_plays("plays_with_game_type", "plays_with_game_type") < 1.2


def test_value_limit_check_avoids_shuffling_all_text(shuffles_of_plays):
    assert shuffles_of_plays("check_value_limits", "check_value_limits") < 0.3


def test_caught_stealing_query_avoids_shuffling_all_plays(shuffles_of_plays):
    assert shuffles_of_plays("caught_stealing_plays", "caught_stealing_plays") < 0.3
