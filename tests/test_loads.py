"""Test the data persisted by each load strategy."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from scorebook.loads.batches import (
    BatchAppendResult,
    monthly_batches,
    try_append_batches,
)
from scorebook.loads.feeds import load_feeds
from scorebook.loads.incremental import (
    UnknownSnapshots,
    audit_and_backfill,
    merge_snapshots,
    withdraw_snapshot,
)
from scorebook.loads.resumable import completed_tables, resume_load
from scorebook.loads.sample import sample_games
from scorebook.plans.season import Season
from scorebook.schemas import GAMES, RUNNERS, TABLES
from scorebook.sources.folders import open_folders
from scorebook.sources.warehouse import Warehouse
from tests import worked_example
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_target_matches_season,
    make_feed_files,
    game,
    half,
    runner_movement,
    collect_sorted,
    make_season,
    write_files,
)
from tests.unruly_season import SNAPSHOTS


def test_each_feed_stops_independently_at_first_rejected_table(
    spark, warehouse, tmp_path
):
    half_innings = [half(1, 1, 0, 10, 0), half(1, 1, 1, 20, 0)]
    # The values with invalid types are synthetic test data.
    tolerated_movements = [
        runner_movement(1, 0, 5, None, "1B", isout="maybe"),
        runner_movement(1, 0, 5, None, "2B", rbi="maybe"),
    ]
    file_contents = {
        **make_feed_files("clean", *worked_example.SOURCE_ROWS),
        **make_feed_files(
            "harmless", [game(1), game("TBD")], half_innings, tolerated_movements
        ),
        **make_feed_files("listed twice", [game(1), game(1)], half_innings),
        **make_feed_files(
            "bad hits", [game(1)], [half(1, 2, 0, 10, 0, hits="many"), *half_innings]
        ),
        **make_feed_files(
            "no runner", [game(1)], legs=[runner_movement(1, 0, None, None, "1B")]
        ),
        "no games/2030-04-01/notes.txt": "",
    }
    report_df = load_feeds(
        open_folders(spark, write_files(tmp_path / "feeds", file_contents)), warehouse
    )

    outcomes = {}
    for feed, _, status, stored_rows in collect_sorted(
        report_df, "feed", "table_name", "status", "stored_rows"
    ):
        outcomes.setdefault(feed, []).append(
            stored_rows if status == "loaded" else status
        )
    assert outcomes == {
        "clean": [6, 10, 13],
        "harmless": [1, 2, 1],
        "listed twice": ["rejected", "not_run", "not_run"],
        "bad hits": [1, "rejected", "not_run"],
        "no runner": [1, 0, "rejected"],
        "no games": ["not_run", "not_run", "not_run"],
    }
    assert collect_sorted(
        warehouse.scan_table("rejections"), "feed", "table_name", "rule_name"
    ) == [
        ("bad hits", "linescore", "type"),
        ("listed twice", "game", "repeated"),
        ("no runner", "runner_play", "null_key"),
    ]
    assert ("no games", "missing") in collect_sorted(
        warehouse.scan_table("skipped_files"), "feed", "reason"
    )


def test_rejected_batch_persists_no_keys(spark, warehouse):
    keys_by_snapshot = {
        "2030-03-01": [1],
        "2030-04-01": [1, 2],
        "2030-05-01": [2, 3],
        "2030-05-02": [3, None],
    }
    season = make_season(
        spark,
        [
            game(key, snapshot=day)
            for day, keys in keys_by_snapshot.items()
            for key in keys
        ],
    )
    assert try_append_batches(monthly_batches(season.raw(GAMES)), warehouse) == [
        BatchAppendResult(
            "2030-03", offered_rows=1, conflicting_keys=0, accepted=True, stored_rows=1
        ),
        BatchAppendResult(
            "2030-04", offered_rows=2, conflicting_keys=1, accepted=False, stored_rows=1
        ),
        BatchAppendResult(
            "2030-05", offered_rows=2, conflicting_keys=0, accepted=True, stored_rows=3
        ),
    ]
    assert collect_sorted(warehouse.scan_table("game"), "gamepk") == [(1,), (2,), (3,)]


def test_out_of_order_merges_match_full_build(unruly, warehouse):
    for snapshots in (SNAPSHOTS[1::2], SNAPSHOTS[0::2]):
        merge_snapshots(unruly.where(F.col("snapshot").isin(snapshots)), warehouse)
    assert_target_matches_season(warehouse, unruly)

    version = warehouse.version
    assert merge_snapshots(unruly, warehouse).isEmpty()
    assert warehouse.version == version


@pytest.mark.parametrize(
    ("earlier_load", "load"),
    [
        (merge_snapshots, merge_snapshots),
        (partial(resume_load, slices=2, max_slices=3), partial(resume_load, slices=1)),
    ],
    ids=["merge", "abandoned resumable load"],
)
def test_load_starts_from_scratch_after_reset(example, warehouse, earlier_load, load):
    earlier_load(example, warehouse)
    warehouse.reset_tables(TABLES)
    load(example, warehouse)
    assert [warehouse.scan_table(spec.name).count() for spec in TABLES] == [6, 10, 13]


@pytest.mark.parametrize("load", [partial(resume_load, slices=2)])
def test_merges_and_withdrawals_after_full_load_match_full_build(
    spark, warehouse, load
):
    older_games = [game(1, (10, 1))]
    newer_games = [game(1, (10, 7), snapshot=DAY_2), game(2, snapshot=DAY_3)]
    half_innings = [
        half(1, 1, side, 10 + 10 * side, 0, snapshot=DAY_2) for side in (0, 1)
    ]
    movements = [runner_movement(1, 0, 5, None, "1B", snapshot=DAY_2)]
    load(make_season(spark, newer_games), warehouse)
    assert merge_snapshots(make_season(spark, older_games), warehouse).isEmpty()

    assert collect_sorted(
        merge_snapshots(make_season(spark, [], half_innings), warehouse)
    ) == [(1, "amended")]
    assert collect_sorted(
        merge_snapshots(make_season(spark, newer_games, legs=movements), warehouse)
    ) == [(1, "amended")]
    full_season = make_season(spark, older_games + newer_games, half_innings, movements)
    assert_target_matches_season(warehouse, full_season)

    unaffected_files = warehouse.scan_partitions("game", [DAY_3]).inputFiles()
    assert collect_sorted(withdraw_snapshot(full_season, DAY_2, warehouse)) == [(1,)]
    assert_target_matches_season(
        warehouse, full_season.where(F.col("snapshot") != DAY_2)
    )
    assert (
        warehouse.scan_partitions("game", [DAY_3]).inputFiles()
        == unaffected_files
        != []
    )


def test_tables_without_snapshot_lineage_allow_backfill_but_reject_withdrawal(
    spark, example, warehouse
):
    games = [game(1, (10, 0), (20, 4)), *worked_example.GAMES[1:], game(77)]
    stale_season = make_season(
        spark, games, worked_example.HALF_INNINGS, worked_example.RUNNER_MOVEMENTS[:-2]
    )
    warehouse.append({spec.name: stale_season.table(spec) for spec in TABLES})
    with pytest.raises(UnknownSnapshots):
        withdraw_snapshot(example, DAY_2, warehouse)

    expected_diffs = [
        ("game", 1, 0, 0, 1),
        ("game", 77, 0, 1, 0),
        ("runner_play", 4, 2, 0, 0),
    ]
    assert collect_sorted(audit_and_backfill(example, warehouse)) == expected_diffs
    assert_target_matches_season(warehouse, example)
    version = warehouse.version
    assert audit_and_backfill(example, warehouse).isEmpty()
    assert (
        warehouse.version,
        collect_sorted(warehouse.scan_table("audit_differences")),
    ) == (version, expected_diffs)


def test_withdrawals_match_build_excluding_withdrawn_snapshots(unruly, warehouse):
    merge_snapshots(unruly, warehouse)
    withdrawn_snapshots = [SNAPSHOTS[-1], SNAPSHOTS[2]]
    for snapshot in withdrawn_snapshots:
        withdraw_snapshot(unruly, snapshot, warehouse)
    assert_target_matches_season(
        warehouse, unruly.where(~F.col("snapshot").isin(withdrawn_snapshots))
    )


def test_later_merge_does_not_restore_withdrawn_snapshot(spark, warehouse):
    games = [
        game(1, (10, 1), snapshot=DAY_1),
        game(1, (10, 7), snapshot=DAY_2),
        game(2, snapshot=DAY_3),
    ]
    season = make_season(spark, games)
    merge_snapshots(season.where(F.col("snapshot") < DAY_3), warehouse)
    withdraw_snapshot(season, DAY_2, warehouse)
    merge_snapshots(season, warehouse)
    assert collect_sorted(warehouse.scan_table("game"), "gamepk", "awayteamscore") == [
        (1, 1),
        (2, 1),
    ]


def test_load_resumes_from_checkpoint_after_mid_table_failure(
    spark, example, warehouse, monkeypatch
):
    original_commit = warehouse.commit

    def fail_on_fourth_slice(*changes, progress):
        if progress["resumable_load"]["slices_done"] == 4:
            raise OSError("power cut")
        original_commit(*changes, progress=progress)

    monkeypatch.setattr(warehouse, "commit", fail_on_fourth_slice)
    with pytest.raises(OSError, match="power cut"):
        resume_load(example, warehouse, slices=2)
    assert warehouse.has_table("game") and not warehouse.has_table("linescore")
    game_files = warehouse.scan_table("game").inputFiles()

    runners_only_season = Season({RUNNERS: example.raw(RUNNERS)}.__getitem__)
    assert (
        resume_load(runners_only_season, Warehouse(spark, warehouse.root), slices=5)
        == 3
    )
    assert_target_matches_season(warehouse, example)
    assert completed_tables(warehouse) == {"game": 1, "linescore": 2, "runner_play": 2}
    assert warehouse.scan_table("game").inputFiles() == game_files

    version = warehouse.version
    assert resume_load(example, warehouse) == 0
    assert warehouse.version == version


def test_sampling_is_stable_when_games_are_added(spark):
    def get_sampled_keys(num_games):
        return collect_sorted(
            sample_games(
                make_season(spark, [game(gamepk) for gamepk in range(num_games)][::-1])
            ).game,
            "gamepk",
        )

    assert (
        get_sampled_keys(200)
        == [row for row in get_sampled_keys(400) if row[0] < 200]
        != []
    )
