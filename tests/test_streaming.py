"""Live tables match their batch equivalents regardless of arrival order, and batch replays are idempotent."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorebook.schemas import GAMES, KINDS, LINESCORES, RUNNERS, FileKind
from scorebook.sources.folders import open_folders
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming import live_tables, settled
from scorebook.streaming.arrivals import BATCH_BYTES, ParquetStreamSource
from scorebook.streaming.batches import LiveTable
from scorebook.streaming.files import (
    UNUSABLE_FILES,
    ingest_folders,
    count_ingested_rows,
    ingested_season,
)
from scorebook.streaming.state import BUFFERED_ROWS
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    make_feed_files,
    game,
    half,
    runner_movement,
    raw_table,
    collect_sorted,
    run_sql,
    write_files,
)


class StreamHarness:
    """Writes rows to a live table's landing directory and resumes its stream."""

    def __init__(self, table: LiveTable, warehouse: Warehouse, landing_dir: Path):
        self.table = table
        self.warehouse = warehouse
        self.landing = landing_dir
        self.files = 0
        for kind in KINDS:
            (landing_dir / kind.raw_table).mkdir()

    def deliver(self, kind: FileKind, rows: pa.Table) -> None:
        self.files += 1
        pq.write_table(rows, self.landing / kind.raw_table / f"{self.files}.parquet")

    def catch_up(self, batch_bytes=BATCH_BYTES):
        self.table.follow(
            ParquetStreamSource(str(self.landing), batch_bytes), self.warehouse
        ).awaitTermination()
        return self.warehouse.scan_table(self.table.name)

    def after(self, kind: FileKind, *rows):
        """Write the rows, process all pending files and return the updated live table."""
        self.deliver(
            kind,
            raw_table(
                kind,
                (
                    {**row, "src_seq": 100 * self.files + i}
                    for i, row in enumerate(rows)
                ),
            ),
        )
        return self.catch_up()


@pytest.fixture
def follow(warehouse, tmp_path):
    return lambda table: StreamHarness(table, warehouse, tmp_path)


@pytest.mark.parametrize(
    ("table", "relation"),
    [
        (live_tables.COMEBACK_WINS, "comeback_wins"),
        (live_tables.TEAM_WINS, "team_wins"),
    ],
)
def test_out_of_order_stream_matches_batch_result(follow, unruly_dir, table, relation):
    stream = follow(table)
    for batch_id in range(3):
        for kind in table.inputs:
            rows = pq.read_table(f"{unruly_dir}/{kind.raw_table}.parquet")
            stream.deliver(
                kind,
                rows.filter(
                    np.random.default_rng(0).integers(3, size=len(rows)) == batch_id
                ),
            )
        result_df = stream.catch_up()
    assert_same_rows(result_df, run_sql(relation, unruly_dir))


def test_late_arriving_older_snapshot_does_not_overwrite_game(follow):
    stream = follow(live_tables.CURRENT_GAMES)
    columns = ("gamepk", "snapshot", "awayteamscore")
    stream.after(GAMES, game(1, (10, 7), snapshot=DAY_2), game(2, (10, 7)))
    assert collect_sorted(
        stream.after(GAMES, game(1), game(2, (10, None))), *columns
    ) == [(1, DAY_2, 7), (2, DAY_1, None)]


def test_rescheduled_game_is_removed_from_previous_windows(follow):
    stream = follow(live_tables.WEEKLY_SCORING)
    midnight = datetime(2030, 5, 10, tzinfo=timezone.utc)
    stream.after(
        GAMES,
        game(1),
        game(2, (10, 5), gamedate=midnight),
        game(3, (10, None), gamedate=midnight),
    )
    windows = collect_sorted(
        stream.after(GAMES, game(1, gamedate=midnight.replace(day=11), snapshot=DAY_2))
    )
    assert [(start.day, games, runs) for start, games, runs in windows] == [
        (4, 1, 7),
        *((day, 2, 10) for day in range(5, 11)),
        (11, 1, 3),
    ]


def test_half_innings_are_buffered_until_listed_and_removed_when_superseded(follow):
    stream = follow(live_tables.RUNNING_SCORES)
    columns = ("half", "battingteam_score_diff")
    assert stream.after(
        LINESCORES, half(1, 1, 0, 10, 2), half(1, 1, 1, 20, 0)
    ).isEmpty()
    assert collect_sorted(stream.after(GAMES, game(1)), *columns) == [(0, 0), (1, -2)]
    assert collect_sorted(stream.after(LINESCORES, half(1, 1, 0, 10, 5)), *columns) == [
        (0, 0),
        (1, -5),
    ]
    assert stream.after(GAMES, game(1, snapshot=DAY_2)).isEmpty()


def test_runner_row_is_removed_when_its_plays_are_retracted(follow):
    stream = follow(live_tables.RUNNER_COUNTERS)
    stream.deliver(
        RUNNERS,
        raw_table(RUNNERS, [runner_movement(1, 0, 5, "1B", "3B", runnerfullname=None)]),
    )
    assert collect_sorted(stream.after(GAMES, game(1))) == [(5, None, 1, 0, 0, 1, 0, 1)]
    assert collect_sorted(
        stream.after(RUNNERS, runner_movement(1, 0, 5, "1B", "2B"))
    ) == [(5, "Runner 5", 0, 0, 0, 0, 0, 1)]


def test_incomplete_delivery_is_resolved_when_missing_rows_arrive(follow):
    stream = follow(live_tables.INCOMPLETE_DELIVERIES)
    assert collect_sorted(stream.after(LINESCORES, half(1, 1, 0, 10, 0))) == [
        (1, DAY_1, 0, 1, 0, "unlisted")
    ]
    assert collect_sorted(stream.after(GAMES, game(1), game(2, (10, None)))) == [
        (1, DAY_1, 1, 1, 0, "children_missing")
    ]
    assert stream.after(RUNNERS, runner_movement(1, 0, 5, None, "1B")).isEmpty()


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_batch_replay_after_crash_is_idempotent(
    follow, warehouse, monkeypatch, committed
):
    stream = follow(live_tables.TEAM_WINS)

    def failing_commit(*changes, **kwargs):
        monkeypatch.undo()
        if committed:
            warehouse.commit(*changes, **kwargs)
        raise OSError("power cut")

    monkeypatch.setattr(warehouse, "commit", failing_commit)
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.after(GAMES, game(1))
    assert collect_sorted(stream.catch_up()) == [(20, "Bees", 1)]
    assert warehouse.version == 1


def test_single_game_batch_reads_and_writes_only_affected_partitions(
    spark, follow, warehouse, monkeypatch
):
    stream = follow(live_tables.RUNNING_SCORES)
    snapshots = {n: f"2030-05-{n % 20 + 1:02}" for n in range(200)}
    half_innings = [
        half(n, 1, side, 10 + 10 * side, 1, snapshot=day)
        for n, day in snapshots.items()
        for side in (0, 1)
    ]
    stream.deliver(LINESCORES, raw_table(LINESCORES, half_innings))
    files_before = set(
        stream.after(
            GAMES, *(game(n, snapshot=day) for n, day in snapshots.items())
        ).inputFiles()
    )

    scanned_partitions = set()
    original_scan = warehouse.scan_partitions

    def spy_scan(table, partitions):
        df = original_scan(table, partitions)
        scanned_partitions.update(
            (table, Path(file).parent.name.partition("=")[2])
            for file in df.inputFiles()
        )
        return df

    stream.deliver(GAMES, raw_table(GAMES, [game(3, snapshot="2030-05-20")]))
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "scan_partitions", spy_scan)
        stream.table.follow(
            ParquetStreamSource(str(stream.landing)), warehouse
        ).awaitTermination()
    game_partitions = {
        (table, day)
        for table in (BUFFERED_ROWS, "linescore")
        for day in (snapshots[3], "2030-05-20")
    }
    assert [table for table, _ in scanned_partitions ^ game_partitions] == [
        "game_snapshot"
    ]
    assert len(files_before - set(warehouse.scan_table("linescore").inputFiles())) == 2
    assert warehouse.scan_table("linescore").count() == 398
    assert collect_sorted(
        warehouse.scan_table(BUFFERED_ROWS).where("gamepk = 3"), "kind"
    ) == [("games",)]


def test_backlog_is_processed_in_batches_and_buffers_latest_listing_per_game(
    follow, warehouse
):
    stream = follow(live_tables.TEAM_WINS)
    for day, away_score in [(DAY_2, 0), (DAY_3, 5), (DAY_1, 1)]:
        stream.deliver(
            GAMES, raw_table(GAMES, [game(1, (10, away_score), snapshot=day)])
        )
    assert collect_sorted(stream.catch_up(batch_bytes=1)) == [(10, "Ants", 1)]
    assert warehouse.version == 3
    assert collect_sorted(warehouse.scan_table(BUFFERED_ROWS), "snapshot") == [(DAY_3,)]


def test_game_is_published_once_and_late_corrections_are_stored_separately(
    follow, warehouse
):
    stream = follow(settled.settled_games(waiting_days=3))
    columns = ("gamepk", "awayteamscore")
    assert stream.after(
        GAMES, game(1, (10, 1)), game(2, (10, 1)), game(2, (10, 4), snapshot=DAY_3)
    ).isEmpty()
    assert collect_sorted(
        stream.after(GAMES, game(3, snapshot="2030-04-04")), *columns
    ) == [(1, 1)]

    late_rows = [
        game(1, (10, 9), snapshot="2030-04-06"),
        game(1, (10, 1), snapshot="2030-04-05"),
    ]
    assert collect_sorted(stream.after(GAMES, *late_rows), *columns) == [(1, 1), (2, 4)]
    assert collect_sorted(warehouse.scan_table(settled.LATE_CORRECTIONS), *columns) == [
        (1, 9)
    ]
    assert collect_sorted(warehouse.scan_table(settled.WAITING_LISTINGS), "gamepk") == [
        (3,)
    ]


def test_late_corrections_include_reverts_and_are_deduplicated(follow, warehouse):
    stream = follow(settled.settled_games())
    stream.after(GAMES, game(1, (10, 1)), game(2, snapshot="2030-04-04"))
    stream.after(GAMES, *[game(1, (10, 9), snapshot="2030-04-05")] * 2)
    stream.after(
        GAMES,
        game(1, (10, 9), snapshot="2030-04-05"),
        game(1, (10, 1), snapshot="2030-04-06"),
    )
    corrections = collect_sorted(
        warehouse.scan_table(settled.LATE_CORRECTIONS), "snapshot", "awayteamscore"
    )
    assert corrections == [("2030-04-05", 9), ("2030-04-06", 1)]
    statuses = collect_sorted(
        settled.game_statuses(warehouse), "gamepk", "status", "late_corrections"
    )
    assert statuses == [(1, "settled", 2), (2, "waiting", 0)]


def test_outlier_snapshot_date_or_long_postponement_does_not_settle_game(follow):
    stream = follow(settled.settled_games())
    outliers = [game(1, snapshot="2300-04-01"), game(4, snapshot="2300-04-01")]
    assert stream.after(
        GAMES,
        game(1),
        game(2, codedgamestate="D"),
        game(3, codedgamestate="C"),
        *outliers,
    ).isEmpty()
    assert collect_sorted(
        stream.after(GAMES, game(5, snapshot="2030-04-08")), "gamepk"
    ) == [(1,), (3,)]


def test_event_date_advances_past_long_gap_after_three_distinct_dates():
    autumn = [date(2030, 10, day) for day in (1, 2)]
    spring = [date(2031, 3, day) for day in (1, 2, 9)]
    assert settled.current_event_date([]) is None
    assert settled.current_event_date(autumn + spring[:2]) == autumn[-1]
    assert (
        settled.current_event_date([*autumn, *spring, date(2300, 4, 1)]) == spring[-1]
    )


def test_each_game_in_dirty_data_is_published_once_or_pending(
    follow, warehouse, unruly_dir
):
    stream = follow(settled.settled_games())
    listings = pq.read_table(f"{unruly_dir}/raw_games.parquet")
    for batch in (listings[:100], listings[100:]):
        stream.deliver(GAMES, batch)
        published = collect_sorted(stream.catch_up(), "gamepk")
    pending = set(
        collect_sorted(warehouse.scan_table(settled.WAITING_LISTINGS), "gamepk")
    )
    assert sorted([*published, *pending]) == collect_sorted(
        run_sql("game", unruly_dir), "gamepk"
    )


def test_files_are_ingested_once_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    root = tmp_path / "feeds"
    initial_files = make_feed_files(
        "_east", [game(1, snapshot=DAY_2), game(2, snapshot=DAY_2)]
    )
    write_files(root, {**initial_files, f"_east/{DAY_2}/sport_1/runners.csv": ""})
    ingest_folders(
        open_folders(spark, str(root), part_bytes=200), warehouse
    ).awaitTermination()

    late_files = make_feed_files(
        "_east",
        [game(3)],
        [half(3, 1, 0, 10, 0)],
        [runner_movement(3, 0, 5, None, "1B")],
    )
    write_files(root, late_files)
    for file_path in late_files:
        os.utime(root / file_path, (1_000_000, 1_000_000))
    ingest_folders(open_folders(spark, str(root)), warehouse).awaitTermination()

    assert collect_sorted(
        count_ingested_rows(warehouse), "snapshot", "kind", "row_count"
    ) == [
        *((DAY_1, kind.name, 1) for kind in KINDS),
        (DAY_2, "games", 2),
    ]
    unusable_files = collect_sorted(
        warehouse.scan_table(UNUSABLE_FILES), "snapshot", "reason"
    )
    assert unusable_files == [(DAY_2, "empty"), (DAY_2, "header_only")]
    assert collect_sorted(
        ingested_season(warehouse).runner_play, "gamepk", "endbase"
    ) == [(3, "1B")]
