"""Test CSV feed ingestion. The malformed files used here are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.functions.csv_text import convert
from scorebook.quality.files import header_drift, skipped_files, unusable_files
from scorebook.schemas import (
    BOOLEAN,
    DATE,
    GAMES,
    INT,
    KINDS,
    LINESCORES,
    LONG,
    RUNNERS,
    TIMESTAMP,
)
from scorebook.sources.feed import (
    ArchiveFeed,
    discover_snapshots,
    scan_files,
    scan_text,
)
from scorebook.sources.folders import open_folders, unpack_archive
from scorebook.sources.raw_tables import read_archive
from tests.support import (
    DAY_1,
    assert_same_rows,
    csv_text,
    make_feed_files,
    game,
    half,
    runner_movement,
    collect_sorted,
    write_files,
)

LINESCORE_HEADER = ",".join(LINESCORES.header)


def create_archive_df(spark, file_contents):
    return spark.createDataFrame(
        list(file_contents.items()), "file_path STRING, file_text STRING"
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            INT,
            {"3": 3, "-3.0": -3, "007": 7},
            ["3.00", "3.", "0.5", "+3", " 3", "3\n", "1e3", "2147483648", "٣"],
        ),
        (
            LONG,
            {"9007199254740993.0": 2**53 + 1, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "-"],
        ),
        (BOOLEAN, {"True": True, "fALSE": False}, ["yes", "t", "1", " true"]),
        (
            DATE,
            {"2032-02-29": date(2032, 2, 29)},
            ["2030-02-30", "2030-4-1", "2030-04", "2030-04-01T"],
        ),
        (
            TIMESTAMP,
            {"2030-03-10T02:30:00Z": datetime(2030, 3, 10, 2, 30, tzinfo=timezone.utc)},
            [
                "2030-04-01T24:00:00Z",
                "2030-04-01T19:10:60Z",
                "2030-04-01T19:10:00",
                "2030-04-01 19:10:00Z",
            ],
        ),
    ],
)
def test_convert_accepts_only_strict_formats(spark, data_type, accepted, refused):
    input_df = spark.createDataFrame(
        [(text,) for text in [*accepted, *refused]], "text STRING"
    )
    converted_df = input_df.select(
        F.col("text").alias("spelling"), convert("text", data_type)
    )
    assert dict(collect_sorted(converted_df)) == {**accepted, **dict.fromkeys(refused)}


@examples(max_examples=6, deadline=None, database=None)
@given(
    header=st.just(list(RUNNERS.header))
    | st.permutations([*RUNNERS.header, 'an "odd", name']),
    records=st.lists(
        st.lists(st.text(" ,\"\\#\tNAé😀'", max_size=4), min_size=20, max_size=20),
        min_size=10,
    ),
)
def test_text_round_trips_with_any_column_order(spark, header, records):
    text = csv_text(
        RUNNERS, (dict(zip(RUNNERS.columns, record)) for record in records), header
    )
    scanned_df = scan_text(
        ArchiveFeed(create_archive_df(spark, {"a/b/sport_1/runners.csv": text})),
        RUNNERS,
    )
    assert collect_sorted(scanned_df) == [
        ("a", "b", n, *(x or None for x in record))
        for n, record in enumerate(records, 1)
    ]


def test_scan_keeps_short_and_blank_records_but_skips_empty_lines(spark):
    text = f'\ufeff\n{LINESCORE_HEADER}\r\n\r\n1,2\r\n \n,,,\n""\n\n3,"4"\r'
    scanned_df = scan_files(
        ArchiveFeed(create_archive_df(spark, {"a/b/sport_1/linescores.csv": text})),
        LINESCORES,
    )
    null_rows = [(line_no, None, None) for line_no in (2, 3, 4)]
    assert collect_sorted(scanned_df, "line_no", "gamepk", "inning") == [
        (1, 1, 2),
        *null_rows,
        (5, 3, 4),
    ]


def test_unusable_files_are_reported_with_first_matching_reason(spark, tmp_path):
    file_contents = {
        "a/1/sport_1/games.csv": csv_text(GAMES, [game(1), game(2), game(None)]),
        "a/1/sport_1/linescores.csv": "",
        "a/2/sport_1/games.csv": "<html>\n,,,\n",
        "a/2/sport_1/linescores.csv": f"{LINESCORE_HEADER}\n1,1,0,10,0,0,0,0,\n",
        "a/2/sport_1/runners.csv": csv_text(RUNNERS, []),
    }
    assert collect_sorted(
        skipped_files(open_folders(spark, write_files(tmp_path, file_contents)))
    ) == [
        ("a", "1", "linescores", "empty", 2),
        ("a", "1", "runners", "missing", 2),
        ("a", "2", "games", "missing_column", 0),
        ("a", "2", "linescores", "too_many_fields", 0),
        ("a", "2", "runners", "header_only", 0),
    ]


@pytest.mark.parametrize("part_bytes", [50, 10_000])
def test_skips_file_with_invalid_encoding(spark, tmp_path, part_bytes):
    write_files(tmp_path, make_feed_files("a", [game(1)]))
    (tmp_path / f"a/{DAY_1}/sport_1/games.csv").write_text(
        csv_text(GAMES, [game(1, venuename="Peña")]), "latin-1"
    )
    feed = open_folders(spark, str(tmp_path), part_bytes=part_bytes)
    assert scan_files(feed, GAMES).isEmpty()
    assert ("games", "bad_encoding") in collect_sorted(
        unusable_files(feed), "kind", "reason"
    )


def test_header_comparison_is_case_and_whitespace_sensitive(spark):
    header = LINESCORE_HEADER.replace("gamePk", 'gamepk,"gamepk"').replace(
        "hits", " hits"
    )
    drift_df = header_drift(
        ArchiveFeed(create_archive_df(spark, {"a/b/sport_1/linescores.csv": header}))
    )
    assert collect_sorted(drift_df) == [
        ("a/b/sport_1/linescores.csv", "linescores", "gamePk,hits", " hits,gamepk")
    ]


def test_large_file_is_split_across_tasks_and_preserves_line_order(spark, tmp_path):
    movements = [runner_movement(1, n, 5, None, "1B") for n in range(1, 2001)]
    root = write_files(
        tmp_path,
        {
            "a/b/sport_1/runners.csv": csv_text(
                RUNNERS, movements, list(RUNNERS.header)[::-1]
            )
        },
    )
    scanned_df = scan_files(open_folders(spark, root, part_bytes=4096), RUNNERS)
    assert collect_sorted(scanned_df, "line_no", "atbatindex") == [
        (n, n) for n in range(1, 2001)
    ]
    assert (
        open_folders(spark, root, part_bytes=4096).fetched().stored_parts.count() > 20
    )


def test_split_reads_match_whole_file_reads(spark, unruly_dir, tmp_path):
    archive_df = read_archive(spark, unruly_dir)
    split_feed = open_folders(
        spark, unpack_archive(archive_df, str(tmp_path / "feeds")).root, part_bytes=37
    ).fetched()
    for kind in KINDS:
        assert_same_rows(
            scan_files(split_feed, kind), scan_files(ArchiveFeed(archive_df), kind)
        )
    assert_same_rows(skipped_files(split_feed), skipped_files(ArchiveFeed(archive_df)))


def test_fetched_feed_does_not_reread_source_files(spark, tmp_path):
    file_contents = make_feed_files("east", [game(1)])
    feed = open_folders(spark, write_files(tmp_path, file_contents))
    assert not any(
        path.endswith(".csv") for path in scan_files(feed, GAMES).inputFiles()
    )
    fetched_feed = feed.fetched()
    write_files(tmp_path, dict.fromkeys(file_contents, "changed"))
    assert collect_sorted(scan_files(fetched_feed, GAMES), "gamepk") == [(1,)]
    assert (
        collect_sorted(unusable_files(fetched_feed), "reason") == [("header_only",)] * 2
    )


def test_preserves_hidden_and_percent_encoded_directory_names(spark, tmp_path):
    names = [".west", "100%41", "_east"]
    root = write_files(
        tmp_path,
        {
            path: text
            for name in names
            for path, text in make_feed_files(name, [game(1)]).items()
        },
    )
    assert collect_sorted(scan_files(open_folders(spark, root), GAMES), "feed") == [
        (name,) for name in names
    ]


def test_root_can_be_single_feed_directory(spark, tmp_path):
    feed = open_folders(
        spark, write_files(tmp_path, make_feed_files("east", [game(1)])) + "/east/"
    )
    assert collect_sorted(scan_files(feed, GAMES), "feed", "snapshot", "gamepk") == [
        ("east", DAY_1, 1)
    ]


def test_unpack_preserves_special_characters_and_prevents_path_traversal(
    spark, tmp_path
):
    names = [
        "_hidden",
        ".dot",
        "..",
        "",
        "a b+c",
        "100%",
        "%41",
        "x=1",
        "10:30",
        "[a]*{b}?",
        "Øvré",
        "back\\slash",
    ]
    text = csv_text(LINESCORES, [half(1, 1, 0, 10, 0)])
    archive_df = create_archive_df(
        spark, {f"{name}/{name}/sport_1/linescores.csv": text for name in names}
    )
    feed = unpack_archive(archive_df, str(tmp_path / "the root"))
    assert collect_sorted(scan_files(feed, LINESCORES), "feed", "snapshot") == [
        (name, name) for name in sorted(names)
    ]
    assert_same_rows(
        discover_snapshots(feed), discover_snapshots(ArchiveFeed(archive_df))
    )
    assert [path.name for path in tmp_path.iterdir()] == ["the root"]


def test_reads_only_files_at_expected_paths(spark, tmp_path):
    unexpected_paths = [
        "a/1/sport_12/games.csv",
        "a/2/sport_1/games.csv.bak",
        "a/3/x/sport_1/games.csv",
        "a/sport_1/games.csv",
    ]
    feed = open_folders(
        spark,
        write_files(
            tmp_path,
            dict.fromkeys([*unexpected_paths, "a/notes"], csv_text(GAMES, [game(1)])),
        ),
    )
    assert scan_files(feed, GAMES).isEmpty()
    assert set(collect_sorted(discover_snapshots(feed), "snapshot", "present")) == {
        (s, False) for s in [*"123", "sport_1"]
    }


def test_filters_feeds_by_name(spark, tmp_path):
    root = write_files(
        tmp_path,
        {**make_feed_files("east", [game(1)]), **make_feed_files("west", [game(2)])},
    )
    feed = open_folders(spark, root, feeds=["west"])
    assert collect_sorted(scan_files(feed, GAMES), "feed", "snapshot", "gamepk") == [
        ("west", DAY_1, 2)
    ]
    assert set(collect_sorted(discover_snapshots(feed), "feed")) == {("west",)}


def test_empty_root_has_no_snapshots_or_rows(spark, tmp_path):
    feed = open_folders(spark, str(tmp_path))
    assert discover_snapshots(feed).isEmpty() and scan_files(feed, RUNNERS).isEmpty()
