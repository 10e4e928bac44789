"""Tests comparing the data quality checks with hand-computed results. All data errors are synthetic."""

from __future__ import annotations

import pytest

from scorebook.quality import queries
from scorebook.sources.queries import locate_game_files
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    write_data_folder,
    make_feed_files,
    game,
    half,
    runner_movement,
    collect_sorted,
)

GAMES = [
    game(1),
    game(1),
    game(2),
    game(2, snapshot=DAY_2),
    game(3),
    game(4),
    game(None),
]
HALF_INNINGS = [
    *[
        half(1, 1, 0, 10, 0),
        half(1, 1, 0, 10, 1),
        half(1, 1, 1, 20, 2),
        half(1, None, 0, 10, 0),
    ],
    # Rows from a stale snapshot, rows with no second team, and rows with no matching game.
    *[half(2, 1, 0, 10, 0)] * 2,
    *[half(3, 1, 0, 10, 0)] * 2,
    *[half(9, 1, 0, 10, 0), half(None, 1, 0, 10, 0)],
]
RUNNER_MOVEMENTS = [
    runner_movement(1, 0, 5, "1B", "2B"),
    runner_movement(1, 0, 5, "2B", "3B"),
    runner_movement(2, 0, None, None, "1B"),
    runner_movement(3, 0, None, None, "1B"),
]

EXPECTED_QUALITY_ROWS = {
    "load_counts": [
        *[("game", "loaded", 4, 4), ("game", "no_game", 1, 0)],
        *[("game", "other_snapshot", 1, 1), ("game", "repeated_key", 1, 1)],
        *[
            ("linescore", "loaded", 2, 1),
            ("linescore", "no_game", 2, 1),
            ("linescore", "null_key", 1, 1),
        ],
        *[("linescore", "other_snapshot", 2, 1), ("linescore", "repeated_key", 1, 1)],
        *[
            ("linescore", "team_count", 2, 1),
            ("runner_play", "loaded", 1, 1),
            ("runner_play", "null_key", 1, 1),
        ],
        *[
            ("runner_play", "other_snapshot", 1, 1),
            ("runner_play", "repeated_key", 1, 1),
        ],
    ],
    "skipped_games": [
        *[("linescore", 2, "other_snapshot", 2), ("linescore", 3, "team_count", 2)],
        *[("linescore", 4, "no_rows", 0), ("linescore", 9, "unlisted", 1)],
        *[
            ("runner_play", 2, "other_snapshot", 1),
            ("runner_play", 3, "null_key", 1),
            ("runner_play", 4, "no_rows", 0),
        ],
    ],
    "check_primary_keys": [
        ("game", "1", "repeated", 2),
        ("linescore", "1/1/0", "repeated", 2),
        ("linescore", "1/null/0", "null_key", 1),
        ("runner_play", "3/0/0/null", "null_key", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_QUALITY_ROWS)
def test_audits_report_every_reason_for_dropped_rows(spark, tmp_path, name):
    assert_same_rows(
        getattr(queries, name)(
            spark, write_data_folder(tmp_path, GAMES, HALF_INNINGS, RUNNER_MOVEMENTS)
        ),
        EXPECTED_QUALITY_ROWS[name],
    )


def test_null_check_ignores_optional_columns_and_empty_strings(spark, tmp_path):
    games = [game(1, (10, None), venueid=None, venuename=""), game(2, venueid=None)]
    data_dir = write_data_folder(
        tmp_path, games, [half(1, 1, 0, 10, None), half(1, 1, 1, 20, 0)]
    )
    counts = collect_sorted(queries.check_required_columns(spark, data_dir))
    assert len(counts) == 14 + 6 + 12
    assert [row for row in counts if row[2]] == [
        ("game", "venueid", 2),
        ("linescore", "battingteam_score_diff", 1),
    ]


def test_value_limits_count_code_points_and_require_full_uuid_match(spark, tmp_path):
    uuid = "0123abcd-ABCD-0000-0000-0123456789ab"
    games = [game(1, gametype="\U0001f600"), game(2, gametype="R ")]
    movements = [
        runner_movement(1, 0, 5, None, "plate", playid=uuid),
        runner_movement(1, 1, 5, None, "1B", playid=uuid + "\n"),
    ]
    counts = collect_sorted(
        queries.check_value_limits(
            spark, write_data_folder(tmp_path, games, legs=movements)
        )
    )
    assert len(counts) == 13
    assert [row[1:] for row in counts if row[3]] == [
        *[("gametype", "max_length", 1), ("endbase", "max_length", 1)],
        *[("playid", "uuid", 1), ("reachedbase", "max_length", 1)],
    ]


def test_score_reconciliation_ignores_missing_sources(spark, tmp_path):
    half_innings = [
        half(1, 1, 0, 10, 1),
        half(1, 1, 1, 20, 2),
        half(2, 1, 0, 10, 1),
        half(2, 1, 1, 20, None),
    ]
    movements = [
        runner_movement(3, 0, 5, None, "score"),
        runner_movement(3, 1, 5, "3B", None, isout=True, outbase="home"),
    ]
    data_dir = write_data_folder(
        tmp_path, [game(gamepk) for gamepk in (1, 2, 3, 4)], half_innings, movements
    )
    assert collect_sorted(queries.reconcile_scores(spark, data_dir)) == [
        (2, 1, 2, 1, 0, None),
        (3, 1, 2, None, None, 1),
    ]


def test_inning_sequence_check_flags_gaps_wrong_teams_and_null_runs_before_last_half(
    spark, tmp_path
):
    valid_rows = [half(1, 1, 0, 10, 1), half(1, 1, 1, 20, None)]
    invalid_rows = [
        half(2, 1, 1, 20, None),
        half(2, 2, 0, 10, 0),
        half(2, 3, 1, 10, None),
    ]
    data_dir = write_data_folder(
        tmp_path, [game(1), game(2)], valid_rows + invalid_rows
    )
    assert collect_sorted(queries.check_inning_sequence(spark, data_dir)) == [
        (2, 2, 1, 1)
    ]


def test_base_spelling_audit_covers_all_raw_rows(spark, tmp_path):
    movements = [
        runner_movement(9, 0, 5, "", "SCORED", snapshot=DAY_2),
        runner_movement(9, 0, 5, "", "21", outbase="4B"),
    ]
    assert collect_sorted(
        queries.base_spelling_audit(
            spark, write_data_folder(tmp_path, [], legs=movements)
        )
    ) == [
        ("end_text", "21", "1B", True, 1, DAY_1),
        ("end_text", "SCORED", "HM", True, 1, DAY_2),
        ("outbase", "4B", "4B", False, 1, DAY_1),
        ("start_text", "", "B", True, 2, DAY_1),
    ]


def test_csv_type_check_reports_only_non_empty_invalid_values(spark, tmp_path):
    games = [
        game(1, (10, "3.0"), (20, None)),
        game(2, (10, "0.5"), officialdate="2030-02-30"),
    ]
    files = make_feed_files(
        "a", games, legs=[runner_movement(1, 0, 5, None, "1B", rbi="yes, twice")]
    )
    assert collect_sorted(
        queries.check_csv_types(spark, write_data_folder(tmp_path, [], files=files))
    ) == [
        ("a", DAY_1, "games", 2, "awayteamscore", "0.5"),
        ("a", DAY_1, "games", 2, "officialdate", "2030-02-30"),
        ("a", DAY_1, "runners", 1, "rbi", "yes, twice"),
    ]


def test_skipped_files_and_games_are_listed_together(spark, tmp_path):
    files = make_feed_files(
        "a",
        [game(1), game(2)],
        [half(1, 1, 0, 10, 0), half(1, 1, 1, 20, 0), half(2, 1, 0, 10, 0)],
    )
    assert collect_sorted(
        queries.skipped_inputs(spark, write_data_folder(tmp_path, [], files=files))
    ) == [
        ("a", DAY_1, "linescores", 2, "team_count"),
        ("a", DAY_1, "runners", None, "header_only"),
    ]


def test_falls_back_to_previous_snapshot_when_games_file_is_malformed(spark, tmp_path):
    files = {
        **make_feed_files("a", [game(1), game(1, snapshot=DAY_2)]),
        f"a/{DAY_3}/sport_1/games.csv": "gamePk\n1\n",
    }
    paths = [
        f"a/{DAY_2}/sport_1/{kind}.csv" for kind in ("games", "linescores", "runners")
    ]
    assert collect_sorted(
        locate_game_files(spark, write_data_folder(tmp_path, [], files=files))
    ) == [("a", 1, DAY_2, 2, *paths)]
