"""Test version history, correction and name queries on small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timezone

from scorebook.history import queries
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    write_data_folder,
    game,
    runner_movement,
    collect_sorted,
)

MAY_SNAPSHOT = "2030-05-01"


def test_reverting_to_previous_values_creates_new_version(spark, tmp_path):
    games = [game(1), game(1, (10, 8), snapshot=DAY_2), game(1, snapshot=DAY_2)]
    games += [game(1, snapshot=DAY_3, venuename=None), game(1, snapshot=MAY_SNAPSHOT)]
    history_df = queries.game_history(spark, write_data_folder(tmp_path, games))
    assert collect_sorted(
        history_df, "version_no", "valid_from", "valid_to", "listings", "awayteamscore"
    ) == [
        (1, DAY_1, DAY_3, 2, 1),
        (2, DAY_3, MAY_SNAPSHOT, 1, 1),
        (3, MAY_SNAPSHOT, None, 1, 1),
    ]


def test_play_corrections_compare_last_two_snapshots_per_game(spark, tmp_path):
    games = [*(game(1, snapshot=day) for day in (DAY_1, DAY_2, DAY_3)), game(2)]
    previous_movements = [
        runner_movement(1, at_bat, 5, None, "1B", snapshot=DAY_2)
        for at_bat in (0, 1, 2)
    ]
    latest_movements = [
        runner_movement(1, at_bat, 5, None, end_base, snapshot=DAY_3)
        for at_bat, end_base in [(0, "3B"), (0, "1B"), (1, "1b"), (3, "1B")]
    ]
    data_dir = write_data_folder(
        tmp_path,
        games,
        legs=[
            runner_movement(1, 9, 5, None, "1B"),
            runner_movement(2, 0, 5, None, "1B"),
            *previous_movements,
            *latest_movements,
        ],
    )
    assert collect_sorted(queries.play_corrections(spark, data_dir)) == [
        (1, 1, 0, 5, "changed", "Single", "Single"),
        (1, 2, 0, 5, "removed", "Single", None),
        (1, 3, 0, 5, "added", None, "Single"),
    ]


def test_correction_changes_win_counts_from_its_snapshot_month_onward(spark, tmp_path):
    games = [
        game(1),
        game(2),
        game(1, (10, 9), snapshot=MAY_SNAPSHOT),
        game(2, gametype="S", snapshot="2030-07-04"),
    ]
    assert collect_sorted(
        queries.wins_as_known_by_month(spark, write_data_folder(tmp_path, games))
    ) == [
        ("2030-04", 20, 2),
        ("2030-05", 10, 1),
        ("2030-05", 20, 1),
        ("2030-07", 10, 1),
    ]


def test_tracks_outcomes_of_postponed_games(spark, tmp_path):
    games = [
        game(gamepk, codedgamestate="D", snapshot=day)
        for gamepk, day in [(1, DAY_1), (1, DAY_2), (2, DAY_2), (3, DAY_1)]
    ]
    makeup_game = game(
        1, snapshot=MAY_SNAPSHOT, gamedate=datetime(2030, 5, 1, 1, tzinfo=timezone.utc)
    )
    data_dir = write_data_folder(
        tmp_path,
        [
            *games,
            makeup_game,
            game(2, codedgamestate="C", snapshot=MAY_SNAPSHOT),
            game(4),
        ],
    )
    assert collect_sorted(queries.postponed_game_makeups(spark, data_dir)) == [
        (1, 2, DAY_1, "played", 30),
        (2, 1, DAY_2, "cancelled", None),
        (3, 1, DAY_1, "open", None),
    ]


def test_latest_name_is_current_regardless_of_frequency(spark, tmp_path):
    april, may = date(2030, 4, 1), date(2030, 5, 1)
    games = [
        game(1),
        game(2),
        game(3, (None, 1), officialdate=may, hometeamname="Wasps"),
    ]
    assert collect_sorted(
        queries.team_and_venue_names(spark, write_data_folder(tmp_path, games))
    ) == [
        ("team", 10, "Ants", 2, april, april, True),
        ("team", 20, "Bees", 2, april, april, False),
        ("team", 20, "Wasps", 1, may, may, True),
        ("venue", 7, "The Park", 3, april, may, True),
    ]


def test_runner_directory_counts_name_variants_and_shared_names(spark, tmp_path):
    names = {1: ["Bo", "Bo", "Al", None], 2: ["bo", "Bo"], 3: [None], 4: [None]}
    movements = [
        runner_movement(n % 2, n, runner_id, None, "1B", runnerfullname=name)
        for runner_id in names
        for n, name in enumerate(names[runner_id])
    ]
    assert collect_sorted(
        queries.runner_directory(
            spark, write_data_folder(tmp_path, [game(0), game(1)], legs=movements)
        )
    ) == [
        (1, "Bo", 2, 1, 4, 2),
        (2, "Bo", 2, 1, 2, 2),
        (3, None, 0, 0, 1, 1),
        (4, None, 0, 0, 1, 1),
    ]
