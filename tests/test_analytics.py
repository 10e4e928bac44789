"""Tests for each analytics query on small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from scorebook.analytics import queries
from tests.support import (
    assert_same_rows,
    write_data_folder,
    game,
    half,
    runner_movement,
    collect_sorted,
)


def game_date_fields(day, **overrides):
    start = datetime(2030, 4, day, 2, tzinfo=timezone.utc)
    return {"gamedate": start, "officialdate": start.date(), **overrides}


def line_score(gamepk, *runs):
    """Build line-score records from the runs in consecutive half-innings, with team 10 away and team 20 at home."""
    return [
        half(gamepk, n // 2 + 1, n % 2, (10, 20)[n % 2], scored, errors=n % 2)
        for n, scored in enumerate(runs)
    ]


def out(at_bat, runner_id, start, out_base, **overrides):
    return runner_movement(
        1, at_bat, runner_id, start, None, isout=True, outbase=out_base, **overrides
    )


SCHEDULE = [
    game(1, (10, 1), (20, 2), **game_date_fields(1)),
    game(2, (10, 0), (20, 5), **game_date_fields(3)),
    game(3, (10, 4), (20, 4), **game_date_fields(6)),
    game(4, (20, 1), (30, 3), **game_date_fields(7, venueid=8)),
    game(5, (30, 0), (10, 6), **game_date_fields(8, gametype="S")),
    # Games with a null score or the same home and away team are excluded.
    game(6, (10, None), (20, 1), **game_date_fields(9)),
    game(7, (30, 2), (30, 1), **game_date_fields(9)),
]
EXPECTED_TEAM_ROWS = {
    "team_standings": [
        (10, 3, 0, 2, 1, 5, 11, 0.0, 3),
        (20, 4, 2, 1, 1, 12, 8, 2 / 3, 1),
        (30, 1, 1, 0, 0, 3, 1, 1.0, 2),
    ],
    "head_to_head": [
        (10, 20, 3, 0, 2, 1, 5, 11),
        (10, 30, 1, 1, 0, 0, 6, 0),
        (20, 30, 1, 0, 1, 0, 1, 3),
    ],
    "team_streaks": [
        *[(10, 1, "L", 2, 1, 2), (10, 2, "T", 1, 3, 3), (10, 3, "W", 1, 5, 5)],
        *[(20, 1, "W", 2, 1, 2), (20, 2, "T", 1, 3, 3), (20, 3, "L", 1, 4, 4)],
        *[(30, 1, "W", 1, 4, 4), (30, 2, "L", 1, 5, 5)],
    ],
    "team_form_by_game": [
        *[
            (10, 1, 1, 0, 0, 0, 0, None),
            (10, 2, 2, 0, 1, 0, -1, 2),
            (10, 3, 3, 0, 2, 0, -6, 3),
        ],
        *[
            (10, 5, 4, 0, 2, 0, -6, 2),
            (20, 1, 1, 0, 0, 0, 0, None),
            (20, 2, 2, 1, 0, 1, 1, 2),
        ],
        *[(20, 3, 3, 2, 0, 2, 6, 3), (20, 4, 4, 2, 0, 2, 6, 1)],
        *[(30, 4, 1, 0, 0, 0, 0, None), (30, 5, 2, 1, 0, 1, 2, 1)],
    ],
    "series_results": [
        (20, 10, date(2030, 4, 1), date(2030, 4, 3), 2, 2, 0, True),
        (20, 10, date(2030, 4, 6), date(2030, 4, 6), 1, 0, 0, False),
        (30, 20, date(2030, 4, 7), date(2030, 4, 7), 1, 1, 0, False),
        (10, 30, date(2030, 4, 8), date(2030, 4, 8), 1, 1, 0, False),
    ],
    "park_factors": [(20, 7, 3, 16 / 3, 1, 4.0, 4 / 3), (30, 8, 1, 4.0, 0, None, None)],
}

# The away team's lead after each half-inning is 2, 0, 1, 0, 0 and -3 in game 1, and 0, -1, 3 and 3 in game 2.
CLOSE_GAMES = [
    game(1, (10, 3), (20, 6), scheduledinnings=2),
    game(2, (10, 4), (20, 1), scheduledinnings=2),
]
HALF_INNINGS = [*line_score(1, 2, 2, 1, 1, 0, 3), *line_score(2, 0, 1, 4, None)]
EXPECTED_INNING_ROWS = {
    "box_scores": [
        *[(1, 10, "2 1 0", 3, 3, 3, 3, 0), (1, 20, "2 1 3", 3, 6, 3, 0, 0)],
        *[(2, 10, "0 4", 2, 4, 2, 2, 0), (2, 20, "1 x", 2, 1, 2, 0, 0)],
    ],
    "lead_changes": [(1, 1, 2, 2, 3), (2, 1, 0, 3, 1)],
    "walk_off_wins": [(1, 20, 3, 3, 0, True)],
    "comeback_rate_by_deficit": [(-3, 1, 0, 0.0), (-2, 1, 1, 1.0), (-1, 1, 1, 1.0)],
    "win_expectancy": [
        *[(1, 0, 0, 2, 1, 0.5), (1, 1, -2, 1, 1, 1.0), (1, 1, 0, 1, 0, 0.0)],
        *[(2, 0, -1, 1, 1, 1.0), (2, 0, 0, 1, 0, 0.0), (2, 1, -1, 1, 1, 1.0)],
        *[(3, 0, 0, 1, 0, 0.0), (3, 1, 0, 1, 1, 1.0)],
    ],
    "half_inning_win_swings": [
        *[(1, 1, 0, 10, 0.5, 0.0), (1, 2, 0, 10, 0.0, 0.0), (1, 3, 0, 10, 0.0, 0.0)],
        *[(1, inning, 1, 20, 1.0, 1.0) for inning in (1, 2, 3)],
        *[(2, 1, 0, 10, 0.5, 1.0), (2, 1, 1, 20, 0.0, 0.0), (2, 2, 0, 10, 1.0, 1.0)],
    ],
}

# Runner 1 walks, steals second and scores on 2's single. Runner 2 is caught stealing while 3 strikes out. Runner 4
# homers and 5 makes the third out. The other team's runner 6 then doubles.
STEAL = {"event": "Steal", "originbase": "1B"}
RUNNER_MOVEMENTS = [
    runner_movement(1, 0, 1, None, "1B", event="Walk", eventtype="walk"),
    runner_movement(1, 1, 1, "1B", "2B", **STEAL, movementreason="r_stolen_base_2b"),
    runner_movement(1, 1, 1, "2B", "3B", playindex=1, originbase="2B"),
    runner_movement(1, 1, 1, "3B", "score", playindex=1, originbase="2B", rbi=True),
    runner_movement(1, 1, 2, None, "1B", playindex=1, eventtype="single"),
    out(2, 2, "1B", "2B", **STEAL, movementreason="r_caught_stealing_2b"),
    out(2, 3, None, "1B", playindex=1, event="Out", eventtype="strikeout"),
    runner_movement(
        1,
        3,
        4,
        None,
        "score",
        event="Home Run",
        eventtype="home_run",
        originbase="",
        rbi=True,
    ),
    out(4, 5, None, "1B", event="Out", eventtype=None),
    runner_movement(1, 5, 6, None, "2B", event="Out", eventtype="double"),
]
EXPECTED_RUNNER_ROWS = {
    "at_bat_states": [
        *[(1, 0, 1, 0, 0, 0, 0), (1, 1, 1, 0, 0, 1, 1), (1, 2, 1, 0, 0, 1, 0)],
        *[(1, 3, 1, 0, 2, 0, 1), (1, 4, 1, 0, 2, 0, 0), (1, 5, 1, 1, 0, 0, 0)],
    ],
    "run_expectancy": [(0, 0, 2, 1.0, 0.5), (0, 1, 2, 1.5, 1.0), (2, 0, 2, 0.5, 0.5)],
    "base_transitions": [
        *[("Home Run", "B", "HM", False, 1, 1.0), ("Walk", "B", "1B", False, 1, 1.0)],
        *[("Out", "B", "1B", True, 2, 2 / 3), ("Out", "B", "2B", False, 1, 1 / 3)],
        *[("Single", "3B", "HM", False, 1, 1.0), ("Single", "B", "1B", False, 1, 1.0)],
        *[("Steal", "1B", "2B", False, 1, 0.5), ("Steal", "1B", "2B", True, 1, 0.5)],
    ],
    "steal_success_by_base": [(1, "1B", 1, 1, 0, 1.0), (2, "1B", 1, 0, 1, 0.0)],
    "runner_trips": [
        *[
            (1, 1, 1, 0, 3, "B>1B>2B>HM", "scored"),
            (1, 2, 1, 1, 2, "B>1B>2B", "out"),
            (1, 3, 1, 2, 1, "B>1B", "out"),
        ],
        *[
            (1, 4, 1, 3, 1, "B>HM", "scored"),
            (1, 5, 1, 4, 1, "B>1B", "out"),
            (1, 6, 1, 5, 1, "B>2B", "left_on"),
        ],
    ],
    "team_running_by_score": [(10, "level", 3, 0, 1, 1)],
    "batting_lines": [
        (1, 1, 0, 0, 0, 0, 1, 0, 0, None, 1.0, None),
        (2, 1, 1, 1, 1, 0, 0, 0, 1, 1.0, 1.0, 1.0),
        (3, 1, 1, 0, 0, 0, 0, 1, 0, 0.0, 0.0, 0.0),
        (4, 1, 1, 1, 4, 1, 0, 0, 1, 1.0, 1.0, 4.0),
        (5, 1, 1, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        (6, 1, 1, 1, 2, 0, 0, 0, 0, 1.0, 1.0, 2.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_TEAM_ROWS)
def test_team_queries_return_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        getattr(queries, name)(spark, write_data_folder(tmp_path, SCHEDULE)),
        EXPECTED_TEAM_ROWS[name],
    )


@pytest.mark.parametrize("name", EXPECTED_INNING_ROWS | EXPECTED_RUNNER_ROWS)
def test_inning_and_runner_queries_return_expected_rows(spark, tmp_path, name):
    data_dir = write_data_folder(tmp_path, CLOSE_GAMES, HALF_INNINGS, RUNNER_MOVEMENTS)
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        (EXPECTED_INNING_ROWS | EXPECTED_RUNNER_ROWS)[name],
    )


def test_null_game_type_is_distinguished_from_subtotal(spark, tmp_path):
    away = (1, 0, 1, 2)
    home = (1, 1, 2, 1)
    total = (2, 1, 3, 3)
    groups = [
        *[
            (0, 10, "away", away),
            (0, 20, "home", home),
            (1, 10, None, away),
            (1, 20, None, home),
        ],
        *[(4, None, "away", away), (4, None, "home", home), (5, None, None, total)],
    ]
    expected = [
        (mask + type_bit, team, None, side, *sums)
        for mask, team, side, sums in groups
        for type_bit in (0, 2)
    ]
    assert_same_rows(
        queries.team_split_totals(
            spark, write_data_folder(tmp_path, [game(1, gametype=None)])
        ),
        expected,
    )


def test_team_form_rolling_window_covers_only_previous_ten_games(spark, tmp_path):
    games = [
        game(1, (10, 9), (20, 0), **game_date_fields(1)),
        *(game(day, **game_date_fields(day)) for day in range(2, 13)),
    ]
    form_df = queries.team_form_by_game(
        spark, write_data_folder(tmp_path, games)
    ).where("team_id = 10 AND game_no > 10")
    actual = collect_sorted(
        form_df, "game_no", "wins_before", "wins_last_ten", "margin_last_ten"
    )
    assert actual == [(11, 1, 1, 0), (12, 1, 0, -10)]


def test_scoring_from_second_in_two_legs_is_flagged_as_hidden_advance(spark, tmp_path):
    movements_df = queries.runner_full_movements(
        spark,
        write_data_folder(
            tmp_path, [game(1)], legs=RUNNER_MOVEMENTS + RUNNER_MOVEMENTS[3:]
        ),
    )
    assert collect_sorted(movements_df.where("legs > 1 OR hidden_advance")) == [
        (1, 1, 1, 1, 2, "2B", "3B", "HM", False, True)
    ]


def test_steal_leaders_keep_third_place_ties_and_count_unranked_months_in_running_total(
    spark, tmp_path
):
    steals = {1: [1] * 4 + [2] * 3 + [3, 3, 4, 4, 5], 2: [5], 3: [6]}
    legs = [
        runner_movement(n, k, runner_id, "1B", "2B", movementreason="Stolen Base")
        for n in steals
        for k, runner_id in enumerate(steals[n])
    ]
    games = [game(1), game(2, officialdate=date(2030, 5, 1)), game(3, gametype="S")]
    expected_april = [
        ("2030-04", *row)
        for row in [(1, 4, 1, 4), (2, 3, 2, 3), (3, 2, 3, 2), (4, 2, 3, 2)]
    ]
    leaders_df = queries.monthly_steal_leaders(
        spark, write_data_folder(tmp_path, games, legs=legs)
    )
    assert collect_sorted(leaders_df) == [*expected_april, ("2030-05", 5, 1, 1, 2)]


def test_scoring_position_conversion_counts_only_second_and_third_base(spark, tmp_path):
    legs = [
        runner_movement(1, 0, 1, "2B", "score", isout=None),
        out(1, 1, "3B", "home"),
        runner_movement(1, 2, 2, "2B", "3B"),
    ]
    data_dir = write_data_folder(
        tmp_path, [game(1)], legs=[*legs, runner_movement(1, 3, 3, "1B", "score")]
    )
    assert_same_rows(
        queries.scoring_position_conversion(spark, data_dir),
        [(1, 2, 1, 1, 0.5, 1.5), (2, 1, 0, 0, 0, 0)],
    )


def test_equal_rates_share_a_percentile(spark, tmp_path):
    advance_counts = {1: (0, 11), 2: (1, 12), 3: (2, 24), 4: (1, 11), 5: (10, 10)}
    legs = [
        runner_movement(1, n, runner_id, "1B", "3B" if n < aggressive else "2B")
        for runner_id, (aggressive, total) in advance_counts.items()
        for n in range(total)
    ]
    actual_df = queries.runner_aggression_percentiles(
        spark, write_data_folder(tmp_path, [game(1)], legs=legs)
    )
    assert_same_rows(
        actual_df,
        [
            (1, 11, 0.0, 0.0),
            (2, 12, 0.0833, 1 / 3),
            (3, 24, 0.0833, 1 / 3),
            (4, 11, 0.0909, 1.0),
        ],
    )


def test_steal_attempts_are_valued_by_run_expectancy(spark, tmp_path):
    """With no outs, run expectancy is 1/3 with bases empty, 1/2 with a runner on first, 1 on second and 0 on third."""
    steal = {"event": "Steal", "movementreason": "stolen_base"}
    legs = [
        *[
            runner_movement(1, 0, 1, None, "1B"),
            runner_movement(1, 1, 1, "1B", "2B", **steal),
            runner_movement(1, 2, 1, "2B", "score"),
        ],
        *[
            runner_movement(1, 3, 2, None, "1B"),
            out(4, 2, "1B", "2B", **steal),
            runner_movement(1, 5, 3, None, "1B"),
        ],
        # No at-bat starts with a runner on second and one out, so this steal's run value is undefined.
        runner_movement(1, 6, 3, "1B", "2B", **steal),
        *[runner_movement(2, 0, 4, None, "3B"), runner_movement(2, 1, 5, None, "1B")],
    ]
    run_values_df = queries.baserunning_run_values(
        spark, write_data_folder(tmp_path, [game(1), game(2)], legs=legs)
    )
    assert_same_rows(run_values_df, [(1, 2, 0, 0.5, 4 / 3), (2, 1, 1, -0.5, 0.0)])
