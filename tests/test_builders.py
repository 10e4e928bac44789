"""Test the three table builders against hand-computed values and a sequential reference implementation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorebook.functions.bases import normalize_base
from scorebook.plans.builders import games_without_two_teams
from scorebook.plans.season import Season
from scorebook.schemas import LINESCORES, TABLES
from tests import worked_example
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_same_rows,
    game,
    half,
    runner_movement,
    collect_sorted,
    make_season,
)

SCORE_COLUMNS = (
    "gamepk",
    "inning",
    "half",
    "battingteam_score",
    "battingteam_score_diff",
)


def test_tables_match_declared_schemas(example):
    for spec in TABLES:
        assert example.table(spec).dtypes == [
            (column.name, column.dataType.simpleString()) for column in spec.schema
        ]


def test_game_table_keeps_latest_state_per_game(example):
    assert collect_sorted(example.game, "gamepk", "detailedstate") == [
        (1, "Final"),
        (2, "Final"),
        (3, "Final: Tied"),
        (4, "Tie, then decided"),
        (5, "Final"),
        (6, "Cancelled"),
    ]


def test_deduplication_keeps_last_row_of_latest_snapshot_regardless_of_arrival_order(
    spark,
):
    games = [
        game(1, (10, 1), snapshot=DAY_2),
        game(1, (10, None), snapshot=DAY_2),
        game(1, (10, 3), snapshot=DAY_1),
        game(None, snapshot=DAY_3),
    ]
    assert collect_sorted(
        make_season(spark, games).game, "gamepk", "awayteamscore"
    ) == [(1, None)]


def test_scores_and_score_diffs_exclude_current_half_inning(example):
    assert collect_sorted(example.linescore, *SCORE_COLUMNS) == [
        (1, 2, 0, 0, 0),
        (1, 2, 1, 0, -3),
        (1, 10, 0, 3, 2),
        (1, 10, 1, 1, -2),
        (2, 1, 0, 0, 0),
        (2, 1, 1, 0, -2),
        (4, 1, 0, 0, 0),
        (4, 1, 1, 0, -1),
        (4, 2, 0, 1, -1),
        (4, 2, 1, 2, 1),
    ]


def test_reports_games_without_two_batting_teams(example):
    assert collect_sorted(
        games_without_two_teams(example.raw(LINESCORES), example.latest), "gamepk"
    ) == [(3,), (5,), (6,)]


def test_teams_are_counted_before_dropping_duplicates_and_null_keys(spark):
    third_team_overwritten = [
        half(1, 1, 0, 30, 0),
        half(1, 1, 0, 10, 0),
        half(1, 1, 1, 20, 0),
    ]
    second_team_without_inning = [half(2, 1, 0, 10, 0), half(2, None, 1, 20, 0)]
    null_team = [half(3, 1, 0, 10, 0), half(3, 1, 1, 20, 0), half(3, 2, 0, None, 0)]
    half_innings = third_team_overwritten + second_team_without_inning + null_team
    assert collect_sorted(
        make_season(spark, [game(1), game(2), game(3)], half_innings).linescore,
        *SCORE_COLUMNS,
    ) == [(2, 1, 0, 0, 0)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.sampled_from([10, 20]), st.none() | st.integers(-2, 9))),
        min_size=8,
    )
)
def test_running_scores_match_sequential_reference(spark, games):
    half_innings, expected = [], []
    for gamepk, team_runs in enumerate(games):
        totals = {10: 0, 20: 0}
        for index, (team, runs) in enumerate(team_runs):
            half_innings.append(half(gamepk, *divmod(index, 2), team, runs))
            score = totals[team]
            opponent_score = totals[30 - team]
            if len({batting_team for batting_team, _ in team_runs}) == 2:
                expected.append(
                    (
                        gamepk,
                        *divmod(index, 2),
                        score,
                        (
                            None
                            if None in (score, opponent_score)
                            else score - opponent_score
                        ),
                    )
                )
            totals[team] = None if None in (score, runs) else score + runs
    season = make_season(
        spark, [game(gamepk) for gamepk in range(len(games))], half_innings[::-1]
    )
    assert collect_sorted(season.linescore, *SCORE_COLUMNS) == expected


def test_runner_play_derives_bases_and_flags(example):
    columns = (
        "startbase",
        "endbase",
        "reachedbase",
        "is_out",
        "is_risp",
        "is_firsttothird",
        "is_secondtohome",
    )
    assert collect_sorted(example.runner_play, "gamepk", "atbatindex", *columns) == [
        (1, 0, "B", "1B", "1B", False, False, False, False),
        (1, 1, "1B", "3B", "3B", False, False, True, False),
        (1, 2, "1B", "3B", "2B", True, False, True, False),
        (1, 3, "1B", "HM", "3B", True, False, False, False),
        (1, 4, "2B", "HM", "HM", False, True, False, False),
        (1, 5, "2B", "4B", "B", True, True, False, False),
        (1, 6, "2B", "3B", "3B", False, True, False, False),
        (1, 7, "1B", "2B", "2B", False, False, False, False),
        (1, 8, "1B", "2B", "1B", True, False, False, False),
        (1, 9, "1B", "B", "B", None, False, False, False),
        (4, 0, "2B", "HM", "HM", False, True, False, True),
        (4, 1, "1B", "3B", "3B", False, False, True, False),
        (4, 2, "1B", "HM", "HM", False, False, False, False),
    ]


def test_eventtype_holds_event_display_name(example):
    events = {event for (event,) in collect_sorted(example.runner_play, "eventtype")}
    assert events == {"Single", "Double", "Home Run", "Steal"}


def test_normalizes_base_names(spark):
    expected = {
        None: "B",
        "": "B",
        " ": " ",
        "1st": "1B",
        "321": "1B",
        "home 2": "2B",
        "SCORED": "HM",
        "HP": "HP",
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    assert (
        dict(input_df.select("text", normalize_base(F.col("text"))).collect())
        == expected
    )


def test_child_tables_do_not_fall_back_to_older_snapshot(spark):
    half_innings = [half(1, 1, 0, 10, 0), half(1, 1, 1, 20, 0)]
    season = make_season(
        spark,
        [game(1), game(1, snapshot=DAY_2)],
        half_innings,
        [runner_movement(1, 0, 5, None, "1B")],
    )
    assert season.linescore.isEmpty() and season.runner_play.isEmpty()


def test_output_is_unaffected_by_older_snapshot_and_repartitioning(spark, example):
    rows_with_older_snapshot = (
        rows + [{**row, "snapshot": "2030-01-01"} for row in rows[::-1]]
        for rows in worked_example.SOURCE_ROWS
    )
    extended_season = make_season(spark, *rows_with_older_snapshot)
    repartitioned_season = Season(lambda kind: extended_season.raw(kind).repartition(5))
    for spec in TABLES:
        assert_same_rows(repartitioned_season.table(spec), example.table(spec))
