"""Tests for the exact rows and sort order of the six standard reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.functions.ratios import rounded_ratio
from scorebook.reports import runners, wins
from tests.support import game, make_season


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_top_teams_count_only_decided_regular_season_games(example):
    assert collect_tuples(wins.top_teams_by_wins(example.game)) == [
        (20, "Bees", 2),
        (10, "Ants", 1),
    ]


def test_top_k_breaks_ties_by_id_and_name_with_nulls_last(spark):
    winners = [
        (None, "Ants"),
        (20, None),
        (20, "bees"),
        (20, "Bees"),
        (30, "Crows"),
        (30, "Crows"),
    ]
    games = [
        game(n, (99, 0), (team, 1), hometeamname=name)
        for n, (team, name) in enumerate(winners)
    ]
    top_teams = wins.top_teams_by_wins(make_season(spark, games).game, k=4)
    assert collect_tuples(top_teams) == [
        (30, "Crows", 2),
        (20, "Bees", 1),
        (20, "bees", 1),
        (20, None, 1),
    ]


def test_stolen_base_leaders_count_only_confirmed_regular_season_steals(example):
    tables = (example.runner_play, example.game)
    assert collect_tuples(runners.stolen_base_leaders(*tables, min_steals=1)) == [
        (50, "Runner 50", 1)
    ]
    assert collect_tuples(runners.stolen_base_leaders(*tables, min_steals=2)) == []


def test_extra_base_leaders_count_runner_from_first_thrown_out_at_home(example):
    assert collect_tuples(runners.extra_base_leaders(example.runner_play)) == [
        (100, "Runner 100", 2),
        (300, "Runner 300", 1),
    ]


def test_comebacks(example):
    assert collect_tuples(wins.largest_comeback(example.game, example.linescore)) == [
        (1, 20, "Bees", -3)
    ]
    assert collect_tuples(
        wins.comeback_win_leaders(example.game, example.linescore)
    ) == [(10, "Ants", 1), (20, "Bees", 1)]


def test_runner_without_steal_attempts_sorts_first_on_ties(example):
    assert collect_tuples(
        runners.aggressive_runners(example.runner_play, more_than_plays=1)
    ) == [
        (100, "Runner 100", 0.3333, None, 0.3333, 0.0),
        (50, "Runner 50", 0.3333, 0.6667, 0.0, 0.0),
    ]


def test_rounded_ratio_rounds_half_up(spark):
    pairs = spark.createDataFrame(
        [(1, 32), (57, 800), (0, 0), (2**62, 2**63 - 1)], "n BIGINT, d BIGINT"
    )
    assert collect_tuples(pairs.select(rounded_ratio(F.col("n"), F.col("d")))) == [
        (0.0313,),
        (0.0713,),
        (None,),
        (0.5,),
    ]
