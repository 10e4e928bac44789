"""Tests comparing ratings and run expectancy with brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from scorebook.analytics.queries import team_run_expectancy_chain
from scorebook.ratings import odds
from scorebook.ratings.adjusted import schedule_adjusted_ratings
from scorebook.ratings.elo import weekly_elo_ratings
from scorebook.ratings.leagues import league_components
from scorebook.ratings.odds import first_place_odds
from tests.support import (
    assert_same_rows,
    game,
    collect_sorted,
    run_sql,
    make_season,
    stages_of,
)

GAME_COUNTS_BY_LEAGUE = {(1, 2): 6, (-5, 10, 11, 12, 2**53 + 1, 2**53 + 2): 60}
EXCLUDED_GAMES = [
    game(900, (1, 3), (1, 0)),
    game(901, (1, None), (10, 2)),
    game(902, (None, 1), (77, 2)),
]


@pytest.fixture(scope="module")
def results():
    """Return random ``(day, away, away_score, home, home_score)`` results, including ties."""
    rng = Random(3)
    matchups = [
        rng.sample(teams, 2)
        for teams, game_count in GAME_COUNTS_BY_LEAGUE.items()
        for _ in range(game_count)
    ]
    days = [date(2030, 12, 23) + timedelta(days=offset) for offset in range(21)]
    return [
        (rng.choice(days), away, rng.randrange(5), home, rng.randrange(6))
        for away, home in matchups
    ]


@pytest.fixture
def games(spark, results):
    played = [
        game(n, (away, a), (home, h), officialdate=day)
        for n, (day, away, a, home, h) in enumerate(results)
    ]
    return make_season(spark, played + EXCLUDED_GAMES).game


def iter_team_margins(results):
    for day, away, away_score, home, home_score in results:
        yield day, away, home, away_score - home_score
        yield day, home, away, home_score - away_score


def test_league_components_treat_every_game_as_an_edge(games):
    connected_teams = [
        (team, -5, 8) for teams in GAME_COUNTS_BY_LEAGUE for team in teams
    ]
    assert_same_rows(league_components(games), [*connected_teams, (77, 77, 1)])


def test_adjusted_ratings_match_direct_solver(games, results):
    teams = [team for league in GAME_COUNTS_BY_LEAGUE for team in league]
    matchup_counts = np.zeros((len(teams), len(teams)))
    margins = np.zeros(len(teams))
    for _, team, opponent, margin in iter_team_margins(results):
        matchup_counts[teams.index(team), teams.index(opponent)] += 1
        margins[teams.index(team)] += margin
    games_played = matchup_counts.sum(axis=1)
    ratings = np.linalg.solve(
        np.diag(games_played + 10) - matchup_counts, margins + 1000
    )
    assert_same_rows(
        schedule_adjusted_ratings(games), zip(teams, games_played, margins, ratings)
    )


def test_elo_ratings_match_sequential_weekly_updates(games, results):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for week_start, week_margins in groupby(
        sorted(iter_team_margins(results)),
        lambda x: x[0] - timedelta(days=x[0].weekday()),
    ):
        residuals = defaultdict(list)
        for _, team, opponent, margin in week_margins:
            result = 1 if margin > 0 else 0.5 if margin == 0 else 0
            residuals[team].append(
                result - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            )
        for team, team_residuals in residuals.items():
            ratings[team] += 8 * sum(team_residuals)
            expected.append((team, week_start, len(team_residuals), ratings[team]))
    assert_same_rows(weekly_elo_ratings(games), expected)


def test_first_place_odds_approximate_exhaustive_enumeration(spark):
    played = [(1, 2)] * 3 + [(2, 3)] * 2 + [(3, 1)] * 2 + [(7, 8)] * 30
    remaining = [(1, 2), (2, 1), (3, 1), (2, 3), (3, 2), (4, 3), (7, 8)]
    games = [
        game(n, (winner, 2), (loser, 1)) for n, (winner, loser) in enumerate(played)
    ]
    games += [
        game(100 + n, (a, 9), (b, 0), officialdate=date(2030, 8, 1))
        for n, (a, b) in enumerate(remaining)
    ]
    games += [
        game(200, (5, 1), (6, 1)),
        game(201, (1, None), (2, 3)),
        game(202, (4, 1), (0, 0), gametype="S"),
    ]

    wins = Counter(winner for winner, _ in played)
    losses = Counter(loser for _, loser in played)
    leagues = {0: [1, 2, 3, 4], 5: [5, 6], 7: [7, 8]}
    strength = {team: (wins[team] + 10) / (losses[team] + 10) for team in range(9)}
    exact_probs, expected_wins = Counter(), Counter()
    for winners in product(*remaining):
        weight = math.prod(
            strength[team] / (strength[a] + strength[b])
            for team, (a, b) in zip(winners, remaining)
        )
        totals = wins + Counter(winners)
        expected_wins.update({team: weight * total for team, total in totals.items()})
        for teams in leagues.values():
            leaders = [
                team
                for team in teams
                if totals[team] == max(totals[other] for other in teams)
            ]
            exact_probs.update(dict.fromkeys(leaders, weight / len(leaders)))

    def approx_prob(prob):
        return pytest.approx(prob, abs=1e-9 + 0.04 * math.sqrt(abs(prob * (1 - prob))))

    actual = collect_sorted(
        first_place_odds(make_season(spark, games).game, date(2030, 8, 1))
    )
    games_left = Counter(team for pair in remaining for team in pair)
    assert actual == [
        (
            team,
            league,
            wins[team],
            losses[team],
            games_left[team],
            pytest.approx(expected_wins[team]),
            approx_prob(exact_probs[team]),
        )
        for league, teams in leagues.items()
        for team in teams
    ]
    assert sum(prob for *_, prob in actual) == pytest.approx(len(leagues))


def test_trial_draws_match_spark_xxhash64(spark):
    hashes = (
        spark.range(1, 51)
        .selectExpr("id", "xxhash64('game', 7L)", "xxhash64('game', 7L, int(id))")
        .collect()
    )
    assert odds.trial_draws(hashes[0][1], 50).tolist() == [
        draw % 2**32 for *_, draw in hashes
    ]


def test_odds_limit_shuffle_volume_and_are_independent_of_block_size(
    spark, monkeypatch
):
    ring_schedule = make_season(
        spark, [game(n, (n, 1), ((n + 1) % 40, 2)) for n in range(40)]
    ).game
    with stages_of(spark) as stages:
        single_block_odds = collect_sorted(
            first_place_odds(ring_schedule, date(2030, 1, 1), trials=1_000)
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10_000
    monkeypatch.setattr(odds, "_TEAMS_PER_BLOCK", 7)
    assert (
        collect_sorted(first_place_odds(ring_schedule, date(2030, 1, 1), trials=1_000))
        == single_block_odds
    )


def test_team_run_expectancy_matches_fixed_point_iteration(spark, unruly_dir):
    teams_by_game = {
        row["gamepk"]: (row["awayteamid"], row["hometeamid"])
        for row in run_sql("game", unruly_dir).to_pylist()
    }
    states = run_sql("at_bat_states", unruly_dir)
    at_bats = collect_sorted(
        states, "gamepk", "inning", "half", "atbatindex", "outs", "bases", "runs"
    )
    transitions = defaultdict(list)
    for (gamepk, _, side), half_inning_at_bats in groupby(at_bats, lambda row: row[:3]):
        team = teams_by_game[gamepk][side]
        next_state = None
        for *_, outs, bases, runs in reversed(
            list(half_inning_at_bats) if team is not None else []
        ):
            transitions[team, outs, bases].append((runs, next_state))
            next_state = (team, outs, bases)

    values = {}
    for _ in range(300):
        values = {
            state: sum(r + values.get(s, 0) for r, s in outcomes) / len(outcomes)
            for state, outcomes in transitions.items()
        }
    expected = [
        (*state, len(transitions[state]), value) for state, value in values.items()
    ]
    assert_same_rows(team_run_expectancy_chain(spark, unruly_dir), expected)
