"""Tests for model accuracy on held-out games and robustness to sparse training data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.models import queries
from scorebook.models.anomalies import MEASURES, game_measures, rank_unusual_games
from scorebook.models.running import (
    StealModel,
    runner_aggression_forecast,
    runner_style_clusters,
)
from scorebook.models.shrinkage import fit_prior
from scorebook.models.winning import (
    PregameModel,
    fit_win_probability,
    games_with_winner,
    predict_win_probability,
)
from tests.support import (
    game,
    half,
    runner_movement,
    collect_sorted,
    run_sql,
    make_season,
)

GAME_STATE_SCHEMA = (
    "inning INT, half INT, margin BIGINT, scheduledinnings INT, won BOOLEAN"
)


@pytest.fixture(scope="module")
def long_season(data_root):
    return str(data_root / "sf0.1")


def relative_squared_error(predictions, label_col: str) -> float:
    """Return the mean squared error relative to that of the best constant prediction."""
    predictions_pdf = predictions.toPandas()
    actual = predictions_pdf[label_col].astype(float)
    return ((predictions_pdf["probability"] - actual) ** 2).mean(
        skipna=False
    ) / actual.var(ddof=0)


def test_win_probability_model_beats_constant_baseline(spark, sample_dir):
    assert (
        relative_squared_error(queries.win_probability_model(spark, sample_dir), "won")
        < 0.75
    )


def test_pregame_model_beats_constant_baseline(spark, long_season):
    assert (
        relative_squared_error(
            queries.pregame_winner_model(spark, long_season), "home_won"
        )
        < 0.95
    )


def test_steal_model_beats_constant_baseline(spark, long_season):
    assert (
        relative_squared_error(
            queries.steal_success_model(spark, long_season), "succeeded"
        )
        < 0.92
    )


def test_aggression_forecast_beats_per_runner_and_overall_baselines(spark, long_season):
    runners = queries.runner_aggression_forecast(spark, long_season).toPandas()
    overall_rate = runners["early_aggressive"].sum() / runners["early_plays"].sum()
    runners = runners[runners["late_plays"] > 0]

    def mse(forecast, weights=None):
        return np.average(
            (forecast - runners["late_aggressive"] / runners["late_plays"]) ** 2,
            weights=weights,
        )

    assert mse(runners["forecast"]) < 0.7 * mse(
        runners["early_aggressive"] / runners["early_plays"]
    )
    assert mse(runners["forecast"], runners["late_plays"]) < 0.95 * mse(
        overall_rate, runners["late_plays"]
    )


@pytest.mark.parametrize(
    ("query", "relation", "key"),
    [
        (
            queries.win_probability_model,
            "batting_situations",
            ("gamepk", "inning", "half", "margin", "won"),
        ),
        (
            queries.steal_success_model,
            "steal_attempts",
            ("gamepk", "atbatindex", "playindex", "runnerid", "startbase"),
        ),
    ],
)
def test_every_held_out_row_gets_a_valid_probability(
    spark, unruly_dir, query, relation, key
):
    game_dates = collect_sorted(run_sql("game", unruly_dir), "gamepk", "officialdate")
    held_out_games = {
        gamepk for gamepk, day in game_dates if day and day >= queries.HELD_OUT_FROM
    }
    predictions = query(spark, unruly_dir).toArrow()
    candidates = collect_sorted(run_sql(relation, unruly_dir), *key)
    assert collect_sorted(predictions, *key) == [
        row for row in candidates if row[0] in held_out_games
    ]
    assert all(0 <= prob <= 1 for prob in predictions["probability"].to_pylist())


def test_win_probability_is_non_decreasing_in_margin_despite_inverted_labels(
    spark, tmp_path
):
    inverted_rows = [
        (inning, 0, margin, 9, margin < 0)
        for inning in range(1, 10)
        for margin in range(-3, 4)
    ]
    fit_win_probability(
        spark.createDataFrame(inverted_rows, GAME_STATE_SCHEMA), str(tmp_path / "model")
    )
    test_df = spark.createDataFrame(
        [(25, 1, margin, None, True) for margin in range(-30, 31)], GAME_STATE_SCHEMA
    )
    predictions = collect_sorted(
        predict_win_probability(test_df, str(tmp_path / "model")),
        "margin",
        "probability",
    )
    assert [prob for _, prob in predictions] == sorted(prob for _, prob in predictions)


def test_unseen_team_is_rated_between_strong_and_weak_teams(spark):
    rng, strength = Random(0), {10: 6, 20: 3, 30: 0}
    matchups = [rng.sample(list(strength), 2) for _ in range(120)]
    games = [
        game(n, *((team, strength[team] + rng.randrange(8)) for team in pair))
        for n, pair in enumerate(matchups)
    ]
    model = PregameModel.fit(games_with_winner(make_season(spark, games).game))
    test_df = spark.createDataFrame(
        [(10, 20), (99, 20), (30, 20)], "hometeamid BIGINT, awayteamid BIGINT"
    )
    assert [
        team
        for _, team in collect_sorted(
            model.predict(test_df), "probability", "hometeamid"
        )
    ] == [30, 99, 10]


def test_steal_probability_stays_below_one_when_all_training_attempts_succeed(spark):
    steals = [
        runner_movement(1, at_bat, 5, "1B", "2B", movementreason="r_stolen_base_2b")
        for at_bat in range(3)
    ]
    model = StealModel.fit(make_season(spark, [game(1)], legs=steals).runner_play)
    attempts = spark.createDataFrame(
        [(5, "1B"), (6, "HP")], "runnerid BIGINT, startbase STRING"
    )
    assert all(
        0.5 < prob < 1
        for (prob,) in collect_sorted(model.predict(attempts), "probability")
    )


def test_late_plays_do_not_leak_into_forecast(unruly):
    is_early = F.col("atbatindex") < 7
    plays = unruly.runner_play
    forecasts = [
        runner_aggression_forecast(df, is_early)
        for df in (plays, plays.where(is_early))
    ]
    with_late, without_late = (
        dict(collect_sorted(df, "runnerid", "forecast")) for df in forecasts
    )
    assert with_late == pytest.approx(without_late)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 200, size=4000)
    successes = rng.binomial(trials, rng.beta(10, 40, size=4000))
    counts_df = spark.createDataFrame(
        zip(trials.tolist(), successes.tolist()), "chances BIGINT, hits BIGINT"
    )
    prior = fit_prior(counts_df, "chances", "hits", "hits")
    assert (prior.mean, prior.weight) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(50, rel=0.15),
    )


def test_runner_style_clusters_are_compact(spark, sample_dir):
    runners = queries.runner_style_clusters(spark, sample_dir).toPandas()
    rates = runners.drop(columns=["runnerid", "style"])
    points = (rates - rates.mean()) / rates.std(ddof=0)
    centers = points.groupby(runners["style"]).mean()
    distances = ((points.to_numpy()[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assert list(centers.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == runners["style"]).mean() >= 0.95
    assert (
        distances[runners.index, runners["style"]].sum()
        <= 0.5 * (points**2).to_numpy().sum()
    )


def test_identical_runners_are_assigned_to_same_cluster(spark):
    movements = [
        runner_movement(1, at_bat, runner, None, "1B")
        for runner in (5, 6)
        for at_bat in range(11)
    ]
    styles = runner_style_clusters(
        make_season(spark, [game(1)], legs=movements).runner_play
    )
    assert collect_sorted(styles) == [(5, 0.0, 0.0, 0.0, 0), (6, 0.0, 0.0, 0.0, 0)]


def test_injected_errors_rank_above_valid_long_and_high_scoring_games(spark):
    rng = Random(0)

    def make_consistent_game(gamepk, halves, runs):
        left_on_base = halves * 3 // 4 + rng.randrange(-3, 4)
        totals = {
            "hits": runs + left_on_base // 2 + rng.randrange(4),
            "errors": rng.randrange(3),
            "leftonbase": left_on_base,
        }
        runner_totals = {
            "movements": 3 * halves + 2 * runs + left_on_base + rng.randrange(6),
            "outs": 3 * halves,
        }
        scores = dict.fromkeys(["final_runs", "line_runs", "runner_runs"], runs)
        return {"gamepk": gamepk, "halves": halves, **scores, **totals, **runner_totals}

    games = [
        make_consistent_game(n, rng.choice([17, 18, 20]), rng.randrange(1, 15))
        for n in range(400)
    ]
    games += [make_consistent_game(400, 40, 9), make_consistent_game(401, 18, 22)]
    games[7]["line_runs"] += 5
    games[8]["outs"] -= 2
    measures = spark.createDataFrame(
        games, ", ".join(f"{name} BIGINT" for name in ("gamepk", *MEASURES))
    )
    ranked = collect_sorted(
        rank_unusual_games(measures), "place", "gamepk", "suspect_measure"
    )
    assert ranked[:2] == [(1, 7, "line_runs"), (2, 8, "outs")]
    assert [rank for rank, *_ in ranked] == list(range(1, 403))


def test_every_scored_game_is_ranked_despite_missing_sources(spark):
    missing_linescores = {1, 3}
    missing_plays = {2, 3, 4}
    runs = {gamepk: gamepk % 7 for gamepk in range(200)}
    # Inflate the final scores of games 0 and 4 so they disagree with the recorded runs.
    games = [
        game(n, (10, score + {0: 5, 4: 3}.get(n, 0)), (20, 0))
        for n, score in runs.items()
    ]
    half_innings = [
        half(n, 1, side, team, team_runs, hits=team_runs + n % 3)
        for n in runs.keys() - missing_linescores
        for side, team, team_runs in [(0, 10, runs[n]), (1, 20, 0)]
    ]
    movements = [
        runner_movement(n, k, 5, None, "score" if k else "1B")
        for n in runs.keys() - missing_plays
        for k in range(runs[n] + 1)
    ]
    season = make_season(
        spark, [*games, game(999, (10, None))], half_innings, movements
    )
    ranked = rank_unusual_games(
        game_measures(season.game, season.linescore, season.runner_play)
    ).toArrow()
    assert collect_sorted(ranked, "place", "gamepk")[:2] == [(1, 0), (2, 4)]
    assert collect_sorted(ranked, "place", "suspect_measure")[0] == (1, "final_runs")
    expected_absent = ["none", "halves", "plays", "both", "plays", *["none"] * 195]
    assert collect_sorted(ranked, "gamepk", "absent") == list(
        enumerate(expected_absent)
    )
