"""Pregame and in-game win probability models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.teams import played_games, played_team_games
from scorebook.functions.keys import all_not_null
from scorebook.functions.scores import side_won
from scorebook.models.logistic import Feature, fit_logistic, probability
from scorebook.models.shrinkage import Prior, fit_prior
from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize

DEFAULT_INNINGS = 9


def fit_win_probability(situations: DataFrame, model_path: str) -> None:
    """Fit the batting team's win probability on ``batting_situations`` and save the model to a new directory."""
    fit_logistic(situations, _situation_features(), F.col("won")).save(model_path)


def predict_win_probability(situations: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability``, given ``inning``, ``half``, ``margin`` and ``scheduledinnings``."""
    model = LogisticRegressionModel.load(model_path)
    return situations.withColumn(
        "probability", probability(model, _situation_features())
    )


def _situation_features() -> list[Feature]:
    """Build in-game features. Future runs behave like a random walk, so leads are scaled by sqrt(half-innings left)."""
    is_home = (F.col("half") != 0).cast("int")
    scheduled = F.coalesce("scheduledinnings", F.lit(DEFAULT_INNINGS)).cast("long")
    innings_left = F.greatest(scheduled - F.col("inning"), F.lit(0))
    scale = F.sqrt(2 * innings_left + 2 - is_home)
    return [
        Feature(F.col("margin") / scale, increasing=True),
        Feature(F.col("margin") / scale**2, increasing=True),
        # The home team has one more turn at bat left than its opponent.
        Feature(is_home / scale**2),
        Feature(is_home),
    ]


def games_with_winner(game: DataFrame) -> DataFrame:
    """Filter to games with a winner and non-null team IDs, and add ``home_won``."""
    home_score = F.col("hometeamscore")
    away_score = F.col("awayteamscore")
    decided_games = game.where(
        all_not_null(["hometeamid", "awayteamid"]) & (home_score != away_score)
    )
    return decided_games.withColumn("home_won", side_won(home_score, away_score))


@dataclass(frozen=True, eq=False)
class PregameModel:
    """Predicts home win probability from the difference in team strength, defined as the shrunken mean run margin."""

    teams: DataFrame
    prior: Prior
    curve: LogisticRegressionModel

    @classmethod
    def fit(cls, results: DataFrame) -> PregameModel:
        """Fit the model on the output of :func:`games_with_winner`."""
        margin = F.col("margin")
        team_stats = materialize(
            played_team_games(results)
            .groupBy("team_id")
            .agg(
                F.count("*").alias("games"),
                F.sum(margin).alias("margins"),
                F.sum(margin**2).alias("squares"),
            )
        )
        prior = fit_prior(team_stats, "games", "margins", "squares")
        # Exclude each game from its own teams' strengths; otherwise target leakage would make the model overconfident.
        home_margin = F.col("hometeamscore").cast("long") - F.col("awayteamscore")
        gap = _strength_gap(prior, left_out_games=1, left_out_margin=home_margin)
        return cls(
            team_stats,
            prior,
            fit_logistic(
                _with_team_totals(played_games(results), team_stats),
                [gap],
                F.col("home_won"),
            ),
        )

    def predict(self, matchups: DataFrame) -> DataFrame:
        """Add the home win ``probability``, given ``hometeamid`` and ``awayteamid``. Unseen teams use the prior."""
        win_prob = probability(self.curve, [_strength_gap(self.prior)])
        return _with_team_totals(matchups, self.teams).select(
            *matchups.columns, win_prob.alias("probability")
        )


def _with_team_totals(games: DataFrame, team_stats: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        totals = team_stats.select("team_id", "games", "margins").toDF(
            f"{side}teamid", f"{side}_games", f"{side}_margins"
        )
        games = lookup_join(games, totals, [f"{side}teamid"], "left")
    return games


def _strength_gap(
    prior: Prior, left_out_games: int = 0, left_out_margin: Column | int = 0
) -> Feature:
    home = prior.estimate(
        F.col("home_margins") - left_out_margin, F.col("home_games") - left_out_games
    )
    away = prior.estimate(
        F.col("away_margins") + left_out_margin, F.col("away_games") - left_out_games
    )
    return Feature(home - away, increasing=True)
