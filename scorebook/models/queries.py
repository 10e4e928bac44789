"""Fit and apply the models on a data directory. Each function takes ``(spark, data_dir)``.

Predictive models are trained on games before ``held_out_from`` and applied to games on or after that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.analytics.baserunning import steal_attempts
from scorebook.analytics.innings import SITUATION_COLUMNS, batting_situations
from scorebook.models import anomalies, running, winning
from scorebook.schemas import RUNNER_PLAY
from scorebook.sources.raw_tables import read_season
from scorebook.workspace import materialize, new_folder

HELD_OUT_FROM = date(2030, 8, 1)


def win_probability_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a model, then predict the batting team's win probability for each held-out half-inning."""
    season = read_season(spark, data_dir)
    columns = ["gamepk", *SITUATION_COLUMNS, "won", "scheduledinnings"]
    train_df, test_df = _train_test_split(
        batting_situations(season.game, season.linescore), columns, held_out_from
    )
    model_path = new_folder(spark, "win-probability")
    winning.fit_win_probability(train_df, model_path)
    return winning.predict_win_probability(test_df, model_path).drop("scheduledinnings")


def pregame_winner_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the home team's win probability for each held-out game."""
    matchup_cols = ["gamepk", "hometeamid", "awayteamid", "home_won"]
    results = winning.games_with_winner(read_season(spark, data_dir).game)
    train_df, test_df = _train_test_split(
        results, [*matchup_cols, "hometeamscore", "awayteamscore"], held_out_from
    )
    return winning.PregameModel.fit(train_df).predict(test_df.select(*matchup_cols))


def steal_success_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the success probability of each steal attempt in the held-out games."""
    season = read_season(spark, data_dir)
    columns = [
        *RUNNER_PLAY.key,
        "startbase",
        "is_out",
        "movementreason",
        "is_firsttothird",
        "is_secondtohome",
    ]
    train_df, test_df = _train_test_split(
        season.plays_with("officialdate"), columns, held_out_from
    )
    attempts = steal_attempts(test_df).select(
        *RUNNER_PLAY.key, "startbase", (~F.col("is_out")).alias("succeeded")
    )
    return running.StealModel.fit(train_df).predict(attempts)


def runner_aggression_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return each runner's forecast aggression rate for the held-out games, alongside the actual counts."""
    plays = read_season(spark, data_dir).plays_with("officialdate")
    return running.runner_aggression_forecast(
        plays, is_early=F.col("officialdate") < held_out_from
    )


def runner_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the qualified runners into four baserunning styles."""
    return running.runner_style_clusters(read_season(spark, data_dir).runner_play)


def unusual_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games with a final score by how inconsistent their runs, hits, errors and movements are."""
    season = read_season(spark, data_dir)
    return anomalies.rank_unusual_games(
        anomalies.game_measures(season.game, season.linescore, season.runner_play)
    )


def _train_test_split(
    df: DataFrame, columns: list[str], held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` once and split it into train and test sets by ``officialdate``, dropping null dates."""
    examples = materialize(df.select(*columns, "officialdate"), "examples")
    is_train = F.col("officialdate") < held_out_from
    return examples.where(is_train).select(*columns), examples.where(~is_train).select(
        *columns
    )
