"""Baserunning models: steal success prediction, aggression forecasting and style clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.baserunning import steal_attempts
from scorebook.functions.bases import BATTER, SECOND, THIRD
from scorebook.functions.plays import is_steal_attempt
from scorebook.models.logistic import Feature, fit_logistic, probability
from scorebook.models.shrinkage import Prior, fit_prior
from scorebook.operators.joins import lookup_join
from scorebook.reports.runners import is_aggressive, qualified_runners
from scorebook.workspace import materialize

# (numerator, denominator) columns of the historical rates used as proxies for runner speed.
_SPEED_RATE_COLUMNS = (
    ("steals", "attempts"),
    ("attempts", "plays"),
    ("bold_moves", "moves"),
)


@dataclass(frozen=True, eq=False)
class StealModel:
    """Predicts steal success from the starting base and the runner's success, attempt and aggressive advance rates.

    Most runners have few attempts, so the last two rates are as informative about speed as the first.
    """

    runners: DataFrame
    priors: list[Prior]
    curve: LogisticRegressionModel

    @classmethod
    def fit(cls, runner_play: DataFrame) -> StealModel:
        is_attempt = is_steal_attempt(F.col("movementreason"), F.col("is_out"))
        runner_stats = materialize(
            runner_play.groupBy("runnerid").agg(
                F.count("*").alias("plays"),
                F.count_if(is_attempt).alias("attempts"),
                F.count_if(is_attempt & ~F.col("is_out")).alias("steals"),
                F.count_if(F.col("startbase") != BATTER).alias("moves"),
                F.count_if(is_aggressive()).alias("bold_moves"),
            )
        )
        priors = [
            fit_prior(runner_stats, denominator, numerator, numerator)
            for numerator, denominator in _SPEED_RATE_COLUMNS
        ]
        # Exclude each attempt from its own runner's stats to avoid target leakage.
        leave_one_out = {name: F.col(name) - 1 for name in ("plays", "attempts")}
        leave_one_out["steals"] = F.col("steals") - (~F.col("is_out")).cast("int")
        train_df = lookup_join(
            steal_attempts(runner_play), runner_stats, ["runnerid"]
        ).withColumns(leave_one_out)
        return cls(
            runner_stats,
            priors,
            fit_logistic(train_df, _steal_features(priors), ~F.col("is_out")),
        )

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add the ``probability`` of success, given ``runnerid`` and ``startbase``. Unseen runners use the priors."""
        success_prob = probability(self.curve, _steal_features(self.priors))
        joined_df = lookup_join(attempts, self.runners, ["runnerid"], "left")
        return joined_df.select(*attempts.columns, success_prob.alias("probability"))


def _steal_features(priors: list[Prior]) -> list[Feature]:
    speed_features = [
        Feature(
            prior.estimate(F.col(numerator), F.col(denominator)) / (prior.mean or 1.0)
            - 1
        )
        for prior, (numerator, denominator) in zip(priors, _SPEED_RATE_COLUMNS)
    ]
    return [
        *speed_features,
        *(
            Feature((F.col("startbase") == base).cast("int"))
            for base in (SECOND, THIRD)
        ),
    ]


def runner_aggression_forecast(plays: DataFrame, is_early: Column) -> DataFrame:
    """Return each runner's ``forecast`` aggression rate, using only ``is_early`` plays, alongside the actual counts.

    Rates are shrunk toward the overall rate, so runners with small samples don't top the ranking by chance.
    """
    runner_stats = materialize(
        plays.groupBy("runnerid")
        .agg(
            F.count_if(is_early).alias("early_plays"),
            F.count_if(is_early & is_aggressive()).alias("early_aggressive"),
            F.count_if(~is_early).alias("late_plays"),
            F.count_if(~is_early & is_aggressive()).alias("late_aggressive"),
        )
        .where(F.col("early_plays") > 0)
    )
    prior = fit_prior(
        runner_stats, "early_plays", "early_aggressive", "early_aggressive"
    )
    return runner_stats.withColumn(
        "forecast", prior.estimate(F.col("early_aggressive"), F.col("early_plays"))
    )


def runner_style_clusters(
    runner_play: DataFrame,
    num_clusters: int = 4,
    play_threshold: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster the qualified runners into ``num_clusters`` styles using k-means on three standardized rates."""
    counts = {
        "aggressive_rate": F.col("aggressive_runs"),
        "steal_attempt_rate": F.col("successful_stolen_bases")
        + F.col("caught_stealing"),
        "extra_base_rate": F.col("extra_bases_taken_on_singles")
        + F.col("extra_bases_taken_on_doubles"),
    }
    rates = materialize(
        qualified_runners(runner_play, play_threshold, by=["runnerid"]).select(
            "runnerid",
            *(
                (count / F.col("total_plays")).alias(name)
                for name, count in counts.items()
            ),
        )
    )
    num_runners, *stddevs = rates.agg(
        F.count("*"), *(F.stddev_pop(name) for name in counts)
    ).first()
    if num_runners == 0:
        return rates.withColumn("style", F.lit(0))
    # Centering doesn't affect distances, so scaling is enough.
    scaled = F.array(
        *(F.col(name) / (stddev or 1.0) for name, stddev in zip(counts, stddevs))
    )
    features_df = rates.withColumn("features", array_to_vector(scaled))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="style",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
