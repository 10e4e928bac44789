"""Logistic regression over a small set of feature expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.workspace import materialize

# Weight of each positive and negative pseudo-observation. These stabilize fits on small, single-class or empty data.
PRIOR_WEIGHT = 0.05

# Spark can save a model with an infinite bound, but not load it again.
_NO_BOUND = -1e6


@dataclass(frozen=True, eq=False)
class Feature:
    """A non-null numeric feature. If ``increasing`` is set, its coefficient is constrained to be non-negative."""

    value: Column
    increasing: bool = False


def fit_logistic(
    train_df: DataFrame, features: Sequence[Feature], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression on a boolean ``label``, first aggregating identical examples into one weighted row."""
    values = F.array(*(feature.value.cast("double") for feature in features))
    aggregated_df = train_df.groupBy(
        values.alias("values"), label.cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    prior_vectors = [[0.0] * len(features), *np.eye(len(features)).tolist()]
    prior_df = (
        train_df.sparkSession.range(2, numPartitions=1)
        .select(
            F.col("id").cast("double").alias("label"),
            F.explode(F.lit(prior_vectors)).alias("values"),
        )
        .withColumn("weight", F.lit(PRIOR_WEIGHT))
    )
    weighted_df = materialize(aggregated_df.unionByName(prior_df)).withColumn(
        "features", array_to_vector("values")
    )
    lower_bounds = Matrices.dense(
        1,
        len(features),
        [0.0 if feature.increasing else _NO_BOUND for feature in features],
    )
    return LogisticRegression(
        weightCol="weight", lowerBoundsOnCoefficients=lower_bounds, tol=1e-4
    ).fit(weighted_df)


def probability(model: LogisticRegressionModel, features: Sequence[Feature]) -> Column:
    """Return the predicted probability as a native column expression, so scoring stays in whole-stage codegen."""
    log_odds = sum(
        float(weight) * feature.value
        for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))
