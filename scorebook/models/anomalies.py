"""Anomaly detection for games with inconsistent statistics, which usually indicate a scorekeeping error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.bases import is_run
from scorebook.functions.keys import all_not_null
from scorebook.functions.scores import total_runs
from scorebook.operators.frames import concat_frames
from scorebook.operators.running import with_running_totals
from scorebook.session import run_together
from scorebook.workspace import materialize

MEASURES = (
    "final_runs",
    "line_runs",
    "runner_runs",
    "hits",
    "errors",
    "leftonbase",
    "movements",
    "outs",
    "halves",
)

# Missing data -> (measures to score, game length measure to condition on), so games aren't flagged for being long.
_MEASURES_BY_MISSING_DATA = {
    "none": (MEASURES[:-1], ("halves",)),
    "plays": (("final_runs", "line_runs", "hits", "errors", "leftonbase"), ("halves",)),
    "halves": (("final_runs", "runner_runs", "movements"), ("outs",)),
    "both": (("final_runs",), ()),
}

# Regularization added to every variance. Some measures are equal in clean games, and a mismatch must score finitely.
COUNTING_NOISE = 0.05

# The 99.9th percentile of a standard normal.
MAX_INLIER_SCORE = 3.09

REFITS = 2


def game_measures(
    game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """Compute ``MEASURES`` for each game with a final score, with nulls where linescore or play data is missing."""
    linescore_totals = linescore.groupBy("gamepk").agg(
        F.zeroifnull(F.sum("runs")).alias("line_runs"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("hits", "errors", "leftonbase")
        ),
        F.count("runs").alias("halves"),
    )
    play_totals = runner_play.groupBy("gamepk").agg(
        F.count("*").alias("movements"),
        F.count_if(is_run(F.col("endbase"), F.col("is_out"))).alias("runner_runs"),
        F.count_if("is_out").alias("outs"),
    )
    final_scores = game.select("gamepk", total_runs().alias("final_runs")).where(
        F.col("final_runs").isNotNull()
    )
    return final_scores.join(linescore_totals, "gamepk", "left").join(
        play_totals, "gamepk", "left"
    )


def rank_unusual_games(measures: DataFrame) -> DataFrame:
    """Rank the games in :func:`game_measures` by their distance from a typical game of the same length.

    A high-scoring game with matching hits and movements is not an outlier, but one with a few unexplained runs is.
    Each game is scored on its available measures; ``absent`` names the missing data (``halves``, ``plays``, ``both``
    or ``none``). ``oddness`` is the Mahalanobis ``distance`` on a standard normal scale, comparable across any number
    of measures. ``suspect_measure`` is the measure least explained by the others. Models are refitted without their
    outliers so that data errors don't contaminate the baseline.
    """
    no_halves = F.col("halves").isNull()
    no_plays = F.col("outs").isNull()
    missing_data = (
        F.when(no_halves & no_plays, "both")
        .when(no_halves, "halves")
        .when(no_plays, "plays")
        .otherwise("none")
    )
    measures = materialize(measures.withColumn("absent", missing_data), "game-measures")

    def score_group(missing_pattern: str) -> DataFrame:
        scored_cols, conditioning_cols = _MEASURES_BY_MISSING_DATA[missing_pattern]
        train_df = measures.where(all_not_null(scored_cols + conditioning_cols))
        model = _GaussianBaseline.fit(train_df, scored_cols, conditioning_cols)
        for _ in range(REFITS):
            model = _GaussianBaseline.fit(
                model.score(train_df).where(F.col("oddness") <= MAX_INLIER_SCORE),
                scored_cols,
                conditioning_cols,
            )
        return model.score(measures.where(F.col("absent") == missing_pattern))

    scored = concat_frames(
        run_together(
            measures.sparkSession, score_group, _MEASURES_BY_MISSING_DATA
        ).values()
    )
    ranked = with_running_totals(
        scored.withColumn("rank", -F.col("oddness")),
        [],
        ["rank", "gamepk"],
        {"place": F.lit(1)},
    )
    return ranked.select(
        "gamepk", "place", "oddness", "distance", "suspect_measure", "absent", *MEASURES
    )


@dataclass(frozen=True, eq=False)
class _GaussianBaseline:
    """Mean and inverse covariance of the scored (``judged``) measures followed by the conditioning (``given``) ones."""

    judged: tuple[str, ...]
    given: tuple[str, ...]
    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls,
        games: DataFrame,
        scored_cols: tuple[str, ...],
        conditioning_cols: tuple[str, ...],
    ) -> _GaussianBaseline:
        """Estimate the mean and precision matrix from a single row of aggregates."""
        columns = scored_cols + conditioning_cols
        pairs = combinations_with_replacement(columns, 2)
        averages = games.selectExpr(
            *(f"avg({name})" for name in columns),
            *(f"avg(double({a}) * {b})" for a, b in pairs),
        )
        mean, products = np.split(
            np.array([value or 0.0 for value in averages.first()]), [len(columns)]
        )
        moments = np.zeros((len(columns), len(columns)))
        upper = np.triu_indices_from(moments)
        moments[upper] = moments.T[upper] = products
        covariance = (
            moments - np.outer(mean, mean) + COUNTING_NOISE * np.eye(len(columns))
        )
        return cls(scored_cols, conditioning_cols, mean, np.linalg.inv(covariance))

    def score(self, games: DataFrame) -> DataFrame:
        """Add ``distance``, ``oddness`` and ``suspect_measure``."""
        num_measures = len(self.judged)
        # The Cholesky factor is triangular, so the dropped rows involve only the conditioning measures.
        whitening = np.linalg.cholesky(self.precision).T[:num_measures]
        residuals = (
            F.struct(
                F.abs(self._deviation(row / np.sqrt(row[index]))).alias("size"),
                F.lit(name).alias("name"),
            )
            for index, (name, row) in enumerate(zip(self.judged, self.precision))
        )
        distance = F.sqrt(sum(self._deviation(row) ** 2 for row in whitening))
        # Wilson-Hilferty transform: the cube root of a chi-square over its degrees of freedom is approximately normal.
        variance = 2 / (9 * num_measures)
        anomaly_score = (
            F.cbrt(F.col("distance") ** 2 / num_measures) - 1 + variance
        ) / variance**0.5
        suspect_measure = F.array_max(F.array(*residuals))["name"]
        return games.withColumns(
            {"distance": distance, "suspect_measure": suspect_measure}
        ).withColumn("oddness", anomaly_score)

    def _deviation(self, weights: Sequence[float]) -> Column:
        terms = zip(weights, self.judged + self.given, self.mean)
        return F.expr(
            " + ".join(
                f"{weight:.17e} * ({name} - {center:.17e})"
                for weight, name, center in terms
            )
        )
