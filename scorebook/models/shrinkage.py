"""Empirical Bayes shrinkage of team or runner means toward the global mean. Smaller samples are shrunk more."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on a prior's weight, in observations. The upper bound applies when groups differ only by sampling noise.
MIN_WEIGHT, MAX_WEIGHT = 1.0, 10_000.0


@dataclass(frozen=True)
class Prior:
    """A prior on a group's mean, equivalent to ``weight`` pseudo-observations that average ``mean``."""

    mean: float
    weight: float

    def estimate(self, total: Column, count: Column) -> Column:
        """Return a group's shrunken mean. An unseen group, with null aggregates, gets the prior mean."""
        return (F.zeroifnull(total) + self.weight * self.mean) / (
            F.zeroifnull(count) + self.weight
        )


def fit_prior(
    group_stats: DataFrame, count_col: str, sum_col: str, sum_sq_col: str
) -> Prior:
    """Estimate the prior from one row of aggregates per group, using one-way ANOVA.

    The prior's weight is the within-group variance divided by the variance of the true group means.
    """
    n, sum_, sum_sq = (
        F.col(name).cast("double") for name in (count_col, sum_col, sum_sq_col)
    )
    num_groups, num_obs, grand_total, raw_sum_sq, group_sum_sq, size_sum_sq = (
        group_stats.where(n > 0)
        .agg(
            F.count("*"),
            F.sum(n),
            F.sum(sum_),
            F.sum(sum_sq),
            F.sum(sum_ * sum_ / n),
            F.sum(n * n),
        )
        .first()
    )
    mean = grand_total / num_obs if num_groups else 0.0
    if num_groups < 2 or num_obs == num_groups:
        return Prior(mean, MAX_WEIGHT)
    ms_within = (raw_sum_sq - group_sum_sq) / (num_obs - num_groups)
    ms_between = (group_sum_sq - grand_total * mean) / (num_groups - 1)
    effective_group_size = (num_obs - size_sum_sq / num_obs) / (num_groups - 1)
    true_variance = (ms_between - ms_within) / effective_group_size
    weight = ms_within / true_variance if true_variance > 0 else MAX_WEIGHT
    return Prior(mean, min(max(weight, MIN_WEIGHT), MAX_WEIGHT))
