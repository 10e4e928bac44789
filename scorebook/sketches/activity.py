"""Approximate active runner counts and game length quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import month_of
from scorebook.reports.runners import join_plays_to_games

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

WHOLE_SEASON = "all"


def daily_runner_sketches(plays: DataFrame) -> DataFrame:
    """Return a HyperLogLog sketch of runner ids and the play count for each ``officialdate``."""
    return (
        plays.where(F.col("officialdate").isNotNull())
        .groupBy("officialdate")
        .agg(
            F.hll_sketch_agg("runnerid", HLL_LG_CONFIG_K).alias("runner_sketch"),
            F.count("*").alias("plays"),
        )
    )


def approx_active_runners(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_runner_sketches` into estimated distinct runners and total plays per month and season."""
    periods = F.array(month_of(F.col("officialdate")), F.lit(WHOLE_SEASON))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("runner_sketch")).alias("runners"),
            F.sum("plays").alias("plays"),
        )
    )


def approx_game_length_quantiles(
    plays: DataFrame, game: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of at-bats per game, by game type. Duplicates in ``plays`` don't affect the result."""
    game_lengths = plays.groupBy("gamepk").agg(
        F.count_distinct("atbatindex").alias("at_bats")
    )
    quantiles = F.percentile_approx(
        "at_bats", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        join_plays_to_games(
            game_lengths, game.where(F.col("gametype").isNotNull()), "gametype"
        )
        .groupBy("gametype")
        .agg(
            F.count("*").alias("games"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("gametype", "games", F.explode("quantiles").alias("pct", "at_bats"))
        .select("gametype", "pct", "games", "at_bats")
    )
