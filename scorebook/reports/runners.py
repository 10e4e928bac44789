"""Base running reports: stolen bases, extra bases taken and aggressiveness.

Runners are grouped by both id and name, so each spelling of a name gets its own row. Counts are partially
aggregated before the shuffle, so a placeholder id with millions of plays doesn't cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.plays import (
    is_caught_stealing,
    is_extra_base_on_double,
    is_extra_base_on_single,
    is_stolen_base,
)
from scorebook.functions.ratios import rounded_ratio
from scorebook.operators.joins import join_by_exception, lookup_join
from scorebook.operators.ranking import top_k
from scorebook.plans.season import Season
from scorebook.reports.wins import REGULAR_SEASON, filter_game_type

RUNNER_KEY = ("runnerid", "runnerfullname")


def is_aggressive() -> Column:
    """Return whether a ``runner_play`` row is an attempted advance from first to third or from second to home."""
    return F.col("is_firsttothird") | F.col("is_secondtohome")


def counter_conditions() -> dict[str, Column]:
    """Map each counter in :func:`runner_counters` to the ``runner_play`` predicate that it counts."""
    steal_cols = (F.col("movementreason"), F.col("is_out"))
    advance_cols = (F.col("eventtype"), F.col("startbase"), F.col("reachedbase"))
    return {
        "aggressive_runs": is_aggressive(),
        "successful_stolen_bases": is_stolen_base(*steal_cols),
        "caught_stealing": is_caught_stealing(*steal_cols),
        "extra_bases_taken_on_singles": is_extra_base_on_single(*advance_cols),
        "extra_bases_taken_on_doubles": is_extra_base_on_double(*advance_cols),
    }


def runner_counters(
    runner_play: DataFrame, by: Sequence[str] = RUNNER_KEY
) -> DataFrame:
    """Count each runner's aggressive advances, steals, times caught stealing, extra bases and plays in one pass."""
    return _count_flags(runner_play.withColumns(counter_conditions()), by)


def season_counters(
    season: Season, game_type: str | None = None, keys_first: bool = False
) -> DataFrame:
    """Compute :func:`runner_counters` for all games or one game type, shuffling only names and flags."""
    game_filter = None if game_type is None else F.col("gametype") == game_type
    plays = season.measured_plays(
        {"runnerfullname": F.col("runnerfullname"), **counter_conditions()},
        game_filter,
        keys_first,
    )
    return _count_flags(plays, RUNNER_KEY)


def qualified_runners(
    runner_play: DataFrame, more_than_plays: int = 10, by: Sequence[str] = RUNNER_KEY
) -> DataFrame:
    """Return the counters of runners with enough plays for meaningful rates."""
    return runner_counters(runner_play, by).where(
        F.col("total_plays") > more_than_plays
    )


def join_plays_to_games(
    plays: DataFrame, game: DataFrame, *columns: str, keys_first: bool = False
) -> DataFrame:
    """Inner-join plays to the given games, adding the requested game columns.

    Use ``keys_first`` for many full-width play rows when most games share the same values in ``columns``. It eagerly
    reads the plays' join keys and avoids shuffling the plays.
    """
    join_fn = join_by_exception if keys_first else lookup_join
    return join_fn(plays, game.select("gamepk", *columns), ["gamepk"])


def stolen_bases(runner_play: DataFrame) -> DataFrame:
    """Filter plays to successful steals."""
    return runner_play.where(is_stolen_base(F.col("movementreason"), F.col("is_out")))


def stolen_base_leaders(
    runner_play: DataFrame,
    game: DataFrame,
    game_type: str = REGULAR_SEASON,
    min_steals: int = 35,
) -> DataFrame:
    """Return runners with at least ``min_steals`` steals in the given game type, sorted by steals descending."""
    steals = join_plays_to_games(
        stolen_bases(runner_play), filter_game_type(game, game_type)
    )
    return rank_by_steals(runner_counters(steals), min_steals)


def extra_base_leaders(runner_play: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the ``k`` runners who took an extra base on the most plays, across all game types."""
    return rank_by_extra_bases(runner_counters(runner_play), k)


def aggressive_runners(
    runner_play: DataFrame, more_than_plays: int = 10, k: int | None = 10
) -> DataFrame:
    """Return the ``k`` most aggressive runners, sorted by each of the :func:`runner_rates` in order.

    A runner with no steal attempts has a null success rate, and nulls sort first.
    """
    return rank_by_aggressiveness(runner_counters(runner_play), more_than_plays, k)


def rank_by_steals(counters: DataFrame, min_steals: int = 35) -> DataFrame:
    """Compute :func:`stolen_base_leaders` from pre-aggregated counters."""
    steals = counters.select(
        *RUNNER_KEY, F.col("successful_stolen_bases").alias("stolen_bases")
    )
    return steals.where(F.col("stolen_bases") >= max(min_steals, 1)).orderBy(
        *_ranking_order("stolen_bases")
    )


def rank_by_extra_bases(counters: DataFrame, k: int | None = 10) -> DataFrame:
    """Compute :func:`extra_base_leaders` from pre-aggregated counters."""
    extra_bases = F.col("extra_bases_taken_on_singles") + F.col(
        "extra_bases_taken_on_doubles"
    )
    leaders = counters.where(extra_bases > 0).select(
        *RUNNER_KEY, extra_bases.alias("extra_bases_taken")
    )
    return top_k(leaders, _ranking_order("extra_bases_taken"), k)


def rank_by_aggressiveness(
    counters: DataFrame, more_than_plays: int = 10, k: int | None = 10
) -> DataFrame:
    """Compute :func:`aggressive_runners` from pre-aggregated counters."""
    rates = runner_rates(counters, more_than_plays)
    return top_k(
        rates,
        _ranking_order(*(name for name in rates.columns if name not in RUNNER_KEY)),
        k,
    )


def runner_rates(counters: DataFrame, more_than_plays: int = 10) -> DataFrame:
    """Compute four aggressiveness rates from each qualified runner's counters, as fractions rounded to four places."""
    plays = F.col("total_plays")
    steals = F.col("successful_stolen_bases")
    rates = {
        "aggressive_run_percentage": rounded_ratio(F.col("aggressive_runs"), plays),
        "stolen_base_success_rate": rounded_ratio(
            steals, steals + F.col("caught_stealing")
        ),
        "extra_bases_on_singles_percentage": rounded_ratio(
            F.col("extra_bases_taken_on_singles"), plays
        ),
        "extra_bases_on_doubles_percentage": rounded_ratio(
            F.col("extra_bases_taken_on_doubles"), plays
        ),
    }
    return (
        counters.where(plays > more_than_plays)
        .withColumns(rates)
        .select(*RUNNER_KEY, *rates)
    )


def _count_flags(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    counters = (F.count_if(name).alias(name) for name in counter_conditions())
    return plays.groupBy(*by).agg(*counters, F.count("*").alias("total_plays"))


def _ranking_order(*metrics: str) -> list[Column]:
    return [F.desc_nulls_first(name) for name in metrics] + [
        F.asc_nulls_last(name) for name in RUNNER_KEY
    ]
