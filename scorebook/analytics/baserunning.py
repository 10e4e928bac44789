"""Baserunning analytics beyond the standard reports. Runners are keyed by id, regardless of name spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.at_bats import at_bat_innings
from scorebook.functions.bases import (
    BATTER,
    FIRST,
    HOME,
    SECOND,
    THIRD,
    is_run,
    out_flag,
)
from scorebook.functions.dates import month_of
from scorebook.functions.plays import (
    is_first_to_third,
    is_second_to_home,
    is_steal_attempt,
    is_stolen_base,
)
from scorebook.functions.ratios import rounded_ratio
from scorebook.operators.ranking import with_rank_counts
from scorebook.plans.builders import enrich_runner_movements
from scorebook.reports.runners import (
    is_aggressive,
    join_plays_to_games,
    qualified_runners,
    stolen_bases,
)
from scorebook.reports.wins import filter_game_type
from scorebook.schemas import LINESCORE, RUNNER_PLAY
from scorebook.workspace import materialize


def runner_full_movements(segments: DataFrame) -> DataFrame:
    """Merge the segments in the current raw runner rows into one row per movement.

    ``runner_play`` keeps only the last segment, so it doesn't flag a first-to-third advance recorded as first to
    second, then second to third. Such movements are flagged here as ``hidden_advance``.
    """
    movements = (
        enrich_runner_movements(segments)
        .groupBy(*RUNNER_PLAY.key)
        .agg(
            F.size(F.collect_set("startbase")).cast("long").alias("legs"),
            F.min_by("startbase", "src_seq").alias("first_startbase"),
            F.max_by(
                F.struct("startbase", "endbase", "is_out", "eventtype"), "src_seq"
            ).alias("last"),
        )
    )

    def is_aggressive_from(start_col: str) -> Column:
        movement_cols = (
            F.col(start_col),
            F.col("last.endbase"),
            F.col("last.eventtype"),
        )
        return is_first_to_third(*movement_cols) | is_second_to_home(*movement_cols)

    return movements.select(
        *RUNNER_PLAY.key,
        "legs",
        "first_startbase",
        F.col("last.startbase").alias("last_startbase"),
        "last.endbase",
        "last.is_out",
        (
            is_aggressive_from("first_startbase")
            & ~is_aggressive_from("last.startbase")
        ).alias("hidden_advance"),
    )


def base_transitions(runner_play: DataFrame) -> DataFrame:
    """Count runner outcomes by event type and start base, with each outcome's ``share``."""
    return (
        runner_play.where(F.col("eventtype").isNotNull())
        .groupBy(
            "eventtype",
            "startbase",
            "endbase",
            out_flag(F.col("is_out")).alias("put_out"),
        )
        .agg(F.count("*").alias("plays"))
        .withColumn(
            "share",
            F.col("plays")
            / F.sum("plays").over(Window.partitionBy("eventtype", "startbase")),
        )
    )


def steal_attempts(runner_play: DataFrame) -> DataFrame:
    """Filter plays to steal attempts, including the caught-stealing reasons that the standard reports miss."""
    return runner_play.where(is_steal_attempt(F.col("movementreason"), F.col("is_out")))


def steal_success_by_base(runner_play: DataFrame) -> DataFrame:
    """Compute steal attempts and success rate per runner and start base."""
    return (
        steal_attempts(runner_play)
        .groupBy("runnerid", "startbase")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("is_out")).alias("steals"),
            F.count_if("is_out").alias("caught"),
        )
        .withColumn("success_rate", F.col("steals") / F.col("attempts"))
    )


def monthly_steal_leaders(
    runner_play: DataFrame, game: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each month's top regular-season base stealers, including ties, with their season-to-date steals."""
    dated_games = filter_game_type(game).where(F.col("officialdate").isNotNull())
    monthly_steals = (
        join_plays_to_games(stolen_bases(runner_play), dated_games, "officialdate")
        .groupBy(month_of(F.col("officialdate")).alias("game_month"), "runnerid")
        .agg(F.count("*").alias("steals"))
        .withColumn(
            "steals_to_date",
            F.sum("steals").over(Window.partitionBy("runnerid").orderBy("game_month")),
        )
    )
    # Spark also applies the rank filter before the shuffle, so only each task's top rows per month are shuffled.
    return (
        monthly_steals.withColumn(
            "place",
            F.rank().over(Window.partitionBy("game_month").orderBy(F.desc("steals"))),
        )
        .where(F.col("place") <= top_n)
        .select(
            "game_month",
            "runnerid",
            "steals",
            F.col("place").cast("long"),
            "steals_to_date",
        )
    )


def scoring_position_conversion(runner_play: DataFrame) -> DataFrame:
    """Count each runner's runs and outs from scoring position, and compare their scoring rate to the overall rate."""
    runner_totals = materialize(
        runner_play.where("is_risp")
        .groupBy("runnerid")
        .agg(
            F.count("*").alias("risp_plays"),
            F.count_if("is_out").alias("put_out"),
            F.count_if(is_run(F.col("endbase"), F.col("is_out"))).alias("scored"),
        )
    )
    overall_rate = runner_totals.agg(F.sum("scored") / F.sum("risp_plays")).scalar()
    rates = runner_totals.withColumn(
        "scoring_rate", F.col("scored") / F.col("risp_plays")
    )
    return rates.withColumn("relative_rate", F.try_divide("scoring_rate", overall_rate))


def runner_trips(runner_play: DataFrame) -> DataFrame:
    """Sessionize each runner's plays into trips around the bases, ending as ``scored``, ``out`` or ``left_on``."""
    runner_window = Window.partitionBy("gamepk", "runnerid").orderBy(
        "atbatindex", "playindex"
    )
    outcome = (
        F.when(F.col("is_out"), "out")
        .when(F.col("endbase") == HOME, "scored")
        .otherwise("left_on")
    )
    was_on_base = F.lag("outcome").over(runner_window).eqNullSafe("left_on")
    move = F.struct("atbatindex", "playindex", "startbase", "endbase", "outcome")
    first_move = F.col("moves")[0]
    last_move = F.element_at("moves", -1)
    return (
        runner_play.withColumn("outcome", outcome)
        .withColumn("starts_trip", (F.col("startbase") == BATTER) | ~was_on_base)
        .withColumn(
            "trip_no",
            F.count_if("starts_trip").over(
                runner_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("gamepk", "runnerid", "trip_no")
        .agg(F.sort_array(F.collect_list(move)).alias("moves"))
        .select(
            "gamepk",
            "runnerid",
            "trip_no",
            first_move["atbatindex"].alias("first_atbatindex"),
            F.size("moves").cast("long").alias("plays"),
            F.concat_ws(">", first_move["startbase"], "moves.endbase").alias("route"),
            last_move["outcome"].alias("outcome"),
        )
    )


def runner_aggression_percentiles(
    runner_play: DataFrame, plays_threshold: int = 10
) -> DataFrame:
    """Compute each qualified runner's aggressive advance rate and percent rank (share of others with a lower rate)."""
    rate = rounded_ratio(F.col("aggressive_runs"), F.col("total_plays")).alias(
        "aggressive_rate"
    )
    rates = qualified_runners(runner_play, plays_threshold, by=["runnerid"]).select(
        "runnerid", "total_plays", rate
    )
    percentile = F.zeroifnull(F.try_divide("rows_below", F.col("rows_in_all") - 1))
    return with_rank_counts(rates, "aggressive_rate").select(
        *rates.columns, percentile.alias("percentile")
    )


def team_running_by_score(runner_play: DataFrame, linescore: DataFrame) -> DataFrame:
    """Aggregate each team's baserunning by whether it entered the half-inning ``behind``, ``level`` or ``ahead``."""
    on_base = F.col("startbase").isin(FIRST, SECOND, THIRD)
    count_conditions = {
        "plays": on_base,
        "aggressive_runs": on_base & is_aggressive(),
        "outs_on_bases": on_base & F.col("is_out"),
        "steals": on_base & is_stolen_base(F.col("movementreason"), F.col("is_out")),
    }
    margin = F.col("battingteam_score_diff")
    situation = (
        F.when(margin < 0, "behind").when(margin == 0, "level").otherwise("ahead")
    )
    return (
        at_bat_innings(
            runner_play,
            {
                name: F.count_if(condition)
                for name, condition in count_conditions.items()
            },
        )
        .where(F.col("plays") > 0)
        .join(linescore.where(margin.isNotNull()), list(LINESCORE.key))
        .groupBy(F.col("battingteamid").alias("team_id"), situation.alias("situation"))
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
