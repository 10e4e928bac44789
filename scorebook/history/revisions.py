"""Track changes across snapshots.

Every job first deduplicates to one row per game and snapshot, so window partitions hold at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.dates import month_of, utc_date
from scorebook.functions.keys import all_not_null
from scorebook.operators.versions import dedupe_keep_last
from scorebook.plans.builders import build_game
from scorebook.reports.wins import decided_games, filter_game_type
from scorebook.schemas import GAME, RUNNER_PLAY, RUNNERS

# Values of ``codedgamestate``.
FINAL, POSTPONED, CANCELLED = "F", "D", "C"


def listings(raw_games: DataFrame) -> DataFrame:
    """Deduplicate to the last row per game and snapshot, dropping rows with a null ``gamepk``."""
    return dedupe_keep_last(
        raw_games.where(F.col("gamepk").isNotNull()), ["gamepk", "snapshot"]
    )


def game_history(raw_games: DataFrame) -> DataFrame:
    """Build an SCD Type 2 game history. Each version is valid from its first snapshot until the next version starts.

    A row that differs from the previous one in any column starts a new version, even if it reverts to older values.
    """
    snapshot_window = Window.partitionBy("gamepk").orderBy("snapshot")
    unbounded_window = snapshot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*GAME.columns)
    version_starts = (
        listings(raw_games)
        .withColumns(
            {
                "starts_version": ~tracked_values.eqNullSafe(
                    F.lag(tracked_values).over(snapshot_window)
                ),
                "listing_no": F.row_number().over(snapshot_window),
                "past_last_listing": F.count("*").over(unbounded_window) + 1,
            }
        )
        .where("starts_version")
    )
    next_version_start = F.coalesce(
        F.lead("listing_no").over(snapshot_window), "past_last_listing"
    )
    return version_starts.select(
        "gamepk",
        F.row_number().over(snapshot_window).alias("version_no"),
        F.col("snapshot").alias("valid_from"),
        F.lead("snapshot").over(snapshot_window).alias("valid_to"),
        (next_version_start - F.col("listing_no")).alias("listings"),
        "gamedate",
        "detailedstate",
        "awayteamscore",
        "hometeamscore",
    )


def play_corrections(raw_games: DataFrame, raw_runners: DataFrame) -> DataFrame:
    """Diff each game's two latest snapshots and return the ``added``, ``removed`` or ``changed`` plays.

    Games that appear in only one snapshot are excluded.
    """
    recency_window = Window.partitionBy("gamepk").orderBy(F.desc("snapshot"))
    latest_two_snapshots = (
        raw_games.where(F.col("gamepk").isNotNull())
        .select("gamepk", "snapshot")
        .distinct()
        .withColumns(
            {
                "age": F.row_number().over(recency_window),
                "older": F.lead("snapshot").over(recency_window),
            }
        )
        .where("age = 2 OR (age = 1 AND older IS NOT NULL)")
    )
    tracked_values = F.struct(
        *(name for name in RUNNERS.columns if name not in RUNNER_PLAY.key)
    )

    def get_last_movement(snapshot_rank: int) -> Column:
        return F.max_by(
            tracked_values, F.when(F.col("age") == snapshot_rank, F.col("src_seq"))
        )

    old, new = F.col("old"), F.col("new")
    return (
        raw_runners.where(all_not_null(RUNNER_PLAY.key))
        .join(latest_two_snapshots, ["gamepk", "snapshot"])
        .groupBy(*RUNNER_PLAY.key)
        .agg(get_last_movement(2).alias("old"), get_last_movement(1).alias("new"))
        .where(~old.eqNullSafe(new))
        .select(
            *RUNNER_PLAY.key,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            old["event"].alias("old_event"),
            new["event"].alias("new_event"),
        )
    )


def wins_as_known_by_month(raw_games: DataFrame) -> DataFrame:
    """Compute each team's point-in-time regular-season wins as of the end of every month that has a snapshot.

    A win is valid from the month it is reported until the next month the game appears. Wins are aggregated per
    validity interval and then exploded into months, so the season is scanned once rather than once per month.
    """
    games_with_month = raw_games.withColumn("from_month", month_of(F.col("snapshot")))
    all_months = games_with_month.agg(F.collect_set("from_month")).scalar()
    validity_intervals = build_game(
        games_with_month, ["gamepk", "from_month"]
    ).withColumn(
        "until_month",
        F.lead("from_month").over(Window.partitionBy("gamepk").orderBy("from_month")),
    )
    as_of_month = F.col("as_of_month")
    until_month = F.col("until_month")
    return (
        decided_games(filter_game_type(validity_intervals))
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id", "from_month", "until_month")
        .agg(F.count("*").alias("wins"))
        .withColumn("months", all_months)
        .withColumn("as_of_month", F.explode("months"))
        .where(
            (as_of_month >= F.col("from_month"))
            & (until_month.isNull() | (as_of_month < until_month))
        )
        .groupBy("as_of_month", "team_id")
        .agg(F.sum("wins").alias("wins"))
    )


def postponed_game_makeups(raw_games: DataFrame) -> DataFrame:
    """Return every game ever postponed, with its outcome (``played``, ``cancelled`` or ``open``) and delay in days."""
    postponed_snapshot = F.when(F.col("codedgamestate") == POSTPONED, F.col("snapshot"))
    latest_state = F.max_by("codedgamestate", "snapshot")
    outcome = (
        F.when(latest_state == FINAL, "played")
        .when(latest_state == CANCELLED, "cancelled")
        .otherwise("open")
    )
    delay_days = F.datediff(
        utc_date(F.max_by("gamedate", "snapshot")),
        utc_date(F.min_by("gamedate", postponed_snapshot)),
    )
    return (
        listings(raw_games)
        .groupBy("gamepk")
        .agg(
            F.count(postponed_snapshot).alias("postponements"),
            F.min(postponed_snapshot).alias("first_postponed"),
            outcome.alias("outcome"),
            F.when(latest_state == FINAL, delay_days).alias("days_late"),
        )
        .where(F.col("postponements") > 0)
    )
