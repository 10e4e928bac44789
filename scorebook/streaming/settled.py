"""Publish each game once, for append-only consumers that can't handle retractions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.csv_text import convert
from scorebook.history.revisions import CANCELLED, FINAL, listings
from scorebook.operators.frames import concat_labelled
from scorebook.operators.joins import lookup_join
from scorebook.plans.builders import LISTING_ORDER, build_game
from scorebook.schemas import DATE, GAME, GAMES
from scorebook.sources.partitions import (
    append_to_day_partitions,
    day_partition,
    hash_partition,
    collect_partitions,
    read_table_or_empty,
)
from scorebook.sources.warehouse import PARTITION_COLUMN, Change, Overwrite, Warehouse
from scorebook.streaming.batches import Batch, LiveTable
from scorebook.streaming.live_tables import all_columns

SETTLED_GAMES = "settled_games"
LATE_CORRECTIONS = "late_corrections"
WAITING_LISTINGS = "waiting_listings"
_LAST_VERSIONS = "last_versions"
_DAYS_SEEN = "days_seen"

# After a gap of more than a week, event time advances only once three distinct snapshot dates confirm the jump.
_MAX_GAP_DAYS = 7
_MIN_DAYS_TO_ADVANCE_CLOCK = 3


def settled_games(waiting_days: int = 3) -> LiveTable:
    """Append a game to ``settled_games`` once a final or cancelled listing has been its latest for ``waiting_days``.

    Event time comes from the snapshot dates; see :func:`current_event_date`. Each newer listing of a published game
    that differs from the previous one is appended to ``late_corrections``, so the latest correction always has the
    game's current values. State holds full listings only for unsettled games, and a row hash for the others.
    """
    return LiveTable(
        SETTLED_GAMES,
        {GAMES: all_columns(GAMES)},
        partial(_update, waiting_days=waiting_days),
    )


def game_statuses(warehouse: Warehouse) -> DataFrame:
    """Return ``settled`` games as published and ``waiting`` games as last listed, with ``late_corrections`` counts."""
    settled_df = warehouse.scan_table(SETTLED_GAMES)
    waiting_df = build_game(warehouse.scan_table(WAITING_LISTINGS))
    counts_df = (
        warehouse.scan_table(LATE_CORRECTIONS)
        .groupBy("gamepk")
        .agg(F.count("*").alias("late_corrections"))
    )
    games_df = concat_labelled(
        "status", {"settled": settled_df, "waiting": waiting_df}
    ).drop("src_seq")
    return games_df.join(counts_df, "gamepk", "left").fillna({"late_corrections": 0})


def current_event_date(snapshot_dates: Iterable[date]) -> date | None:
    """Return the current event date, ignoring outlier snapshot dates that may be typos.

    Dates are split into sessions at gaps over ``_MAX_GAP_DAYS``. The result is the last date of the latest session
    with at least ``_MIN_DAYS_TO_ADVANCE_CLOCK`` dates, or of the first session if none qualifies.
    """
    sessions: list[list[date]] = []
    for day in sorted(snapshot_dates):
        if not sessions or (day - sessions[-1][-1]).days > _MAX_GAP_DAYS:
            sessions.append([])
        sessions[-1].append(day)
    valid_sessions = sessions[:1] + [
        session for session in sessions if len(session) >= _MIN_DAYS_TO_ADVANCE_CLOCK
    ]
    return valid_sessions[-1][-1] if valid_sessions else None


def _update(batch: Batch, waiting_days: int) -> list[Change]:
    warehouse = batch.warehouse
    incoming_df = batch.rows.drop("kind")
    candidates_df = batch.keep(
        listings(
            warehouse.scan_or_empty(WAITING_LISTINGS, incoming_df.schema).unionByName(
                incoming_df
            )
        )
    )
    batch_days_df = incoming_df.select(_snapshot_day().alias("day")).where(
        F.year("day") > 0
    )
    days_seen_df = batch.keep(
        warehouse.scan_or_empty(_DAYS_SEEN, batch_days_df.schema)
        .union(batch_days_df)
        .distinct()
    )
    event_date = F.lit(
        current_event_date(day for (day,) in days_seen_df.collect())
    ).cast("date")

    buckets = collect_partitions(candidates_df, hash_partition("gamepk"))
    stored_versions_df = read_table_or_empty(
        _versions(candidates_df), warehouse, _LAST_VERSIONS, buckets
    )
    unpublished_df = lookup_join(
        candidates_df, stored_versions_df.select("gamepk"), ["gamepk"], "anti"
    )
    newly_settled_df = batch.keep(
        _first_settled_listings(unpublished_df, event_date, waiting_days)
    )

    published_df = stored_versions_df.union(_versions(newly_settled_df))
    last_versions_df = published_df.select(
        "gamepk",
        F.struct(*LISTING_ORDER).alias("last_version"),
        F.col("digest").alias("last"),
    )
    joined_df = batch.keep(
        lookup_join(candidates_df, last_versions_df, ["gamepk"], "left")
    )
    newer_df = joined_df.where(F.struct(*LISTING_ORDER) > F.col("last_version"))
    previous_hash = F.coalesce(
        F.lag(_row_hash()).over(Window.partitionBy("gamepk").orderBy("snapshot")),
        "last",
    )
    corrections_df = (
        newer_df.withColumn("differs", _row_hash() != previous_hash)
        .where("differs")
        .select(*incoming_df.columns)
    )
    return [
        append_to_day_partitions(
            warehouse,
            SETTLED_GAMES,
            newly_settled_df,
            collect_partitions(newly_settled_df, day_partition()),
        ),
        append_to_day_partitions(
            warehouse,
            LATE_CORRECTIONS,
            corrections_df,
            collect_partitions(newer_df, day_partition()),
        ),
        Overwrite(
            _LAST_VERSIONS, build_game(published_df.union(_versions(newer_df))), buckets
        ),
        Overwrite(
            WAITING_LISTINGS,
            joined_df.where(F.col("last").isNull()).select(*incoming_df.columns),
        ),
        Overwrite(_DAYS_SEEN, days_seen_df),
    ]


def _first_settled_listings(
    listings_df: DataFrame, event_date: Column, waiting_days: int
) -> DataFrame:
    """Return each game's earliest final or cancelled listing that stayed current for ``waiting_days``, if any."""
    next_listing_day = F.lead(_snapshot_day()).over(
        Window.partitionBy("gamepk").orderBy("snapshot")
    )
    valid_to = F.least(F.date_sub(next_listing_day, 1), event_date)
    return (
        listings_df.withColumn("quiet_days", F.datediff(valid_to, _snapshot_day()))
        .where(
            (F.col("quiet_days") >= waiting_days)
            & F.col("codedgamestate").isin(FINAL, CANCELLED)
        )
        .groupBy("gamepk")
        .agg(F.min_by(F.struct(*listings_df.columns), "snapshot").alias("listing"))
        .select("listing.*")
    )


def _versions(listings_df: DataFrame) -> DataFrame:
    bucket = hash_partition("gamepk").alias(PARTITION_COLUMN)
    return listings_df.select(
        "gamepk", *LISTING_ORDER, _row_hash().alias("digest"), bucket
    )


def _row_hash() -> Column:
    # Hashing the columns directly would skip nulls, and so miss a value that moves to an adjacent column.
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.xxhash64(F.to_json(F.struct(*GAME.columns), json_options))


def _snapshot_day() -> Column:
    return convert("snapshot", DATE)
