"""Data quality audits for the source files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.csv_text import is_unconvertible
from scorebook.operators.frames import concat_frames, concat_labelled
from scorebook.operators.versions import latest_snapshot
from scorebook.plans.builders import games_without_two_teams
from scorebook.plans.season import Season
from scorebook.schemas import GAMES, KINDS, LINESCORES, TEXT, FileKind
from scorebook.sources.feed import (
    FOLDER_KEY,
    RECORD_KEY,
    Feed,
    discover_snapshots,
    expected_path,
    file_rejection_reason,
    missing_columns,
    scan_files,
    scan_text,
    expected_header,
)

_FEED_GAME_KEY = ("feed", "gamepk")


def unusable_files(feed: Feed) -> DataFrame:
    """Return ``(feed, snapshot, kind, reason)`` for each expected file that is missing, empty or rejected."""

    def validate_files(kind: FileKind) -> DataFrame:
        return feed.outlines(kind).select(
            *FOLDER_KEY,
            F.lit(True).alias("has_lines"),
            file_rejection_reason(kind).alias("fault"),
        )

    reason = (
        F.when(~F.col("present"), "missing")
        .when(F.col("has_lines").isNull(), "empty")
        .otherwise(F.col("fault"))
    )
    return (
        discover_snapshots(feed)
        .join(
            concat_labelled(
                "kind", {kind.name: validate_files(kind) for kind in KINDS}
            ),
            [*FOLDER_KEY, "kind"],
            "left",
        )
        .select(*FOLDER_KEY, "kind", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def skipped_files(feed: Feed, parsed_season: Season | None = None) -> DataFrame:
    """Return :func:`unusable_files` with the number of games sourced from each file's snapshot.

    Pass ``parsed_season`` to reuse a season already parsed from this feed.
    """
    raw_games = parsed_season.raw(GAMES) if parsed_season else scan_files(feed, GAMES)
    game_counts = (
        latest_snapshot(raw_games, _FEED_GAME_KEY)
        .groupBy(*FOLDER_KEY)
        .agg(F.count("*").alias("games_affected"))
    )
    return (
        unusable_files(feed)
        .join(game_counts, list(FOLDER_KEY), "left")
        .fillna({"games_affected": 0})
    )


def skipped_inputs(feed: Feed, parsed_season: Season | None = None) -> DataFrame:
    """Return ``(feed, snapshot, kind, gamepk, reason)`` for every input that a load skips.

    Includes unusable files (with a null ``gamepk``) and games whose line score doesn't have two batting teams.
    Pass ``parsed_season`` to reuse a season already parsed from this feed.
    """
    season = Season(
        parsed_season.raw if parsed_season else partial(scan_files, feed),
        _FEED_GAME_KEY,
    )
    skipped_games = games_without_two_teams(
        season.raw(LINESCORES), season.latest, _FEED_GAME_KEY
    ).withColumns({"kind": F.lit(LINESCORES.name), "reason": F.lit("team_count")})
    return concat_frames([unusable_files(feed), skipped_games]).select(
        *FOLDER_KEY, "kind", "gamepk", "reason"
    )


def header_drift(feed: Feed) -> DataFrame:
    """Return files with an unexpected header and their missing and unknown columns (both empty if only reordered)."""

    def find_header_mismatches(kind: FileKind) -> DataFrame:
        column_diffs = {
            "missing_columns": missing_columns(kind),
            "unknown_columns": F.array_except("header", expected_header(kind)),
        }
        return (
            feed.outlines(kind)
            .where(F.col("header") != expected_header(kind))
            .select(
                *FOLDER_KEY,
                *(
                    F.array_join(F.sort_array(diff), ",").alias(name)
                    for name, diff in column_diffs.items()
                ),
            )
        )

    return concat_labelled(
        "kind", {kind.name: find_header_mismatches(kind) for kind in KINDS}
    ).select(
        expected_path(F.col("kind")).alias("file_path"),
        "kind",
        "missing_columns",
        "unknown_columns",
    )


def check_csv_types(feed: Feed) -> DataFrame:
    """Return non-empty values that can't be cast to their column's type and would silently load as null."""

    def find_cast_failures(kind: FileKind) -> DataFrame:
        invalid_values = {
            name: F.when(is_unconvertible(name, data_type), F.col(name))
            for name, data_type in kind.columns.items()
            if data_type != TEXT
        }
        fields = (
            scan_text(feed, kind)
            .withColumns(invalid_values)
            .unpivot(list(RECORD_KEY), list(invalid_values), "column_name", "raw_value")
        )
        return fields.where(F.col("raw_value").isNotNull())

    return concat_labelled(
        "kind", {kind.name: find_cast_failures(kind) for kind in KINDS}
    ).select(*FOLDER_KEY, "kind", "line_no", "column_name", "raw_value")
