"""Builders for the ``game``, ``linescore`` and ``runner_play`` tables.

Each returns its table's columns along with the other input columns, such as ``snapshot``, which Spark prunes
if unused. ``game_key`` names the columns that identify a game; it is ``("feed", "gamepk")`` when
independent feeds are built side by side.

With ``keys_first``, the runner keys are scanned eagerly to find the few stale or duplicate rows, so the remaining
rows need no shuffle. Without it, a builder is a single lazy pass that shuffles every row twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.bases import end_base, is_risp, normalize_base, reached_base
from scorebook.functions.keys import all_not_null
from scorebook.functions.plays import is_first_to_third, is_second_to_home
from scorebook.operators.frames import project_renamed
from scorebook.operators.groups import groups_with_distinct
from scorebook.operators.joins import split_by_key_match
from scorebook.operators.running import running_margin, running_score
from scorebook.operators.versions import dedupe_keep_last, restrict_to_snapshot

GAME_KEY = ("gamepk",)
HALF_INNING_KEY = ("inning", "half")
RUNNER_PLAY_KEY = ("atbatindex", "playindex", "runnerid")

# The latest snapshot takes precedence regardless of arrival order; ties go to the later source row.
LISTING_ORDER = ("snapshot", "src_seq")

# In ``runner_play``, ``eventtype`` holds the play description. The feed's own event code is dropped.
RUNNER_RENAMES = {"isout": "is_out", "event": "eventtype"}


def build_game(raw_games: DataFrame, game_key: Sequence[str] = GAME_KEY) -> DataFrame:
    """Return each game's unmodified record from its latest snapshot, including postponed and cancelled games."""
    return dedupe_keep_last(
        raw_games.where(all_not_null(game_key)), game_key, LISTING_ORDER
    )


def two_team_snapshots(
    raw_linescores: DataFrame, game_key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the game snapshots whose line score has exactly two batting teams, as required to compute a margin."""
    return groups_with_distinct(
        raw_linescores, [*game_key, "snapshot"], "battingteamid", expected=2
    )


def games_without_two_teams(
    raw_linescores: DataFrame, latest: DataFrame, game_key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the games in ``latest`` that are excluded from ``linescore`` for not having exactly two batting teams."""
    return latest.join(
        two_team_snapshots(raw_linescores, game_key), latest.columns, "left_anti"
    )


def build_linescore(
    raw_linescores: DataFrame, latest: DataFrame, game_key: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Return the half-innings of each game's ``latest`` snapshot, with the batting team's starting score and margin."""
    valid_snapshots = restrict_to_snapshot(
        latest, two_team_snapshots(raw_linescores, game_key)
    )
    # Deduplicate first, so each game is reduced to a few dozen half-innings before the shuffle by game.
    half_innings = dedupe_keep_last(
        raw_linescores.where(all_not_null([*game_key, *HALF_INNING_KEY])),
        [*game_key, "snapshot", *HALF_INNING_KEY],
    )
    # A range predicate keeps the snapshot out of the join key, so the join and the windows share one shuffle by game.
    current = half_innings.join(
        valid_snapshots.withColumnRenamed("snapshot", "_latest"), list(game_key)
    ).where(F.col("snapshot").between(F.col("_latest"), F.col("_latest")))
    return (
        current.drop("_latest")
        .withColumn(
            "battingteam_score_diff",
            running_margin(game_key, "battingteamid", HALF_INNING_KEY, "runs"),
        )
        .withColumn(
            "battingteam_score",
            running_score(game_key, "battingteamid", HALF_INNING_KEY, "runs"),
        )
    )


def current_runner_movements(
    raw_runners: DataFrame,
    latest: DataFrame,
    game_key: Sequence[str] = GAME_KEY,
    keys_first: bool = False,
) -> DataFrame:
    """Return runner rows with non-null keys from each game's latest snapshot, plus any extra columns of ``latest``."""
    snapshot_key = [*game_key, "snapshot"]
    movements = raw_runners.where(all_not_null([*snapshot_key, *RUNNER_PLAY_KEY]))
    if keys_first and set(latest.columns) == set(snapshot_key):
        current, _ = split_by_key_match(movements, latest)
        return current
    return movements.join(latest, snapshot_key)


def enrich_runner_movements(movements: DataFrame) -> DataFrame:
    """Add normalized bases and base-running flags to runner movements. Nulls in ``is_out`` are preserved."""
    startbase = F.col("startbase")
    endbase = F.col("endbase")
    is_out = F.col("is_out")
    event = F.col("eventtype")
    return (
        project_renamed(movements, RUNNER_RENAMES)
        .withColumns(
            {
                "startbase": normalize_base(F.col("start_text")),
                "endbase": end_base(F.col("end_text"), F.col("outbase"), is_out),
            }
        )
        .withColumns(
            {
                "reachedbase": reached_base(endbase, is_out),
                "is_risp": is_risp(startbase),
                "is_firsttothird": is_first_to_third(startbase, endbase, event),
                "is_secondtohome": is_second_to_home(startbase, endbase, event),
            }
        )
    )


def dedupe_runner_movements(
    raw_runners: DataFrame,
    latest: DataFrame,
    game_key: Sequence[str] = GAME_KEY,
    keys_first: bool = False,
) -> DataFrame:
    """Keep each runner's last current movement per play. Shuffling on the full key avoids skew by game or runner."""
    movements = current_runner_movements(raw_runners, latest, game_key, keys_first)
    return dedupe_keep_last(
        movements, [*game_key, *RUNNER_PLAY_KEY], keys_first=keys_first
    )


def build_runner_play(
    raw_runners: DataFrame,
    latest: DataFrame,
    game_key: Sequence[str] = GAME_KEY,
    keys_first: bool = False,
) -> DataFrame:
    """Return each runner's last movement per play, with normalized bases and base-running flags."""
    return enrich_runner_movements(
        dedupe_runner_movements(raw_runners, latest, game_key, keys_first)
    )
