"""Streaming equivalents of the batch tables and reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import utc_date
from scorebook.functions.keys import all_not_null
from scorebook.functions.scores import total_runs
from scorebook.operators.joins import lookup_join
from scorebook.plans.season import Season
from scorebook.reports.runners import RUNNER_KEY, season_counters
from scorebook.reports.wins import filter_comebacks, team_wins, winner_deficits
from scorebook.schemas import GAME, GAMES, LINESCORE, LINESCORES, RUNNERS, FileKind
from scorebook.sources.partitions import day_partition, hash_partition, replace_games
from scorebook.sources.warehouse import PARTITION_COLUMN, Change, Overwrite
from scorebook.streaming.arrivals import Inputs
from scorebook.streaming.batches import Batch, LiveTable
from scorebook.streaming.state import (
    add_to_totals,
    merge_with_buffered_rows,
    net_change,
)

Query = Callable[[Season], DataFrame]

SCORE_COLUMNS = ("awayteamscore", "hometeamscore")
_RESULT_COLUMNS = (
    *SCORE_COLUMNS,
    "awayteamid",
    "awayteamname",
    "hometeamid",
    "hometeamname",
)
_MOVEMENT_COLUMNS = (
    "start_text",
    "end_text",
    "outbase",
    "isout",
    "event",
    "movementreason",
)


def all_columns(kind: FileKind) -> list[str]:
    """Return the ``inputs`` columns for a live table that reads every column of a file kind."""
    return [name for name in kind.columns if name != "gamepk"]


def live_row_table(name: str, inputs: Inputs, query: Query) -> LiveTable:
    """Define a live table for a query in which each row belongs to one ``gamepk`` and depends only on that game."""

    def update(batch: Batch) -> list[Change]:
        affected = merge_with_buffered_rows(batch)
        game_partitions_df = affected.games.select(
            "gamepk", day_partition().alias(PARTITION_COLUMN)
        )
        result_df = lookup_join(query(affected.after), game_partitions_df, ["gamepk"])
        return [
            *affected.changes,
            replace_games(
                batch.warehouse, name, affected.games, result_df, affected.days
            ),
        ]

    return LiveTable(name, inputs, update)


def live_aggregate_table(
    name: str, inputs: Inputs, query: Query, key: Sequence[str]
) -> LiveTable:
    """Define a live table for an aggregate that is additive across games.

    Each batch retracts the affected games' previous contributions and adds their new ones.
    """

    def update(batch: Batch) -> list[Change]:
        affected = merge_with_buffered_rows(batch)
        delta_df = net_change(query(affected.before), query(affected.after), key)
        return [
            *affected.changes,
            add_to_totals(batch, name, delta_df, key, hash_partition(*key)),
        ]

    return LiveTable(name, inputs, update)


def weekly_scoring(game_df: DataFrame) -> DataFrame:
    """Count games and sum runs by start time, in seven-day sliding windows that begin at each UTC midnight."""
    return (
        game_df.where(all_not_null(["gamedate", *SCORE_COLUMNS]))
        .groupBy(F.window("gamedate", "7 days", "1 day"))
        .agg(F.count("*").alias("games"), F.sum(total_runs()).alias("runs"))
        .select(utc_date(F.col("window.start")).alias("window_start"), "games", "runs")
    )


def _update_incomplete_deliveries(batch: Batch) -> list[Change]:
    """Update the row counts for each game and snapshot, and flag incomplete deliveries.

    Only counts are stored, so no raw rows are buffered. A game with a score should have linescore and runner rows.
    """
    kind, key = F.col("kind"), ["gamepk", "snapshot"]
    batch_counts_df = batch.rows.groupBy(*key).agg(
        F.count_if(kind == GAMES.name).alias("game_rows"),
        F.count_if(kind == LINESCORES.name).alias("linescore_rows"),
        F.count_if(kind == RUNNERS.name).alias("runner_rows"),
        F.count_if(all_not_null(SCORE_COLUMNS)).alias("scored_rows"),
    )
    counts_update = add_to_totals(
        batch, "delivered_rows", batch_counts_df, key, day_partition()
    )
    is_missing_children = (F.col("scored_rows") > 0) & (
        F.least("linescore_rows", "runner_rows") == 0
    )
    problem = F.when(F.col("game_rows") == 0, "unlisted").when(
        is_missing_children, "children_missing"
    )
    incomplete_df = (
        counts_update.rows.where(problem.isNotNull())
        .withColumn("problem", problem)
        .drop("scored_rows")
    )
    return [
        counts_update,
        Overwrite(INCOMPLETE_DELIVERIES.name, incomplete_df, counts_update.partitions),
    ]


CURRENT_GAMES = live_row_table(
    GAME.name,
    {GAMES: all_columns(GAMES)},
    lambda season: season.build(GAME).select(*GAME.columns, "snapshot"),
)

RUNNING_SCORES = live_row_table(
    LINESCORE.name,
    {GAMES: (), LINESCORES: all_columns(LINESCORES)},
    lambda season: season.linescore,
)

COMEBACK_WINS = live_row_table(
    "comeback_wins",
    {GAMES: _RESULT_COLUMNS, LINESCORES: ("inning", "half", "battingteamid", "runs")},
    lambda season: filter_comebacks(winner_deficits(season.game, season.linescore)),
)

TEAM_WINS = live_aggregate_table(
    "team_wins",
    {GAMES: ("gametype", *_RESULT_COLUMNS)},
    lambda season: team_wins(season.game),
    key=("team_id", "team"),
)

WEEKLY_SCORING = live_aggregate_table(
    "weekly_scoring",
    {GAMES: ("gamedate", *SCORE_COLUMNS)},
    lambda season: weekly_scoring(season.game),
    key=("window_start",),
)

RUNNER_COUNTERS = live_aggregate_table(
    "runner_counters",
    {GAMES: (), RUNNERS: ("atbatindex", "playindex", *RUNNER_KEY, *_MOVEMENT_COLUMNS)},
    lambda season: season_counters(season, keys_first=True),
    key=RUNNER_KEY,
)

INCOMPLETE_DELIVERIES = LiveTable(
    "incomplete_deliveries",
    {GAMES: SCORE_COLUMNS, LINESCORES: (), RUNNERS: ()},
    _update_incomplete_deliveries,
)

LIVE_TABLES = (
    CURRENT_GAMES,
    RUNNING_SCORES,
    COMEBACK_WINS,
    TEAM_WINS,
    WEEKLY_SCORING,
    RUNNER_COUNTERS,
    INCOMPLETE_DELIVERIES,
)
