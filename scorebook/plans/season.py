"""A season's raw data and the tables derived from it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame

from scorebook.operators.versions import latest_snapshot, restrict_to_snapshot
from scorebook.plans.builders import (
    GAME_KEY,
    RUNNER_PLAY_KEY,
    build_game,
    build_linescore,
    build_runner_play,
    enrich_runner_movements,
    dedupe_runner_movements,
)
from scorebook.schemas import (
    GAME,
    GAMES,
    LINESCORE,
    LINESCORES,
    RUNNER_PLAY,
    RUNNERS,
    FileKind,
    TableSpec,
)


class Season:
    """Lazy plans over one source of raw rows: Parquet tables, CSV folders or part of a stream.

    ``read_raw`` returns the rows for one file kind and is called only for the kinds that a job needs. Accessing
    ``runner_play`` scans the runner keys eagerly, so the raw data must not change while the season is in use.
    """

    def __init__(
        self,
        read_raw: Callable[[FileKind], DataFrame],
        game_key: Sequence[str] = GAME_KEY,
    ):
        self.raw = cache(read_raw)
        self.game_key = tuple(game_key)

    @classmethod
    def of(
        cls, raw_games: DataFrame, raw_linescores: DataFrame, raw_runners: DataFrame
    ) -> Season:
        """Create a season from three DataFrames with the raw schemas."""
        return cls(
            {
                GAMES: raw_games,
                LINESCORES: raw_linescores,
                RUNNERS: raw_runners,
            }.__getitem__
        )

    def where(self, condition: Column) -> Season:
        """Return a season with its raw rows filtered by ``condition``, for example to specific snapshots."""
        return Season(lambda kind: self.raw(kind).where(condition), self.game_key)

    def as_of(self, snapshots: DataFrame) -> Season:
        """Return a season restricted to the games in ``snapshots``, each pinned to the given ``snapshot``.

        Half-innings and plays from that snapshot are included even if its game record is missing from the raw data.
        """
        latest = snapshots.select(*self.game_key, "snapshot")
        raw_games = restrict_to_snapshot(self.raw(GAMES), latest)
        season = Season(
            lambda kind: raw_games if kind is GAMES else self.raw(kind), self.game_key
        )
        season.latest = latest
        return season

    @cached_property
    def latest(self) -> DataFrame:
        """The latest snapshot of each game, from which all three tables are built."""
        return latest_snapshot(self.raw(GAMES), self.game_key)

    def build(self, spec: TableSpec) -> DataFrame:
        """Build a table, retaining the extra columns of its raw source rows."""
        if spec.source is GAMES:
            return build_game(self.raw(GAMES), self.game_key)
        if spec.source is LINESCORES:
            return build_linescore(self.raw(LINESCORES), self.latest, self.game_key)
        return self._built_plays

    def table(self, spec: TableSpec) -> DataFrame:
        """Build a table and select only its declared columns."""
        return self.build(spec).select(*spec.columns)

    def plays_with(self, *game_columns: str) -> DataFrame:
        """Return ``runner_play`` with the given game columns, reusing the snapshot join to avoid an extra join."""
        latest = self.build(GAME).select(*self.game_key, "snapshot", *game_columns)
        return build_runner_play(self.raw(RUNNERS), latest, self.game_key).select(
            *RUNNER_PLAY.columns, *game_columns
        )

    def measured_plays(
        self,
        measures: Mapping[str, Column],
        game_filter: Column | None = None,
        keys_first: bool = False,
    ) -> DataFrame:
        """Return the key and ``measures`` of each ``runner_play`` row, optionally restricted by ``game_filter``.

        Movements are projected to the measures right after the scan, so the source text columns are never shuffled.
        """
        key = [*self.game_key, "snapshot"]
        latest = (
            self.latest
            if game_filter is None
            else self.build(GAME).where(game_filter).select(*key)
        )
        movements = enrich_runner_movements(self.raw(RUNNERS)).withColumns(
            dict(measures)
        )
        return dedupe_runner_movements(
            movements.select(*key, *RUNNER_PLAY_KEY, "src_seq", *measures),
            latest,
            self.game_key,
            keys_first,
        )

    @cached_property
    def game(self) -> DataFrame:
        return self.table(GAME)

    @cached_property
    def linescore(self) -> DataFrame:
        return self.table(LINESCORE)

    @cached_property
    def runner_play(self) -> DataFrame:
        return self.table(RUNNER_PLAY)

    @cached_property
    def _built_plays(self) -> DataFrame:
        return build_runner_play(
            self.raw(RUNNERS), self.latest, self.game_key, keys_first=True
        )
