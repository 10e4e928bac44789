"""Build a season from CSV feed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.csv_text import is_unconvertible
from scorebook.operators.constraints import UNCONVERTED
from scorebook.plans.builders import GAME_KEY, RUNNER_RENAMES
from scorebook.plans.season import Season
from scorebook.schemas import TABLES, TEXT, TableSpec
from scorebook.session import run_together
from scorebook.sources.feed import FOLDER_KEY, Feed, scan_text, typed_columns
from scorebook.workspace import materialize


def pooled_src_seq() -> Column:
    """Return the ``src_seq`` for pooled feeds, which orders records by feed and then by line number."""
    return F.struct("feed", "line_no")


def build_season_from_feed(feed: Feed, per_feed: bool = False) -> Season:
    """Parse the feed files once and return a season backed by the staged raw rows.

    Feeds are pooled, so a game id identifies the same game across feeds, unless ``per_feed`` keeps them separate.
    ``unconverted`` lists each row's table columns whose non-blank value failed to cast.
    """

    def stage_raw_table(spec: TableSpec) -> DataFrame:
        src_seq = F.col("line_no") if per_feed else pooled_src_seq()
        columns = [
            src_seq.alias("src_seq"),
            *FOLDER_KEY,
            *typed_columns(spec.source),
            _cast_failures(spec),
        ]
        return materialize(
            scan_text(feed, spec.source).select(*columns), spec.source.raw_table
        )

    staged = {
        spec.source: df
        for spec, df in run_together(feed.spark, stage_raw_table, TABLES).items()
    }
    return Season(staged.__getitem__, ("feed", *GAME_KEY) if per_feed else GAME_KEY)


def _cast_failures(spec: TableSpec) -> Column:
    failures = (
        F.when(is_unconvertible(name, data_type), target_name)
        for name, data_type in spec.source.columns.items()
        if data_type != TEXT
        and (target_name := RUNNER_RENAMES.get(name, name)) in spec.columns
    )
    return F.concat_ws(",", *failures).alias(UNCONVERTED)
