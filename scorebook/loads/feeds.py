"""Load CSV feed directories into tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.loads.full import (
    load_season,
    load_with_quarantine,
    quarantine_table,
    require_games,
)
from scorebook.operators.constraints import (
    UNCONVERTED,
    select_validation_columns,
    count_violations,
    row_rules,
)
from scorebook.operators.frames import concat_frames, concat_labelled
from scorebook.operators.joins import broadcast_if_small
from scorebook.plans.feed_season import build_season_from_feed
from scorebook.plans.season import Season
from scorebook.quality.files import skipped_files, skipped_inputs
from scorebook.quality.stored import table_sizes
from scorebook.quality.tables import find_key_violations
from scorebook.reports.publish import publish_reports
from scorebook.schemas import GAMES, TABLES, TableSpec
from scorebook.session import run_together
from scorebook.sources.feed import Feed
from scorebook.sources.target import Target
from scorebook.sources.warehouse import Append, Overwrite, Warehouse
from scorebook.workspace import materialize

FEED_TABLES = tuple(spec.per_feed() for spec in TABLES)
SKIPPED_FILES = "skipped_files"
SKIPPED_INPUTS = "skipped_inputs"
LOAD_SUMMARY = "load_summary"


def run_load(
    feed: Feed, target: Target, audit: Warehouse, strict: bool = True
) -> DataFrame:
    """Load the combined feeds, write ``load_summary`` and ``skipped_inputs`` to ``audit``, and return the summary.

    A strict load appends, and is rejected if any value is invalid or fails type conversion. A non-strict load recreates
    the tables and quarantines such rows in ``audit``. Both raise before modifying a target table if no games are found.
    The summary has each table's row count, ``games_found``, ``quarantined_rows`` and ``skipped_inputs``.
    """
    feed = feed.fetched()
    season = build_season_from_feed(feed)
    skipped = audit.store(SKIPPED_INPUTS, skipped_inputs(feed, season))
    require_games(season)
    if strict:
        load_season(season, target)
    else:
        load_with_quarantine(season, target, audit)

    def count_rows(df: DataFrame) -> Column:
        return F.lit(df.count()).cast("long")

    def count_by_table(get_df: Callable[[TableSpec], DataFrame]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("table_name") == spec.name, count_rows(get_df(spec)))
                for spec in TABLES
            )
        )

    quarantined = (
        F.lit(0).cast("long")
        if strict
        else count_by_table(lambda spec: audit.scan_table(quarantine_table(spec)))
    )
    counts = {
        "games_found": count_rows(season.latest),
        "quarantined_rows": quarantined,
        "skipped_inputs": count_by_table(
            lambda spec: skipped.where(F.col("kind") == spec.source.name)
        ),
    }
    return audit.store(LOAD_SUMMARY, table_sizes(target).withColumns(counts))


def load_feeds(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Recreate the tables and load each feed as an independent strict run, sharing the same Spark jobs.

    A feed's tables load in order, each all-or-nothing, and its run stops at the first rejected table.
    Also writes ``skipped_files`` and ``rejections``, which lists the rule violations of each rejected table.
    Returns the stored ``load_report``, with the status, games found and stored row count per feed and table.
    If no feed contains a game, the three tables are left unchanged.
    """
    feed = feed.fetched()
    season = build_season_from_feed(feed, per_feed=True)
    jobs = [partial(_stage_and_validate, season, spec) for spec in FEED_TABLES]
    jobs.append(lambda: warehouse.store(SKIPPED_FILES, skipped_files(feed, season)))
    *validation_results, skipped = run_together(
        feed.spark, lambda job: job(), jobs
    ).values()
    staged = {spec: df for spec, (df, _) in zip(FEED_TABLES, validation_results)}
    violations = concat_frames(
        table_violations for _, table_violations in validation_results
    )
    runs = materialize(_summarize_feed_runs(season, skipped, violations), "feed-runs")
    if runs.where(F.col("games_found") > 0).isEmpty():
        return warehouse.store("load_report", _load_report(runs, staged))
    warehouse.reset_tables(FEED_TABLES)

    def get_accepted_rows(step: int, spec: TableSpec) -> DataFrame:
        return staged[spec].join(
            broadcast_if_small(runs.where(F.col("tables_loaded") > step)),
            "feed",
            "left_semi",
        )

    rejections = violations.join(
        runs.withColumnRenamed("tables_loaded", "step"), ["feed", "step"], "left_semi"
    )
    warehouse.commit(
        *(
            Append(spec.name, get_accepted_rows(step, spec))
            for step, spec in enumerate(FEED_TABLES)
        ),
        Overwrite("rejections", rejections.drop("step")),
    )
    stored = {spec: warehouse.scan_table(spec.name) for spec in FEED_TABLES}
    return warehouse.store("load_report", _load_report(runs, stored))


def feed_to_reports(feed: Feed, warehouse: Warehouse, output_dir: str) -> Warehouse:
    """Reset the tables, load the combined feeds while quarantining invalid rows, and publish the six reports.

    Unlike :func:`run_load`, this treats values that fail type conversion as missing. Raises if no games are found.
    """
    feed = feed.fetched()
    season = build_season_from_feed(feed)
    warehouse.store(SKIPPED_FILES, skipped_files(feed, season))
    require_games(season)
    load_with_quarantine(
        Season(lambda kind: season.raw(kind).drop(UNCONVERTED)),
        warehouse,
        quarantine=warehouse,
    )
    return publish_reports(warehouse, output_dir)


def _stage_and_validate(season: Season, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Return a table's staged rows and its rule violations per feed. ``step`` is its index in the load order."""
    staged = materialize(select_validation_columns(season.build(spec), spec), spec.name)
    key_violations = find_key_violations(season, spec).groupBy(
        "feed", F.col("problem").alias("rule_name")
    )
    violations = (
        count_violations(staged, row_rules(staged, spec), by=["feed"])
        .unionByName(
            key_violations.agg(
                F.lit("key").alias("column_name"),
                F.sum("row_count").alias("violations"),
            )
        )
        .where(F.col("violations") > 0)
        .withColumns(
            {"table_name": F.lit(spec.name), "step": F.lit(FEED_TABLES.index(spec))}
        )
    )
    return staged, materialize(violations, "violations")


def _summarize_feed_runs(
    season: Season, skipped: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return each feed's ``games_found`` and ``tables_loaded``, the number of tables loaded before its run stops."""
    # Every directory's games file either produced rows or was skipped, so this union covers all feeds.
    feeds = season.raw(GAMES).select("feed").union(skipped.select("feed")).distinct()
    game_counts = season.latest.groupBy("feed").agg(F.count("*").alias("games"))
    failures = violations.groupBy("feed").agg(F.min("step").alias("failed_step"))
    tables_loaded = F.when(F.col("games").isNull(), 0).otherwise(
        F.coalesce("failed_step", F.lit(len(FEED_TABLES)))
    )
    return (
        feeds.join(game_counts, "feed", "left")
        .join(failures, "feed", "left")
        .select(
            "feed",
            F.zeroifnull("games").alias("games_found"),
            tables_loaded.alias("tables_loaded"),
        )
    )


def _load_report(runs: DataFrame, tables: dict[TableSpec, DataFrame]) -> DataFrame:
    table_names = [spec.name for spec in tables]
    stored = concat_labelled(
        "table_name", {spec.name: df.select("feed") for spec, df in tables.items()}
    )
    step = F.col("step")
    tables_loaded = F.col("tables_loaded")
    status = (
        F.when(step < tables_loaded, "loaded")
        .when((step == tables_loaded) & (F.col("games_found") > 0), "rejected")
        .otherwise("not_run")
    )
    return (
        runs.select("*", F.posexplode(F.lit(table_names)).alias("step", "table_name"))
        .join(
            stored.groupBy("feed", "table_name").count(), ["feed", "table_name"], "left"
        )
        .select(
            "feed",
            "table_name",
            status.alias("status"),
            "games_found",
            F.zeroifnull("count").alias("stored_rows"),
        )
    )
