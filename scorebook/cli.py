"""The command line: load feeds, keep tables current, and ask questions of them."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import re
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scorebook.loads.feeds import SKIPPED_INPUTS, feed_to_reports, load_feeds, run_load
from scorebook.loads.full import BatchRejected, require_games
from scorebook.loads.incremental import (
    UnknownSnapshots,
    audit_and_backfill,
    merge_snapshots,
    withdraw_snapshot,
)
from scorebook.plans.feed_season import build_season_from_feed
from scorebook.plans.season import Season
from scorebook.quality.files import check_csv_types, header_drift, skipped_inputs
from scorebook.registry import all_queries
from scorebook.reports.publish import publish_reports, read_reports
from scorebook.schemas import TABLES
from scorebook.session import build_session
from scorebook.sources.catalog import CatalogDatabase
from scorebook.sources.database import Database, DatabaseUnavailable
from scorebook.sources.folders import FolderFeed, open_folders
from scorebook.sources.target import Target, register_views
from scorebook.sources.warehouse import Warehouse, new_warehouse
from scorebook.streaming.arrivals import CsvStreamSource
from scorebook.streaming.files import ingest_folders
from scorebook.streaming.live_tables import LIVE_TABLES
from scorebook.streaming.settled import settled_games

log = logging.getLogger(__name__)

DATABASE_URL_VARIABLE = "DATABASE_URL"

Options = argparse.Namespace

_STREAMING_TABLES = {table.name: table for table in (*LIVE_TABLES, settled_games())}


def reset(spark: SparkSession, options: Options) -> None:
    """Drop the three tables and create them empty."""
    _open_target(spark, options).reset_tables(TABLES)


def load(spark: SparkSession, options: Options) -> None:
    """Load CSV folders into the three tables. Without a quarantine, one invalid row rejects the whole load."""
    target = _open_target(spark, options)
    folder = options.quarantine or options.warehouse
    records = Warehouse(spark, folder) if folder else new_warehouse(spark, "load")
    summary = run_load(
        _open_feed(spark, options), target, records, strict=not options.quarantine
    )
    _show(
        "Skipped",
        records.scan_table(SKIPPED_INPUTS).groupBy("kind", "reason").count(),
        options,
    )
    _show(f"Stored, as recorded in {records.root}", summary, options)


def load_each(spark: SparkSession, options: Options) -> None:
    """Load every feed as a strict run of its own, so that one bad feed doesn't hold up the others."""
    _show(
        "Loads",
        load_feeds(_open_feed(spark, options), Warehouse(spark, options.warehouse)),
        options,
    )


def report(spark: SparkSession, options: Options) -> None:
    """Publish and print the six standard reports over the stored tables."""
    _show_reports(
        publish_reports(_open_target(spark, options), options.output), options
    )


def run(spark: SparkSession, options: Options) -> None:
    """Reset, load with a quarantine and report, in one go."""
    _show_reports(
        feed_to_reports(
            _open_feed(spark, options),
            Warehouse(spark, options.warehouse),
            options.output,
        ),
        options,
    )


def sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement over game, linescore and runner_play."""
    register_views(_open_target(spark, options), TABLES)
    _write_or_show(spark.sql(options.statement), options)


def sql_file(spark: SparkSession, options: Options) -> None:
    """Run a file of SQL statements, each of which ends a line with a semicolon. Results are numbered from 1."""
    register_views(_open_target(spark, options), TABLES)
    pieces = re.split(r"(?m);[ \t]*$", options.file.read_text(encoding="utf-8"))
    statements = (
        piece.strip() for piece in pieces if re.sub(r"--.*", "", piece).strip()
    )
    for number, statement in enumerate(statements, start=1):
        print(statement)
        _write_or_show(spark.sql(statement), options, f"/statement_{number}")


def merge(spark: SparkSession, options: Options) -> None:
    """Merge new snapshots into the stored tables."""
    deliveries = build_season_from_feed(_open_feed(spark, options).since(options.since))
    changed = merge_snapshots(
        deliveries, *_open_warehouse_and_quarantine(spark, options)
    )
    _show("Games", changed.groupBy("action").count(), options)


def withdraw(spark: SparkSession, options: Options) -> None:
    """Take a snapshot back out of the stored tables."""
    games = withdraw_snapshot(
        _read_full_season(spark, options),
        options.snapshot,
        *_open_warehouse_and_quarantine(spark, options),
    )
    _show("Games restored or deleted", games, options)


def backfill(spark: SparkSession, options: Options) -> None:
    """Compare the stored tables with all delivered files, and rebuild the games that differ."""
    differences = audit_and_backfill(
        _read_full_season(spark, options),
        *_open_warehouse_and_quarantine(spark, options),
    )
    _show("Repaired", differences, options)


def audit(spark: SparkSession, options: Options) -> None:
    """Show what is wrong with the delivered files, without loading them."""
    feed = _open_feed(spark, options).fetched()
    _show("Skipped files and games", skipped_inputs(feed), options)
    _show("Unusual headers", header_drift(feed), options)
    _show("Unconvertible values", check_csv_types(feed), options)


def ingest(spark: SparkSession, options: Options) -> None:
    """Append arriving CSV files to the three raw tables, each file exactly once."""
    _run_stream(spark, options, ingest_folders)


def follow(spark: SparkSession, options: Options) -> None:
    """Keep a live table current as CSV files arrive."""
    _run_stream(
        spark,
        options,
        lambda feed, warehouse: _STREAMING_TABLES[options.table].follow(
            CsvStreamSource(feed), warehouse
        ),
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data folder."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print per table (default 50)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(reset, _target_options)
    add(load, _feed_options, _target_options).add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="recreate the tables with the valid rows, and put the others here",
    )
    add(load_each, _feed_options, _warehouse_option)
    add(report, _target_options, _reports_option)
    add(run, _feed_options, _warehouse_option, _reports_option)
    add(sql, _target_options, _result_option).add_argument("statement")
    add(sql_file, _target_options, _result_option).add_argument("file", type=Path)
    add(merge, _feed_options, _change_options).add_argument(
        "--since",
        default="",
        metavar="SNAPSHOT",
        help="don't read the snapshots before this one",
    )
    add(withdraw, _feed_options, _change_options).add_argument(
        "snapshot", help="the name of its dated folder"
    )
    add(backfill, _feed_options, _change_options)
    add(audit, _feed_options)
    add(ingest, _feed_options, _warehouse_option, _interval_option)
    add(follow, _feed_options, _warehouse_option, _interval_option).add_argument(
        "table", choices=_STREAMING_TABLES
    )

    query_parser = add(query, _result_option)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "data_dir", help="the folder with raw_games.parquet and its siblings"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:31}{inspect.getdoc(function)}"
        for name, function in all_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if the data was rejected or the target is unusable."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (BatchRejected, DatabaseUnavailable, UnknownSnapshots) as error:
        log.error("Nothing was loaded: %s", error)
        return 1
    return 0


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "root",
        help="the folder that holds one folder per feed, or one feed's own folder",
    )
    parser.add_argument(
        "--feed",
        action="append",
        default=[],
        help="read only this feed; may be repeated",
    )


def _target_options(parser: argparse.ArgumentParser) -> None:
    choice = parser.add_mutually_exclusive_group(required=True)
    choice.add_argument(
        "--warehouse", metavar="FOLDER", help="Parquet tables in this folder"
    )
    choice.add_argument(
        "--catalog",
        nargs=2,
        metavar=("DATABASE", "FOLDER"),
        help="tables in Spark's catalog",
    )
    choice.add_argument(
        "--database",
        action="store_true",
        help=f"the database named by ${DATABASE_URL_VARIABLE}",
    )


def _warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        required=True,
        help="Parquet tables in this folder",
    )


def _change_options(parser: argparse.ArgumentParser) -> None:
    _warehouse_option(parser)
    parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="store only valid rows, and keep the others here",
    )


def _reports_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where to publish the reports"
    )


def _result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder instead of printing it",
    )


def _interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look for files this often",
    )


def _open_feed(spark: SparkSession, options: Options) -> FolderFeed:
    return open_folders(spark, options.root, options.feed)


def _read_full_season(spark: SparkSession, options: Options) -> Season:
    """For commands that delete the stored games that the feeds don't have, so that a wrong root must not pass."""
    season = build_season_from_feed(_open_feed(spark, options))
    require_games(season)
    return season


def _open_warehouse_and_quarantine(
    spark: SparkSession, options: Options
) -> tuple[Warehouse, Warehouse | None]:
    return Warehouse(spark, options.warehouse), (
        Warehouse(spark, options.quarantine) if options.quarantine else None
    )


def _run_stream(
    spark: SparkSession,
    options: Options,
    start: Callable[[FolderFeed, Warehouse], StreamingQuery],
) -> None:
    while True:
        start(
            _open_feed(spark, options), Warehouse(spark, options.warehouse)
        ).awaitTermination()
        if options.every is None:
            return
        time.sleep(options.every)


def _open_target(spark: SparkSession, options: Options) -> Target:
    if options.warehouse:
        return Warehouse(spark, options.warehouse)
    if options.catalog:
        return CatalogDatabase(spark, *options.catalog)
    if not os.environ.get(DATABASE_URL_VARIABLE):
        raise DatabaseUnavailable(f"{DATABASE_URL_VARIABLE} is not set.")
    database = Database.from_url(spark, os.environ[DATABASE_URL_VARIABLE])
    database.check_connection()
    return database


def _write_or_show(rows: DataFrame, options: Options, subfolder: str = "") -> None:
    if options.output:
        rows.write.parquet(options.output + subfolder)
    else:
        rows.show(options.show, truncate=False)


def _show(title: str, rows: DataFrame, options: Options) -> None:
    print(title)
    rows.show(options.show, truncate=False)


def _show_reports(published: Warehouse, options: Options) -> None:
    for name, rows in read_reports(published).items():
        _show(name, rows, options)
