"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorebook.plans.season import Season
from scorebook.schemas import GAMES, KINDS, LINESCORES, RUNNERS, TABLES, FileKind
from scorebook.sources.target import Target
from scorebook.sql_definitions import standalone_sql

Line = dict[str, Any]

DAY_1 = "2030-04-01"
DAY_2 = "2030-04-02"
DAY_3 = "2030-04-03"
TEAM_NAMES = {10: "Ants", 20: "Bees", 30: "Crows"}


def game(
    gamepk: int | None, away: tuple = (10, 1), home: tuple = (20, 2), **overrides: Any
) -> Line:
    """Build a valid game record. ``away`` and ``home`` are ``(team_id, score)`` tuples."""
    return {
        "snapshot": DAY_1,
        "gamepk": gamepk,
        "gamedate": datetime(2030, 4, 1, 19, 10, tzinfo=timezone.utc),
        "officialdate": date(2030, 4, 1),
        "sportid": 1,
        "gametype": "R",
        "codedgamestate": "F",
        "detailedstate": "Final",
        "awayteamid": away[0],
        "awayteamname": TEAM_NAMES.get(away[0], "Visitors"),
        "awayteamscore": away[1],
        "hometeamid": home[0],
        "hometeamname": TEAM_NAMES.get(home[0], "Hosts"),
        "hometeamscore": home[1],
        "venueid": 7,
        "venuename": "The Park",
        "scheduledinnings": 9,
        **overrides,
    }


def half(
    gamepk: int | None,
    inning: int | None,
    side: int | None,
    team_id: int | None,
    runs: int | None,
    **overrides,
) -> Line:
    """Build a line-score record for one half-inning."""
    record = {
        "gamepk": gamepk,
        "inning": inning,
        "half": side,
        "battingteamid": team_id,
        "runs": runs,
    }
    return {
        "snapshot": DAY_1,
        **record,
        "hits": 1,
        "errors": 0,
        "leftonbase": 0,
        **overrides,
    }


def runner_movement(
    gamepk: int,
    at_bat: int | None,
    runner_id: int | None,
    start: str | None,
    end: str | None,
    **overrides,
) -> Line:
    """Build a runner record, by default safe on a single. ``eventtype`` is a sentinel that no table should pick up."""
    key = {
        "gamepk": gamepk,
        "atbatindex": at_bat,
        "playindex": 0,
        "runnerid": runner_id,
    }
    movement = {
        "start_text": start,
        "end_text": end,
        "event": "Single",
        "eventtype": "decoy",
        "isout": False,
    }
    return {
        "snapshot": DAY_1,
        **key,
        "runnerfullname": f"Runner {runner_id}",
        **movement,
        **overrides,
    }


def raw_table(kind: FileKind, records: Iterable[Line]) -> pa.Table:
    """Build a raw Arrow table from records, assigning ``src_seq`` in input order."""
    sequenced_records = [
        {"src_seq": seq, **record} for seq, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(sequenced_records, to_arrow_schema(kind.raw_schema))


def make_season(
    spark: SparkSession,
    games: Sequence[Line],
    half_innings: Sequence[Line] = (),
    legs: Sequence[Line] = (),
) -> Season:
    records_by_kind = {GAMES: games, LINESCORES: half_innings, RUNNERS: legs}
    return Season.of(
        *(
            spark.createDataFrame(raw_table(kind, records_by_kind[kind]))
            for kind in KINDS
        )
    )


def write_data_folder(
    data_dir: Path,
    games: Sequence[Line],
    half_innings: Sequence[Line] = (),
    legs: Sequence[Line] = (),
    files: Mapping[str, str] | None = None,
) -> str:
    """Write query inputs as Parquet: the raw tables and, if given, an archive of ``files`` (path to contents)."""
    for kind, records in zip(KINDS, (games, half_innings, legs)):
        pq.write_table(raw_table(kind, records), data_dir / f"{kind.raw_table}.parquet")
    if files:
        archive = pa.table(
            {"file_path": list(files), "file_text": list(files.values())}
        )
        pq.write_table(archive, data_dir / "feed_files.parquet")
    return str(data_dir)


def csv_field(value: Any) -> str:
    if value is None:
        return ""
    text = (
        value.strftime("%Y-%m-%dT%H:%M:%SZ")
        if isinstance(value, datetime)
        else str(value)
    )
    return '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text


def csv_text(
    kind: FileKind, records: Iterable[Line], header: Sequence[str] | None = None
) -> str:
    """Serialize records as a feed CSV file, using the default header unless ``header`` is given."""
    header_to_column = dict(zip(kind.header, kind.columns))
    header = header or list(kind.header)
    rows = [
        [record.get(header_to_column.get(name)) for name in header]
        for record in records
    ]
    return "".join(",".join(map(csv_field, row)) + "\n" for row in [header, *rows])


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> str:
    for file_path, text in contents_by_path.items():
        (root / file_path).parent.mkdir(parents=True, exist_ok=True)
        (root / file_path).write_bytes(text.encode())
    return str(root)


def make_feed_files(
    feed: str,
    games: Sequence[Line],
    half_innings: Sequence[Line] = (),
    legs: Sequence[Line] = (),
) -> dict[str, str]:
    """Return a feed's CSV contents keyed by file path, with records partitioned by ``snapshot``."""
    return {
        f"{feed}/{snapshot}/sport_1/{kind.file_name}": csv_text(
            kind, (x for x in records if x["snapshot"] == snapshot)
        )
        for snapshot in sorted({record["snapshot"] for record in games})
        for kind, records in zip(KINDS, (games, half_innings, legs))
    }


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with an absolute tolerance of 1e-8."""
    expected_rows = (
        collect_sorted(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else _sorted(expected)
    )
    actual_rows = collect_sorted(actual)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, abs=1e-8) if isinstance(x, float) else x
                for x in expected_row
            )


def assert_target_matches_season(target: Target, season: Season) -> None:
    for spec in TABLES:
        assert_same_rows(target.scan_table(spec.name), season.table(spec))


def run_sql(relation: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB against a data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in ("feed_files", "deliveries", *(kind.raw_table for kind in KINDS)):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(standalone_sql(relation)).to_arrow_table()


def explain_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing stdout, which would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    stages += [
        store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
