"""Parse CSV feed files into typed rows.

A feed delivers ``<feed>/<snapshot>/sport_1/{games,linescores,runners}.csv``, where a snapshot is a dated folder.
Columns are matched by header name. A file is rejected entirely if it isn't valid UTF-8, is missing an expected
column or has a line with more fields than its header; the load continues without it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.csv_text import (
    convert,
    count_fields,
    has_lines,
    parse_line,
    project_fields,
    split_header,
    split_lines,
)
from scorebook.functions.keys import all_not_null
from scorebook.operators.frames import lowercase_columns
from scorebook.schemas import KINDS, RENAMED_HEADERS, FileKind

SPORT_FOLDER = "sport_1"
FOLDER_KEY = ("feed", "snapshot")
RECORD_KEY = (*FOLDER_KEY, "line_no")


class Feed(Protocol):
    """Interface for reading the source files of any number of feeds."""

    spark: SparkSession

    def listing(self) -> DataFrame:
        """Return ``(file_path, size_bytes)`` for every file, including unexpected ones."""

    def fetched(self) -> Feed:
        """Return an equivalent feed that can be queried repeatedly without opening any file more than once."""

    def outlines(self, kind: FileKind) -> DataFrame:
        """Return an outline (structural metadata) for each file of this kind that has a non-empty line.

        The columns are ``feed``, ``snapshot``, ``is_utf8``, ``header`` (column names), ``records`` (record count)
        and ``widest`` (maximum number of fields in a line).
        """

    def records(self, kind: FileKind) -> DataFrame:
        """Return ``(feed, snapshot, line_no, line)`` from this kind's valid files, in the expected field order."""


class ArchiveFeed:
    """A feed backed by ``(file_path, file_text)`` rows. Reading it requires no shuffle.

    Each file's ``passthrough_columns`` are copied to its outline and records.
    """

    def __init__(self, files: DataFrame, passthrough_columns: Sequence[str] = ()):
        self.spark = files.sparkSession
        self._files = files
        self._key = [*FOLDER_KEY, *passthrough_columns]

    def listing(self) -> DataFrame:
        size_bytes = F.zeroifnull(F.octet_length("file_text")).cast("long")
        return self._files.select("file_path", size_bytes.alias("size_bytes"))

    def fetched(self) -> ArchiveFeed:
        return self

    def outlines(self, kind: FileKind) -> DataFrame:
        return _parse_file_structure(
            self._files.where(has_lines(F.col("file_text"))), kind, self._key
        ).drop("lines")

    def records(self, kind: FileKind) -> DataFrame:
        # Validate the file inside the generator rather than in a filter, so Spark doesn't split its text twice.
        data_lines = F.when(
            file_rejection_reason(kind).isNull(), F.slice("lines", 2, F.size("lines"))
        )
        return (
            _parse_file_structure(self._files, kind, self._key)
            .withColumn("lines", align_to_expected_header(F.col("lines"), kind))
            .select(*self._key, F.posexplode(data_lines).alias("index", "line"))
            .select(
                *self._key, (F.col("index") + 1).cast("long").alias("line_no"), "line"
            )
        )


def is_file_of(*kinds: FileKind) -> Column:
    """Return whether ``file_path`` exactly matches the expected path pattern for any of these kinds."""
    name_pattern = "|".join(re.escape(kind.file_name) for kind in kinds)
    return F.col("file_path").rlike(
        rf"\A[^/]*/[^/]*/{SPORT_FOLDER}/(?:{name_pattern})\z"
    )


def snapshot_of(path_column: str) -> Column:
    """Extract the snapshot name from a column of source file paths."""
    return F.split_part(path_column, F.lit("/"), F.lit(2))


def expected_path(kind_name: Column) -> Column:
    """Build the expected path for a file kind from the row's ``feed`` and ``snapshot``."""
    return F.format_string(f"%s/%s/{SPORT_FOLDER}/%s.csv", *FOLDER_KEY, kind_name)


def expected_header(kind: FileKind) -> Column:
    """Return the kind's expected header names as an array column."""
    return F.split(F.lit(",".join(kind.header)), ",")


def missing_columns(kind: FileKind) -> Column:
    """Return the expected column names that are missing from an outline's ``header``."""
    return F.array_except(expected_header(kind), "header")


def file_rejection_reason(kind: FileKind) -> Column:
    """Return a file's rejection reason based on its outline, or null if the file is valid."""
    return (
        F.when(~F.col("is_utf8"), "bad_encoding")
        .when(F.size(missing_columns(kind)) > 0, "missing_column")
        .when(F.col("widest") > F.size("header"), "too_many_fields")
        .when(F.col("records") < 1, "header_only")
    )


def align_to_expected_header(lines: Column, kind: FileKind) -> Column:
    """Project an array of CSV lines from the file's ``header`` onto the expected columns, in the expected order."""
    positions = F.transform(
        expected_header(kind),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return F.when(F.col("header") == expected_header(kind), lines).otherwise(
        project_fields(lines, positions)
    )


def scan_text(feed: Feed, kind: FileKind) -> DataFrame:
    """Parse records into string columns, using the kind's column names."""
    # Filters can't be pushed below a generator, so each line is parsed once however many fields they test.
    parsed = feed.records(kind).select(
        *RECORD_KEY, F.inline(F.array(parse_line(F.col("line"), kind.header)))
    )
    return lowercase_columns(parsed).withColumnsRenamed(RENAMED_HEADERS)


def typed_columns(kind: FileKind) -> list[Column]:
    """Return expressions that cast the columns of :func:`scan_text` to their declared types."""
    return [convert(name, data_type) for name, data_type in kind.columns.items()]


def scan_files(feed: Feed, kind: FileKind) -> DataFrame:
    """Read one kind of file as typed records, tagged with feed, snapshot and record number within the file."""
    return scan_text(feed, kind).select(*RECORD_KEY, *typed_columns(kind))


def discover_snapshots(feed: Feed) -> DataFrame:
    """Return the expected path, presence flag and size of each kind of file in every snapshot folder."""
    size_by_kind = {
        kind.name: F.max(
            F.when(
                F.col("file_path") == expected_path(F.lit(kind.name)),
                F.col("size_bytes"),
            )
        )
        for kind in KINDS
    }
    return (
        feed.listing()
        .where(F.col("file_path").like("%/%/%"))
        .withColumns(_folder_columns())
        .groupBy(*FOLDER_KEY)
        .agg(*(size.alias(name) for name, size in size_by_kind.items()))
        .unpivot(list(FOLDER_KEY), list(size_by_kind), "kind", "size_bytes")
        .select(
            *FOLDER_KEY,
            "kind",
            expected_path(F.col("kind")).alias("file_path"),
            F.col("size_bytes").isNotNull().alias("present"),
            "size_bytes",
        )
    )


def locate_game_files(raw_games: DataFrame) -> DataFrame:
    """Return the latest snapshot, its file paths and the snapshot count per feed and game in scanned games files."""
    return (
        raw_games.where(all_not_null(["gamepk"]))
        .groupBy("feed", "gamepk")
        .agg(
            F.max("snapshot").alias("snapshot"),
            F.count_distinct("snapshot").alias("snapshots"),
        )
        .withColumns(
            {f"{kind.name}_path": expected_path(F.lit(kind.name)) for kind in KINDS}
        )
    )


def _folder_columns() -> dict[str, Column]:
    return {
        "feed": F.substring_index("file_path", "/", 1),
        "snapshot": snapshot_of("file_path"),
    }


def _parse_file_structure(
    files: DataFrame, kind: FileKind, key_columns: Sequence[str]
) -> DataFrame:
    text = F.col("file_text")
    return (
        files.where(is_file_of(kind))
        .withColumns(_folder_columns())
        .select(
            *key_columns,
            F.is_valid_utf8(text).alias("is_utf8"),
            split_lines(text).alias("lines"),
        )
        .withColumns(
            {
                "header": split_header(F.get("lines", 0)),
                "records": (F.size("lines") - 1).cast("long"),
                "widest": F.array_max(F.transform("lines", count_fields)),
            }
        )
    )
