"""Plain Parquet tables with atomic commits.

Spark writes every change to a new folder, and a small commit file then lists the folders that make up each table.
Partial writes from a failed job are therefore invisible to readers, and no file is overwritten or deleted::

    <root>/commits/0000000002.json
    <root>/<table>/0000000001-<id>/*.parquet
    <root>/<table>/0000000002-<id>/stored_part=2030-04-01/*.parquet
    <root>/<table>/0000000003-<id>/stored_bundle=2030-05-01/*.parquet

A bundle stores several adjacent partitions in one folder, with the partition value in each row. When one of them is
overwritten, the commit file maps it to a new folder, and readers filter out its stale rows in the bundle.

A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.operators.frames import empty_frame
from scorebook.schemas import GAME, GAME_SNAPSHOT, TableSpec
from scorebook.session import run_together, unsorted_writes
from scorebook.sources.filesystem import Folder
from scorebook.sources.target import conform_to_schema
from scorebook.workspace import new_folder

# Holds each row's partition value. Values consist of letters, digits and hyphens.
PARTITION_COLUMN = "stored_part"

# Small enough that a task can keep one file open per bundle.
MAX_BUNDLES = 12
_BUNDLE_COLUMN = "stored_bundle"


@dataclass(frozen=True, eq=False)
class Append:
    """Append ``rows`` to a table as unpartitioned data, creating the table if it doesn't exist."""

    table: str
    rows: DataFrame


@dataclass(frozen=True, eq=False)
class Overwrite:
    """Overwrite a whole table with ``rows``, or only the given ``partitions``, which must then cover every row.

    Data with a ``PARTITION_COLUMN`` is partitioned by it. It is shuffled on that column first unless it is
    ``clustered``, meaning each task already holds few partitions. Explicit ``partitions`` can instead be ``bundled``
    into a few shared folders, which needs no shuffle or sort regardless of how the data is distributed.
    """

    table: str
    rows: DataFrame
    partitions: Collection[str] | None = None
    clustered: bool = False
    bundled: bool = False


@dataclass(frozen=True)
class Rename:
    """Rename a table, replacing any existing table with the new name. No data is copied."""

    table: str
    new_name: str


Change = Append | Overwrite | Rename


class Warehouse:
    """A set of versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.location
        self._known_version = 0

    @property
    def version(self) -> int:
        """The latest commit version. Versions are contiguous, so an exponential search finds it in a few probes."""
        version, step = self._known_version, 1
        while step:
            if self._folder.exists(_commit_file(version + step)):
                version += step
                step *= 2
            else:
                step //= 2
        self._known_version = version
        return version

    @property
    def progress(self) -> dict[str, Any]:
        """The progress markers that jobs have committed with their changes, such as a stream's last batch ID."""
        return self._state(self.version)["progress"]

    def table_names(self) -> list[str]:
        return sorted(self._state(self.version)["tables"])

    def has_table(self, table: str) -> bool:
        return table in self.table_names()

    def is_partitioned(self, table: str) -> bool:
        """Return whether all of the table's data is stored in partitions."""
        return not self._entry(table)["folders"]

    def scan_table(self, table: str) -> DataFrame:
        """Read the current version of a table. Later commits don't affect the returned DataFrame."""
        return self.scan_partitions(table, None).drop(PARTITION_COLUMN)

    def scan_partitions(
        self, table: str, partitions: Collection[str] | None
    ) -> DataFrame:
        """Read the given partitions (all if ``None``) and any unpartitioned rows, including ``PARTITION_COLUMN``."""
        metadata = self._entry(table)
        schema = StructType.fromJson(metadata["schema"])
        partitioned_schema = StructType([*schema]).add(PARTITION_COLUMN, "string")
        selected = {
            name: path
            for name, path in metadata["partitions"].items()
            if partitions is None or name in partitions
        }
        unbundled_folders = list(metadata["folders"])
        bundles_by_write = defaultdict(dict)
        for name, folder in selected.items():
            write_folder, is_bundle, _ = folder.partition(f"/{_BUNDLE_COLUMN}=")
            if is_bundle:
                bundles_by_write[write_folder][name] = folder
            else:
                unbundled_folders.append(folder)

        dfs = [
            self._read(sorted(set(bundles.values())), partitioned_schema).where(
                F.col(PARTITION_COLUMN).isin(*bundles)
            )
            for bundles in bundles_by_write.values()
        ]
        if unbundled_folders:
            partition = F.regexp_extract(
                "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
            )
            dfs.append(
                self._read(unbundled_folders, schema).withColumn(
                    PARTITION_COLUMN, partition
                )
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_frame(self.spark, partitioned_schema)
        )

    def scan_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Like :meth:`scan_table`, but return an empty DataFrame if the table doesn't exist."""
        return (
            self.scan_table(table)
            if self.has_table(table)
            else empty_frame(self.spark, schema)
        )

    def reset_tables(self, specs: Sequence[TableSpec]) -> None:
        """Recreate the tables empty and clear the progress markers, so that every load starts from scratch.

        Resetting ``game`` also drops the table that tracks each game's source snapshot.
        """
        version = self.version
        tables = self._state(version)["tables"] | {
            spec.name: _new_entry(spec.schema) for spec in specs
        }
        if any(spec.name == GAME.name for spec in specs):
            tables.pop(GAME_SNAPSHOT, None)
        self._publish(version + 1, {"tables": tables, "progress": {}})

    def append(self, batches: Mapping[str, DataFrame]) -> None:
        self.commit(*(Append(table, df) for table, df in batches.items()))

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.commit(Overwrite(table, df))
        return self.scan_table(table)

    def commit(
        self, *changes: Change, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes concurrently, then commit them atomically with the ``progress`` markers."""
        version = self.version
        state = self._state(version)
        tables = state["tables"]
        writes = [change for change in changes if not isinstance(change, Rename)]
        if len({change.table for change in writes}) < len(writes):
            raise ValueError("One commit can write to a table only once.")

        def write_change(change: Append | Overwrite) -> None:
            is_full_overwrite = (
                isinstance(change, Overwrite) and change.partitions is None
            )
            if is_full_overwrite or change.table not in tables:
                tables[change.table] = _new_entry(
                    change.rows.drop(PARTITION_COLUMN).schema
                )
            self._write(
                change,
                tables[change.table],
                f"{change.table}/{version + 1:010d}-{uuid.uuid4().hex}",
            )

        with unsorted_writes(*(change.rows.sparkSession for change in writes)):
            run_together(self.spark, write_change, writes)
        for change in changes:
            if isinstance(change, Rename):
                tables[change.new_name] = tables.pop(change.table)
        state["progress"].update(progress or {})
        self._publish(version + 1, state)

    def _write(
        self, change: Append | Overwrite, metadata: dict[str, Any], folder: str
    ) -> None:
        """Write a change's rows to a new folder and update the table's ``metadata`` in place."""
        schema = StructType.fromJson(metadata["schema"])
        path = f"{self.root}/{folder}"
        if isinstance(change, Append) or (
            PARTITION_COLUMN not in change.rows.columns and change.partitions is None
        ):
            conform_to_schema(change.rows, schema).write.parquet(path)
            metadata["folders"].append(folder)
            return
        if change.partitions is not None and not change.partitions:
            return
        df = conform_to_schema(change.rows, schema.add(PARTITION_COLUMN, "string"))
        if change.bundled and change.partitions:
            written = self._write_bundles(df, sorted(change.partitions), folder)
        else:
            written = self._write_by(
                PARTITION_COLUMN,
                df if change.clustered else rebalance_by_partition(df),
                folder,
            )
        if change.partitions and not written.keys() <= set(change.partitions):
            raise ValueError(
                f"Rows for {change.table} lie outside the partitions that they replace."
            )
        for name in change.partitions or ():
            metadata["partitions"].pop(name, None)
        metadata["partitions"] |= written

    def _write_bundles(
        self, df: DataFrame, partitions: Sequence[str], folder: str
    ) -> dict[str, str]:
        """Write the sorted partitions in bundles and return a mapping of partition to folder.

        Each bundle is named after its first partition. Any partition not in ``partitions`` gets its own folder.
        """
        size = math.ceil(len(partitions) / MAX_BUNDLES)
        partition = F.col(PARTITION_COLUMN)
        bundles = {
            partitions[start]: partitions[start : start + size]
            for start in range(0, len(partitions), size)
        }
        bundle_key = F.coalesce(
            *(F.when(partition >= key, key) for key in reversed(bundles))
        )
        bundled_df = df.withColumn(
            _BUNDLE_COLUMN,
            F.when(partition.isin(*partitions), bundle_key).otherwise(partition),
        )
        written = self._write_by(_BUNDLE_COLUMN, bundled_df, folder)
        return {
            name: subfolder
            for key, subfolder in written.items()
            for name in bundles.get(key, [key])
        }

    def _write_by(self, column: str, df: DataFrame, folder: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` and return a mapping of column value to subfolder."""
        df.write.partitionBy(column).parquet(f"{self.root}/{folder}")
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._folder.names(folder)
            if "=" in name
        }

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _entry(self, table: str) -> dict[str, Any]:
        metadata = self._state(self.version)["tables"].get(table)
        if metadata is None:
            raise LookupError(f"No table {table!r} in {self.root}")
        return metadata

    def _state(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._folder.read_text(_commit_file(version)))

    def _publish(self, version: int, state: Mapping[str, Any]) -> None:
        """Write the commit file. Fails if another writer has already committed this version."""
        self._folder.publish_text(_commit_file(version), json.dumps(state))


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """Create an empty, isolated warehouse under the cluster's shared folder."""
    return Warehouse(spark, new_folder(spark, label))


def rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Rebalance on ``PARTITION_COLUMN`` so small partitions get one file each and large ones are split across tasks."""
    return df.hint("rebalance", PARTITION_COLUMN)


def _new_entry(schema: StructType) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "folders": [], "partitions": {}}


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
