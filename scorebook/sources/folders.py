"""Read feeds in their delivery layout: CSV files in dated folders.

Tasks list the folders and read the raw bytes, and the JVM parses them. The file listing stays distributed.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.schemas import KINDS, FileKind
from scorebook.sources.feed import (
    FOLDER_KEY,
    SPORT_FOLDER,
    ArchiveFeed,
    file_rejection_reason,
    is_file_of,
    snapshot_of,
)
from scorebook.sources.filesystem import Folder
from scorebook.sources.folder_tasks import (
    EMPTY_NAME,
    ENTRY_SCHEMA,
    list_folders,
    read_parts,
    write_files,
)
from scorebook.workspace import materialize

log = logging.getLogger(__name__)

PART_BYTES = 16 << 20
FILE_SCHEMA = "path STRING, file_path STRING, size_bytes BIGINT"

_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


@dataclass(frozen=True, eq=False)
class FolderFeed:
    """A feed backed by files under ``root``, each with a relative ``path``, source ``file_path`` and ``size_bytes``.

    Files are split into parts of ``part_bytes`` that are read independently. Most fit in one part and need no shuffle.
    """

    root: str
    files: DataFrame
    part_bytes: int = PART_BYTES
    stored_parts: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def listing(self) -> DataFrame:
        return self.files.select("file_path", "size_bytes")

    def since(self, snapshot: str) -> FolderFeed:
        """Return the feed filtered to ``snapshot`` and later. Files of earlier snapshots are never opened."""
        return FolderFeed(
            self.root,
            self.files.where(snapshot_of("file_path") >= snapshot),
            self.part_bytes,
        )

    def fetched(
        self, store: Callable[[DataFrame], DataFrame] = materialize
    ) -> FolderFeed:
        return replace(self, stored_parts=store(self._parts(is_file_of(*KINDS))))

    def outlines(self, kind: FileKind) -> DataFrame:
        outlines = self._whole_files(kind).outlines(kind)
        if not self._has_split_files:
            return outlines
        return outlines.union(
            self._split_outlines(kind)
            .where(F.col("first_byte") == 0)
            .select(*outlines.columns)
        )

    def records(self, kind: FileKind) -> DataFrame:
        records = self._whole_files(kind).records(kind)
        if not self._has_split_files:
            return records
        valid_parts = self._split_outlines(kind).where(
            file_rejection_reason(kind).isNull()
        )
        split_records = (
            self._split_files(kind)
            .records(kind)
            .join(valid_parts, [*FOLDER_KEY, "first_byte"])
        )
        renumbered = split_records.withColumn(
            "line_no", F.col("records_before") + F.col("line_no")
        )
        return records.union(renumbered.select(*records.columns))

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        """The maximum file size and the total read cost in bytes, including per-file open cost."""
        max_size, cost = self.files.agg(
            F.max("size_bytes"), F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)
        ).first()
        return max_size or 0, cost or 0

    @property
    def _has_split_files(self) -> bool:
        return self._sizes[0] > self.part_bytes

    def _parts(self, predicate: Column) -> DataFrame:
        """Read each part of the matching files as ``file_text``: the header plus the lines starting in that part."""
        if self.stored_parts is not None:
            return self.stored_parts.where(predicate)
        offsets = F.sequence(
            F.lit(0), F.col("size_bytes") - 1, F.lit(self.part_bytes).cast("long")
        )
        parts = self.files.where(predicate & (F.col("size_bytes") > 0)).withColumn(
            "first_byte", F.explode(offsets)
        )
        num_tasks = max(
            self._sizes[1] // _TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        contents = parts.repartition(num_tasks, "path", "first_byte").mapInArrow(
            partial(read_parts, root=self.root, part_bytes=self.part_bytes),
            f"{FILE_SCHEMA}, first_byte BIGINT, file_text BINARY",
        )
        return contents.withColumn("file_text", F.col("file_text").cast("string")).drop(
            "path"
        )

    def _whole_files(self, kind: FileKind) -> ArchiveFeed:
        return ArchiveFeed(
            self._parts(is_file_of(kind) & (F.col("size_bytes") <= self.part_bytes))
        )

    def _split_files(self, kind: FileKind) -> ArchiveFeed:
        return ArchiveFeed(
            self._parts(is_file_of(kind) & (F.col("size_bytes") > self.part_bytes)),
            ["first_byte"],
        )

    def _split_outlines(self, kind: FileKind) -> DataFrame:
        """Return the file-level outline and the number of preceding records for each part of a split file."""
        running_window = Window.partitionBy(*FOLDER_KEY).orderBy("first_byte")
        file_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        file_stats = {
            "records_before": F.sum("records").over(running_window) - F.col("records"),
            "is_utf8": F.bool_and("is_utf8").over(file_window),
            "records": F.sum("records").over(file_window),
            "widest": F.max("widest").over(file_window),
        }
        return self._split_files(kind).outlines(kind).withColumns(file_stats)


def open_folders(
    spark: SparkSession,
    root: str,
    feeds: Sequence[str] = (),
    part_bytes: int = PART_BYTES,
) -> FolderFeed:
    """Open the files currently in the feed folders under ``root``, optionally limited to ``feeds``.

    ``root`` may also be a single feed's folder that directly contains the dated folders. The feed is named after it.
    """
    location = Folder(spark, root).location.rstrip("/")
    is_top_level_snapshot = F.col("path").rlike(
        rf"\A\d{{4}}-\d\d-\d\d/{SPORT_FOLDER}/[^/]*\z"
    )
    feed_prefix = F.when(
        is_top_level_snapshot, f"{posixpath.basename(location)}/"
    ).otherwise("")
    return FolderFeed(
        location,
        _list_files(spark, location, feeds, F.concat(feed_prefix, "path")),
        part_bytes,
    )


def unpack_archive(files: DataFrame, root: str) -> FolderFeed:
    """Extract ``(file_path, file_text)`` rows to files in the new folder ``root``, and open them as a feed."""
    spark = files.sparkSession
    folder = Folder(spark, root)
    if folder.exists():
        raise FileExistsError(root)
    folder.create()
    contents = files.select(
        "file_path", F.col("file_text").cast("binary").alias("content")
    )
    file_counts = contents.mapInArrow(
        partial(write_files, root=folder.location), "files BIGINT"
    )
    log.info(
        "Unpacked %d files into %s.",
        file_counts.agg(F.zeroifnull(F.sum("files"))).first()[0],
        root,
    )
    return FolderFeed(
        folder.location,
        _list_files(spark, folder.location, (), _decode_path(F.col("path"))),
    )


def _list_files(
    spark: SparkSession, root: str, feeds: Sequence[str], file_path: Column
) -> DataFrame:
    """List files on the executors in three passes: feeds, then snapshots, then each snapshot's files."""

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        return entries.mapInArrow(
            partial(list_folders, root=root, recursive=recursive), ENTRY_SCHEMA
        )

    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder", "0L AS size_bytes"
    )
    entries = expand_folders(root_entry, recursive=False)
    if feeds:
        entries = entries.where(F.col("path").isin(*feeds))
    num_tasks = spark.sparkContext.defaultParallelism
    entries = expand_folders(entries.repartition(num_tasks, "path"), recursive=False)
    entries = expand_folders(entries.repartition(num_tasks, "path"), recursive=True)
    files = entries.where(~F.col("is_folder")).select(
        "path", file_path.alias("file_path"), "size_bytes"
    )
    return materialize(files, "files")


def _decode_path(encoded_path: Column) -> Column:
    """Decode a path encoded by :func:`scorebook.sources.folder_tasks.encode_path`."""

    def decode_segment(segment: Column) -> Column:
        return F.when(segment == EMPTY_NAME, "").otherwise(
            F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
        )

    return F.array_join(F.transform(F.split(encoded_path, "/"), decode_segment), "/")
