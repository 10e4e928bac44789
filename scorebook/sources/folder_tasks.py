"""Executor-side file I/O: listing folders, reading files and extracting archived files.

Spark's built-in file sources hold the file listing on the driver, skip empty and hidden files, and generate their
own output file names.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from scorebook.session import sent_with_tasks

ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, size_bytes BIGINT"

_BATCH_BYTES = 8 << 20

# Characters that a file system would misinterpret or reject are percent-encoded in stored paths.
_UNSAFE_IN_NAME = re.compile(r"\A\.|[%:\\\x00-\x1f]")
EMPTY_NAME = "%"


def encode_path(file_path: str) -> str:
    """Encode a source path so that it can't escape its root and is valid on any file system."""
    segments = (
        _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)
        for name in file_path.split("/")
    )
    return "/".join(segment or EMPTY_NAME for segment in segments)


@sent_with_tasks
def list_folders(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand folder entries into their contents and pass file entries through. Paths are relative to ``root``."""
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            if not entry["is_folder"]:
                entries.append(entry)
                continue
            selector = fs.FileSelector(
                posixpath.join(base, entry["path"]),
                allow_not_found=True,
                recursive=recursive,
            )
            entries += [
                {
                    "path": info.path[len(base) :].lstrip("/"),
                    "is_folder": not info.is_file,
                    "size_bytes": info.size,
                }
                for info in filesystem.get_file_info(selector)
            ]
        yield pa.RecordBatch.from_pylist(entries, schema=batch.schema)


@sent_with_tasks
def read_parts(
    batches: Iterator[pa.RecordBatch], root: str, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add ``file_text`` to ``(path, first_byte)`` rows: the header plus the lines starting in the part's byte range."""
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        texts, buffered_bytes = [], 0
        for num_read, part in enumerate(batch.to_pylist(), start=1):
            with filesystem.open_input_file(f"{base}/{part['path']}") as stream:
                texts.append(
                    _read_part(
                        io.BufferedReader(stream),
                        part["first_byte"],
                        part["first_byte"] + part_bytes,
                    )
                )
            buffered_bytes += len(texts[-1])
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                yield batch[num_read - len(texts) : num_read].append_column(
                    "file_text", pa.array(texts, pa.binary())
                )
                texts, buffered_bytes = [], 0


@sent_with_tasks
def write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write ``(file_path, content)`` rows under ``root`` and yield per-batch file counts. Retries are idempotent."""
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        for file_path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            path = f"{base}/{encode_path(file_path)}"
            folder = posixpath.dirname(path)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer() if content.is_valid else b"")
            filesystem.move(temp_path, path)
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and base path."""
    filesystem, base = fs.FileSystem.from_uri(
        quote(re.sub(r"\As3a:", "s3:", root), safe=":/@")
    )
    return filesystem, base.rstrip("/")


def _read_part(stream: io.BufferedReader, start: int, end: int) -> bytes:
    header_lines = [stream.readline()]
    line = header_lines[0].removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        header_lines.append(line := stream.readline())
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    body = stream.read(max(min(end, stream.raw.size()) - stream.tell(), 0))
    rest_of_line = stream.readline() if body and not body.endswith(b"\n") else b""
    return b"".join([*header_lines, body, rest_of_line])
