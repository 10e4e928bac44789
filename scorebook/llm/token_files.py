"""Write flat token files for training jobs, and count their documents and tokens without an index.

A token file contains only little-endian token ids, with a separator id after each document. Files are scanned in
blocks, in parallel. A prefix scan over each block's separator count and last separator position then gives the number
of documents before each block and the start of the document that continues into it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.texts import limit_batch_size
from scorebook.llm.tokenizing import Encoder, read_tokenizer
from scorebook.sources.filesystem import Folder
from scorebook.sources.folder_tasks import resolve_filesystem
from scorebook.workspace import materialize

BLOCK_TOKENS = 1 << 23
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: the separator id that terminates a document, and the NumPy dtype of the ids."""

    separator: int = 50256
    dtype: str = "<u2"

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    layout: TokenFormat = TokenFormat(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write one token file per partition and return a ``(path, ordinal, doc_id)`` manifest.

    A null or empty text produces only a separator, and special tokens in the text are encoded as plain text.
    Every row is written regardless of its id, sorted by id and text within each file.

    Each file is written under a temporary name and renamed when complete, and a retried task writes the same bytes to
    the same path. A lost executor therefore leaves at most hidden temp files, which :func:`list_token_files` ignores.
    """
    limit_batch_size(docs.sparkSession)
    location = Folder(docs.sparkSession, output_dir).location
    sorted_docs = docs.select(
        "doc_id", "text", F.spark_partition_id()
    ).sortWithinPartitions("doc_id", "text")
    write_fn = partial(
        _write_partition,
        location,
        uuid.uuid4().hex,
        layout,
        read_tokenizer(tokenizer_path),
    )
    return materialize(
        sorted_docs.mapInArrow(write_fn, "path STRING, ordinal LONG, doc_id LONG")
    )


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each non-empty file in a directory or glob, skipping names starting with ``_`` or ``.``."""
    uris = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(F.col("_metadata.file_path").alias("uri"))
    )
    return uris.select(
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def scan_documents(
    files: DataFrame,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(path, ordinal, start, n_tokens, terminated)`` for each document in the files listed in ``path``.

    ``ordinal`` and ``start`` are the zero-based document index and token offset within the file. ``n_tokens`` excludes
    the separator, so it is 0 for an empty document. A document may span any number of blocks. Tokens after a file's
    last separator form a document with ``terminated`` set to false. A file truncated mid-id raises an error.

    Null paths and empty files produce no rows, paths are deduplicated, and other columns are ignored.
    """
    spark = files.sparkSession
    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(spark.sparkContext.defaultParallelism)
    )
    planned = paths.mapInArrow(
        partial(_plan_blocks, layout, block_tokens),
        "path STRING, first LONG, file_tokens LONG",
    )
    blocks = materialize(planned, "token-blocks")
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    scan_fn = partial(_find_separators, layout, block_tokens)
    schema = "path STRING, first LONG, file_tokens LONG, n_ends LONG, last_end LONG, ends ARRAY<LONG>"
    separators = materialize(
        blocks.repartition(n_partitions).mapInArrow(scan_fn, schema), "separators"
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = separators.select(
        "path",
        "first",
        F.zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("ends_before"),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    ).alias("previous")
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.ends")
    return (
        separators.join(prefix_stats, ["path", "first"])
        .select(
            "*",
            F.posexplode(F.arrays_zip(previous_ends, "ends")).alias("place", "bounds"),
        )
        .select(
            "path",
            (F.col("ends_before") + F.col("place")).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )
    )


def _write_partition(
    location: str,
    export_id: str,
    layout: TokenFormat,
    tokenizer: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = Encoder(tokenizer, layout.separator, match_special_tokens=False)
    fs, output_dir = resolve_filesystem(location)
    fs.create_dir(output_dir)
    filename = f"tokens-{export_id}-{first_batch.column(2)[0].as_py():06d}.bin"
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    docs_written = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for doc_ids, ids, _ in encoder.encode_batches(chain([first_batch], batches)):
            if ids.max() > np.iinfo(layout.dtype).max or np.count_nonzero(
                ids == layout.separator
            ) != len(doc_ids):
                raise ValueError(
                    f"{layout} can't hold this tokenizer's ids and tell them from the separator."
                )
            stream.write(ids.astype(layout.dtype).tobytes())
            ordinals = docs_written + np.arange(len(doc_ids))
            docs_written += len(doc_ids)
            path = pa.repeat(f"{location}/{filename}", len(doc_ids))
            yield pa.record_batch(
                {"path": path, "ordinal": ordinals, "doc_id": doc_ids}
            )
    fs.move(temp_path, f"{output_dir}/{filename}")


def _plan_blocks(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(path)
        with fs.open_input_file(fs_path) as stream:
            file_tokens, trailing_bytes = divmod(stream.size(), layout.token_bytes)
        if trailing_bytes:
            raise ValueError(f"{path} ends within a token id.")
        block_starts = np.arange(0, file_tokens, block_tokens)
        sizes = np.full(len(block_starts), file_tokens)
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(block_starts)),
                "first": block_starts,
                "file_tokens": sizes,
            }
        )


def _find_separators(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end positions, relative to the start of the file. Blocks with none are skipped."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, fs_path = resolve_filesystem(block["path"])
        n_tokens = min(block_tokens, block["file_tokens"] - block["first"])
        with fs.open_input_file(fs_path) as stream:
            content = stream.read_at(
                n_tokens * layout.token_bytes, block["first"] * layout.token_bytes
            )
        ids = np.frombuffer(content, layout.dtype)
        ends = block["first"] + np.flatnonzero(ids == layout.separator)
        if (
            block["first"] + n_tokens == block["file_tokens"]
            and ids[-1] != layout.separator
        ):
            ends = np.append(ends, block["file_tokens"])
        if len(ends):
            summary = pa.RecordBatch.from_pylist(
                [{**block, "n_ends": len(ends), "last_end": ends[-1]}]
            )
            yield summary.append_column("ends", pa.array([ends]))
