"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends wherever the hash is the minimum of a window of
``MAX_CHUNK_BYTES`` positions. Boundaries therefore depend only on nearby bytes, so a passage is chunked the same way
at any offset. Using window minima instead of a bit mask also bounds the region at either end of a passage that can be
chunked differently, which guarantees that long passages are detected.

Each distinct chunk is owned by the smallest document id that contains it. This takes a single aggregation with a
map-side combine, so a chunk that appears in every document causes no skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import ragged
from scorebook.llm.texts import (
    Columns,
    Texts,
    map_texts,
    temp_column_name,
    with_text_columns,
)

# The window equals the hash width in bits, so each byte is shifted out after that many steps. Both sizes are powers of two.
GEAR_WINDOW = 16
MAX_CHUNK_BYTES = 64

GEAR = ragged.pseudorandom_uint64(256).astype(np.uint16)

_RESULT_SCHEMA = "text STRING, n_chunks BIGINT, removed_bytes BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 128) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_bytes`` whose chunks all occur in documents with smaller ids.

    Adds ``n_chunks``, ``removed_bytes`` and ``removed_spans`` (byte ranges in the original text). Only whole words are
    removed, along with their trailing whitespace. Up to 80 bytes at the start of a passage and 64 at the end may go
    undetected and remain, so the default finds every passage of at least 272 bytes (about 45 words), and most shorter
    ones down to 200 bytes.

    Null and empty texts are unchanged, and long texts are searched in full. Repeats within a document are kept, and
    rows that share an id, including duplicate rows, count as one document. Rows with a null id are not deduplicated.
    Every input row is returned, even if all of its text is removed.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    owned_col = temp_column_name()
    chunks = map_texts(
        docs_with_id, _chunk_rows, "digest BIGINT, doc_id BIGINT", "doc_id"
    )
    chunk_owners = chunks.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    digests_by_owner = chunk_owners.groupBy("doc_id").agg(
        F.collect_list("digest").alias(owned_col)
    )

    digests = F.coalesce(owned_col, F.array().cast("array<bigint>"))
    with_digests = docs_with_id.join(digests_by_owner, "doc_id", "left").select(
        docs_with_id["*"], digests.alias(owned_col)
    )
    rows = with_digests.union(
        docs.where(F.col("doc_id").isNull()).withColumn(owned_col, F.lit(None))
    )
    return with_text_columns(
        rows,
        partial(_remove_duplicate_runs, min_bytes),
        _RESULT_SCHEMA,
        F.col(owned_col),
    ).drop(owned_col)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling ``hash = 2 * hash + GEAR[byte]`` at each byte, doubling the window on each pass."""
    hashes, window_size = GEAR[data], 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def split_into_chunks(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into content-defined chunks, returning the chunks and each text's offsets into them.

    The minimum hash is constant where a short pattern repeats, so such regions are split every ``MAX_CHUNK_BYTES``.
    """
    # Pack the position into the low bits so that each window's minimum also gives its argmin.
    window_min = gear_hashes(texts.data).astype(np.int64) << 32 | np.arange(
        len(texts.data)
    )
    window_size = 1
    while window_size < MAX_CHUNK_BYTES:
        window_min = np.minimum(window_min[:-window_size], window_min[window_size:])
        window_size *= 2

    first_window = texts.offsets[:-1] + GEAR_WINDOW - 1
    last_window = texts.offsets[1:] - MAX_CHUNK_BYTES
    change_points = np.flatnonzero((window_min[1:] ^ window_min[:-1]) >= 1 << 32) + 1
    text_index = ragged.segment_ids(np.searchsorted(change_points, texts.offsets))
    in_bounds = (first_window[text_index] < change_points) & (
        change_points <= last_window[text_index]
    )
    windows = np.concatenate(
        [first_window[first_window <= last_window], change_points[in_bounds]]
    )
    bounds = np.sort(
        np.concatenate([(window_min[windows] & 0xFFFFFFFF) + 1, texts.offsets])
    )
    return texts.split(ragged.split_segments(bounds, MAX_CHUNK_BYTES))


def _chunk_rows(texts: Texts, doc_ids: pa.Array) -> Columns:
    chunks, offsets = split_into_chunks(texts)
    return {
        "digest": chunks.hashes().view(np.int64),
        "doc_id": doc_ids.take(ragged.segment_ids(offsets)),
    }


def _remove_duplicate_runs(
    min_bytes: int, texts: Texts, owned: pa.ListArray
) -> Columns:
    chunks, offsets = split_into_chunks(texts)
    text_index = ragged.segment_ids(offsets)
    digests, digest_offsets = ragged.from_lists(owned)
    owned_keys = pa.array(
        ragged.hash_with_tags(
            digests.view(np.uint64), ragged.segment_ids(digest_offsets)
        )
    )
    is_owned = pc.or_(
        pc.is_in(ragged.hash_with_tags(chunks.hashes(), text_index), owned_keys),
        owned.is_null().take(text_index),
    )
    is_duplicate = ~is_owned.to_numpy(False)

    continues_run = np.zeros(len(chunks) + 1, bool)
    continues_run[1:-1] = is_duplicate[:-1] & is_duplicate[1:]
    continues_run[offsets] = False
    first_chunk = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    last_chunk = np.flatnonzero(is_duplicate & ~continues_run[1:])
    run_starts = chunks.offsets[first_chunk]
    run_ends = chunks.offsets[last_chunk + 1]

    word_bounds = texts.split(texts.words().starts)[0].offsets
    starts = word_bounds[np.searchsorted(word_bounds, run_starts)]
    ends = word_bounds[np.searchsorted(word_bounds, run_ends, "right") - 1]
    should_remove = (run_ends - run_starts >= min_bytes) & (starts < ends)
    starts = starts[should_remove]
    ends = ends[should_remove]
    text_starts = texts.offsets[text_index[first_chunk[should_remove]]]

    span_offsets = np.searchsorted(starts, texts.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "text": texts.without(starts, ends).to_arrow(),
        "n_chunks": np.diff(offsets),
        "removed_bytes": ragged.segment_sums(ends - starts, span_offsets),
        "removed_spans": ragged.to_lists(spans, span_offsets),
    }
