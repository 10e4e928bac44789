"""Vectorized text processing: texts share one byte buffer, so words, lines and hashes need no per-row loop."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scorebook.llm import ragged

# Bytes of text processed per batch, small enough for the intermediate arrays to fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

Columns = Mapping[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a batch from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slabs(
        self, batch_bytes: int = TEXT_BATCH_BYTES
    ) -> Iterator[tuple[slice, Texts]]:
        """Yield ``(row_slice, texts)`` batches of about ``batch_bytes`` bytes, never splitting a text."""
        for row_slice in ragged.slabs(self.offsets, batch_bytes):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield row_slice, Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def to_arrow(self) -> pa.LargeStringArray:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        )

    def to_strings(self) -> list[str]:
        """Decode the texts to Python strings, using the replacement character for invalid UTF-8."""
        return [
            text.decode(errors="replace")
            for text in self.to_arrow().view(pa.large_binary()).to_numpy(False)
        ]

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * 32, self.offsets
        )

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == ord(" ")) | (self.data - ord("\t") < 5)

    def words(self) -> Spans:
        """Return the spans of the whitespace-delimited words."""
        non_space = ~self.is_space()
        mid_word = np.zeros(len(non_space) + 1, bool)
        mid_word[1:-1] = non_space[:-1] & non_space[1:]
        mid_word[self.offsets] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def split(self, positions: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split at the given byte positions. Return the non-empty segments and each text's offsets into them."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(self.data, boundaries), np.searchsorted(boundaries, self.offsets)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return the texts with the given byte ranges removed.

        The ranges must be sorted, disjoint and non-empty, and must not cross text boundaries.
        """
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = ragged.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)

    def hashes(self, spans: Spans | None = None) -> np.ndarray:
        """Return a 64-bit hash of each span, or of each text if ``spans`` is omitted."""
        starts, ends = (
            (spans.starts, spans.ends)
            if spans
            else (self.offsets[:-1], self.offsets[1:])
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        n_blocks = (ends - starts + 7) >> 3
        pos = np.repeat(starts, n_blocks) + 8 * ragged.concat_ranges(0, n_blocks)
        remaining = np.repeat(ends, n_blocks) - pos
        mixed = ragged.mix64(
            ragged.hash_with_tags(
                u64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)], remaining
            )
        )
        return ragged.mix64(
            ragged.segment_sums(mixed, ragged.lengths_to_offsets(n_blocks), np.uint64)
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        combined = combined * ragged.GOLDEN_GAMMA + hashes[offset : offset + n_windows]
    return ragged.mix64(combined)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at 8 MB, unless the session already sets a limit.

    Spark's default suits short rows. With long texts, each task would hold several 64 MB copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_text_columns(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each batch of texts and its ``extra_cols`` values.

    Only these columns are serialized to and from Python, and there is no shuffle. If ``text`` is replaced, its nulls
    are preserved.
    """
    limit_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batch(text: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice, texts in Texts.of(text).slabs():
            result = func(texts, *(array[row_slice] for array in extra_arrays))
            arrays = [pa.array(result[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batch, output_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = docs.withColumn(result_col, udf("text", *extra_cols))
    columns = {name: F.col(result_col)[name] for name in output_schema.names}
    if "text" in columns:
        columns["text"] = F.when(F.col("text").isNotNull(), columns["text"])
    return result_df.withColumns(columns).drop(result_col)


def map_texts(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: str
) -> DataFrame:
    """Apply ``func`` to each batch of texts and its ``extra_cols`` values, producing any number of ``schema`` rows."""
    limit_batch_size(docs.sparkSession)
    arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch.column(0)).slabs():
                result = func(texts, *(array[row_slice] for array in batch.columns[1:]))
                yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return docs.select("text", *extra_cols).mapInArrow(process_batches, schema)
