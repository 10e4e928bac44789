"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention doesn't cross piece boundaries, so a sequence with one long piece takes longer to train on than one with
many short pieces, and a training step waits for its slowest sequence. Pieces are therefore assigned longest first,
each to the lowest-cost sequence with enough remaining capacity.

Each partition is packed independently, one bounded buffer at a time, so no shuffle is needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import ragged
from scorebook.llm.texts import limit_batch_size
from scorebook.llm.tokenizing import EncodedBatch, Encoder, read_tokenizer

BUFFER_TOKENS = 4_000_000

_PIECES_SCHEMA = """
    doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, cost DOUBLE, token_ids BINARY
"""


@dataclass(frozen=True)
class SequenceShape:
    """The sequence length in tokens and the hidden size of the model being trained."""

    capacity: int = 2048
    hidden_size: int = 768

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate a piece's cost in token equivalents. A layer takes ``24 h^2 n`` FLOPs, plus ``4 h n^2`` for attention."""
        return length + length**2 / (6 * self.hidden_size)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    shape: SequenceShape = SequenceShape(),
    tokenizer_path: str | None = None,
    pool_tokens: int = BUFFER_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, pack the tokens into sequences, and return one row per piece.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is placed at
    ``offset`` in sequence ``sequence_id``. Each row also has the piece's ``cost`` and its ``token_ids`` as
    little-endian 32-bit integers. Sequences have no gaps, and total padding per buffer is less than one sequence.
    Sequence ids are unique but not consecutive.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Ties are broken by id and text, so task retries are
    deterministic. Empty input gives empty output, and other input columns are ignored.
    """
    limit_batch_size(docs.sparkSession)
    ordered = docs.select(
        "doc_id", "text", F.spark_partition_id()
    ).sortWithinPartitions("doc_id", "text")
    pack = partial(
        _pack_partition, read_tokenizer(tokenizer_path), end_id, shape, pool_tokens
    )
    return ordered.mapInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, shape: SequenceShape = SequenceShape()
) -> DataFrame:
    """Return one row per sequence with ``token_ids`` padded to capacity, ``piece_lengths`` and total ``cost``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        F.rpad(
            token_ids, 4 * shape.capacity, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
        sorted_pieces["length"].alias("piece_lengths"),
        F.sum("cost").alias("cost"),
    )


def place_pieces(
    lengths: Sequence[int], shape: SequenceShape
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents into the fewest sequences, yielding ``(document, start, length, sequence, offset)`` per piece.

    A document is split only if it fits in no sequence. It then fills the emptiest one, and the remainder is requeued.
    """
    n_sequences = -(-sum(lengths) // shape.capacity)
    pending_pieces = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending_pieces)
    # Piece lengths never increase, so an eligible sequence stays eligible until a piece is assigned to it.
    eligible_by_cost: list[tuple[float, int, int]] = []
    waiting_by_usage = [(0, sequence, 0.0) for sequence in range(n_sequences)]
    while pending_pieces:
        neg_length, document, start = heapq.heappop(pending_pieces)
        required = -neg_length
        while waiting_by_usage and waiting_by_usage[0][0] + required <= shape.capacity:
            used, sequence, cost = heapq.heappop(waiting_by_usage)
            heapq.heappush(eligible_by_cost, (cost, sequence, used))
        if eligible_by_cost:
            cost, sequence, used = heapq.heappop(eligible_by_cost)
        else:
            used, sequence, cost = heapq.heappop(waiting_by_usage)

        length = min(required, shape.capacity - used)
        yield document, start, length, sequence, used
        heapq.heappush(
            waiting_by_usage, (used + length, sequence, cost + shape.cost(length))
        )
        if length < required:
            heapq.heappush(
                pending_pieces, (length - required, document, start + length)
            )


def _pack_partition(
    tokenizer: str,
    end_id: int,
    shape: SequenceShape,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    base_sequence_id = first_batch.column(2)[0].as_py() << 32
    encoded_batches = Encoder(tokenizer, end_id).encode_batches(
        chain([first_batch], batches)
    )
    for doc_ids, token_ids, doc_tokens in _buffer_batches(encoded_batches, pool_tokens):
        document, start, length, sequence, offset = np.array(
            sorted(place_pieces(doc_tokens.tolist(), shape))
        ).T
        byte_offsets = ragged.lengths_to_offsets(4 * length).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(token_ids.astype("<u4", copy=False)),
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(document),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[document],
                "sequence_id": base_sequence_id + sequence,
                "offset": offset,
                "cost": shape.cost(length),
                "token_ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
            }
        )
        base_sequence_id += sequence.max() + 1


def _buffer_batches(
    batches: Iterator[EncodedBatch], pool_tokens: int
) -> Iterator[EncodedBatch]:
    """Buffer batches until they reach ``pool_tokens``, yielding each buffer's document ids, token ids and lengths."""

    def fill_buffer(first_batch: EncodedBatch) -> EncodedBatch:
        buffer = [first_batch]
        while sum(len(token_ids) for _, token_ids, _ in buffer) < pool_tokens and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        doc_ids, token_ids, offsets = zip(*buffer)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate([np.diff(part) for part in offsets]),
        )

    return map(fill_buffer, batches)
