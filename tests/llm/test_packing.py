"""Tests that sequence packing preserves all tokens, keeps padding low and balances cost."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.packing import (
    SequenceShape,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from tests.llm.corpus import corpus, edge_case_rows, prose, token_ids
from tests.support import collect_sorted


def reference_packing(lengths, shape):
    num_sequences = -(-sum(lengths) // shape.capacity)
    used = [0] * num_sequences
    costs = [0.0] * num_sequences
    pending = [(-length, n, 0) for n, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            sequence
            for sequence in range(num_sequences)
            if used[sequence] - neg_length <= shape.capacity
        ]
        target = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else min(range(num_sequences), key=used.__getitem__)
        )
        length = min(-neg_length, shape.capacity - used[target])
        yield doc_index, start, length, target, used[target]
        used[target] += length
        costs[target] += shape.cost(length)
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))


def assert_sequences_are_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) * capacity - sequence_lengths.total()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    shape = SequenceShape(capacity=16, hidden_size=1)
    assert list(place_pieces(lengths, shape)) == list(reference_packing(lengths, shape))


def test_packing_has_lower_cost_variance_than_concatenation():
    rng, shape = Random(0), SequenceShape()
    lengths = [min(int(rng.lognormvariate(5, 0.8)) + 1, 700) for _ in range(3_000)]
    _, _, piece_lengths, sequence_ids, _ = np.array(
        list(place_pieces(lengths, shape))
    ).T
    bounds = np.union1d(
        np.cumsum([0, *lengths]), np.arange(0, sum(lengths), shape.capacity)
    )
    concat_costs = np.bincount(
        bounds[:-1] // shape.capacity, shape.cost(np.diff(bounds))
    )[:-1]
    assert (
        np.bincount(sequence_ids, shape.cost(piece_lengths)).std()
        < 0.7 * concat_costs.std()
    )


def test_packs_every_token_exactly_once_including_edge_cases(spark):
    rows = [*edge_case_rows(), *((n, prose(n, 7 * n)) for n in range(40))]
    shape = SequenceShape(capacity=256)
    packed_df = pack_documents(corpus(spark, rows), end_id=1, shape=shape)
    pieces = packed_df.toArrow()
    assert assert_sequences_are_gapless(pieces, shape.capacity) < 3 * shape.capacity

    packed_tokens = Counter(
        (doc_id, doc_tokens, position, token)
        for doc_id, doc_tokens, start, ids in collect_sorted(
            pieces, "doc_id", "doc_tokens", "start", "token_ids"
        )
        for position, token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
    )
    tokenized = [(doc_id, [*token_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )

    by_sequence = groupby(
        collect_sorted(pieces, "sequence_id", "offset", "token_ids"),
        lambda piece: piece[0],
    )
    padding = (7).to_bytes(4, "little") * shape.capacity
    expected = [
        (n, b"".join([*(ids for *_, ids in group), padding])[: len(padding)])
        for n, group in by_sequence
    ]
    assert (
        collect_sorted(
            assemble_sequences(packed_df, 7, shape), "sequence_id", "token_ids"
        )
        == expected
    )


def test_pools_in_same_partition_do_not_share_sequences(spark):
    rows = [(n, "word " * 500_000) for n in range(3)]
    pieces_df = pack_documents(
        corpus(spark, rows, partitions=1), end_id=1, pool_tokens=1
    ).drop("token_ids")
    assert assert_sequences_are_gapless(pieces_df, 2048) == 3 * (-500_002 % 2048)


def test_empty_input(spark):
    assert pack_documents(corpus(spark, []), end_id=1).collect() == []


def test_packed_pieces_checksums_match_tokenizer_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), 1], "<u4") for doc_id, text in documents
    }
    pieces = queries.packed_pieces(spark, data_dir).toArrow()
    token_counts = Counter()
    for doc_id, start, length, checksum in collect_sorted(
        pieces, "doc_id", "start", "length", "ids_crc32"
    ):
        assert (start, checksum) == (
            token_counts[doc_id],
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
        )
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert assert_sequences_are_gapless(pieces, 2048) < 2048
