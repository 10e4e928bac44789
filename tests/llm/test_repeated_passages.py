"""Tests for content-defined chunking against a byte-by-byte reference, and for passage deduplication."""

from __future__ import annotations

from itertools import pairwise

from scorebook.llm.repeated_passages import (
    GEAR,
    remove_repeated_passages,
    split_into_chunks,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, corpus, edge_case_rows, prose, make_texts
from tests.support import assert_same_rows, collect_sorted


def reference_chunks(text):
    data = (text or "").encode()
    rolling_hash = 0
    hashes = []
    for byte in data:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        hashes.append(rolling_hash)
    boundaries, previous_min = {0, len(data)}, None
    for window_start in range(15, len(data) - 63):
        window_min = min(hashes[window_start : window_start + 64])
        if window_min != previous_min:
            boundaries.add(hashes.index(window_min, window_start) + 1)
        previous_min = window_min
    return [
        data[i : min(i + 64, end)]
        for start, end in pairwise(sorted(boundaries))
        for i in range(start, end, 64)
    ]


def chunk_texts(*texts):
    chunks, offsets = split_into_chunks(make_texts(*texts))
    chunk_bytes = [
        chunks.data[start:end].tobytes() for start, end in pairwise(chunks.offsets)
    ]
    return [chunk_bytes[start:end] for start, end in pairwise(offsets)]


def test_chunks_match_rolling_hash_reference_regardless_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 200,
        *(prose(words, words) for words in (1, 12, 13, 14, 15, 40, 900)),
    ]
    assert chunk_texts(*texts) == [reference_chunks(text) for text in texts]
    assert [chunk_texts(text)[0] for text in texts] == chunk_texts(*texts)


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2_000)
    before, after = chunk_texts(text, f"{text[:5_000]} inserted {text[5_000:]}")
    assert len(before) > 300 and len(set(before) - set(after)) <= 3


def test_duplicate_fifty_word_passages_are_kept_only_for_lowest_doc_id(spark):
    passages = [prose(1_000 + n, 50) for n in range(60)]
    texts = {
        n: f"{prose(2 * n, 20 + n)} {passages[n % 60]} {prose(2 * n + 1, n % 7 * 9)}"
        for n in range(180)
    }
    deduped_df = remove_repeated_passages(corpus(spark, texts.items()))
    for row in deduped_df.toArrow().to_pylist():
        original = texts[row["doc_id"]].encode()
        if row["doc_id"] < 60:
            assert (
                row["text"].encode(),
                row["removed_bytes"],
                row["removed_spans"],
            ) == (original, 0, [])
            continue
        ((start, end),) = (span.values() for span in row["removed_spans"])
        passage = passages[row["doc_id"] % 60].encode()
        assert (
            original[start:end].strip() in passage
            and original[start - 1 : start] == b" "
        )
        assert row["removed_bytes"] == end - start >= len(passage) - 170
        assert row["text"].encode() == original[:start] + original[end:]


def test_empties_duplicate_documents_but_keeps_short_lines_and_intra_document_repeats(
    spark,
):
    text = prose(1, 100)
    short_line = prose(2, 12)
    repeated_passage = prose(3, 80)
    shared_header_rows = [
        (3, f"{short_line}\n{prose(4, 90)}"),
        (4, f"{short_line}\n{prose(5, 90)}"),
    ]
    rows = [
        (1, text),
        (None, text),
        *shared_header_rows,
        (5, repeated_passage * 2),
        *edge_case_rows(),
    ]
    deduped_df = remove_repeated_passages(corpus(spark, [*rows, (2, text)]))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "digest"),
        [(*row, "extra") for row in [*rows, (2, "")]],
    )


def test_detects_duplicate_passage_at_end_of_long_document(spark):
    passage = prose(1, 80)
    deduped_df = remove_repeated_passages(
        corpus(spark, [(1, passage), (2, f"{prose(2, 250_000)} {passage}")])
    )
    assert [
        removed > 350
        for _, removed in collect_sorted(deduped_df, "doc_id", "removed_bytes")
    ] == [False, True]


def test_detects_repeated_word_runs_of_different_lengths(spark):
    rows = [
        (n, f"{prose(n, 30)} {'again ' * count}{prose(n + 5, 30)}")
        for n, count in [(1, 70), (2, 55)]
    ]
    deduped_df = remove_repeated_passages(corpus(spark, rows))
    assert [
        removed > 150
        for _, removed in collect_sorted(deduped_df, "doc_id", "removed_bytes")
    ] == [False, True]


def test_empty_input(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
