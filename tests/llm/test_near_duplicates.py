"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from functools import partial
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from scorebook.llm import near_duplicates, queries
from scorebook.llm.minhash import (
    LshBanding,
    estimated_similarities,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
)
from scorebook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from scorebook.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from scorebook.sql_definitions import standalone_sql
from tests.llm.corpus import corpus, edge_case_rows, prose, make_texts, split_words
from tests.support import assert_same_rows, explain_plan, collect_sorted, settings


def word_shingles(text):
    words = split_words(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows, threshold_pct):
    doc_shingles, labels = [word_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(doc_shingles[a] & doc_shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, doc_shingles, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), min(
            member_ids, default=None
        ) == doc_id


def edited(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_transitive_matches_threshold_boundaries_and_edge_cases(spark):
    chain = [numbered(6 * step, 6 * step + 100) for step in range(12)]
    at_and_below_threshold = [
        numbered(500, 604),
        numbered(500, 589),
        numbered(700, 804),
        numbered(700, 788),
    ]
    short_texts = [
        "Two words",
        "two\nWORDS",
        "words two",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = chain + at_and_below_threshold + short_texts
    rows = [
        *zip(Random(0).sample(range(-5, 100), len(texts)), texts),
        *edge_case_rows(),
        (None, "two words"),
    ]
    expected = list(brute_force_clusters(rows, 85))
    assert len({component_id for _, _, component_id, _ in expected[:16]}) == 4
    assert_same_rows(near_duplicate_groups(corpus(spark, rows), 0.85), expected)


def test_finds_pairs_across_blocks_in_oversized_bucket(spark, monkeypatch):
    """All texts share one LSH bucket and few match its representative, so only blockwise comparison finds the pairs."""
    monkeypatch.setattr(
        LshBanding,
        "keys",
        lambda _, signatures: np.zeros((len(signatures), 1), np.uint64),
    )
    base_text = prose(1, 400)
    variants = [edited(base_text, seed, 7) for seed in range(40)]
    near_dups = [edited(text, 100 + i, 6) for i, text in enumerate(variants[1:])]
    rows = list(enumerate([*variants, *near_dups, *[prose(2, 50)] * 40]))
    expected = list(brute_force_clusters(rows, 85))
    assert 10 < sum(is_kept for *_, is_kept in expected) <= 41
    assert_same_rows(
        near_duplicate_groups(corpus(spark, rows), 0.85, block_documents=4), expected
    )


def test_prunes_template_only_candidates_without_missing_duplicates(spark, monkeypatch):
    template = numbered(0, 89)
    pages = [
        f"{template} {numbered(1_000 * page, 1_000 * page + 16)}"
        for page in range(1, 61)
    ]
    template_near_dup = f"{template} {numbered(500, 515)}"
    rows = list(enumerate([*pages, f"{pages[7]} more", template, template_near_dup]))
    pruned_dfs = []
    original_fn = near_duplicates._loners
    monkeypatch.setattr(
        near_duplicates,
        "_loners",
        lambda *args: pruned_dfs.append(original_fn(*args)) or pruned_dfs[0],
    )

    groups_df = near_duplicate_groups(corpus(spark, rows), 0.85, block_documents=8)
    assert collect_sorted(groups_df.where("NOT kept"), "doc_id", "component_id") == [
        (60, 7),
        (62, 61),
    ]
    assert pruned_dfs[0].count() == 59


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(standalone_sql("near_duplicate_groups")).to_arrow_table()
    actual = queries.near_duplicates(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "max_rows",
    [MAX_BROADCAST_ROWS, 0],
    ids=["ids are broadcast", "too many to broadcast"],
)
def test_keeps_exactly_one_row_per_group(spark, monkeypatch, max_rows):
    monkeypatch.setattr(
        near_duplicates,
        "broadcast_if_small",
        partial(broadcast_if_small, max_rows=max_rows),
    )
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (3, edited(text, 0, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    docs_df = corpus(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = drop_near_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert collect_sorted(deduped_df, "doc_id", "text_hash") == [
            (doc_id, "extra") for doc_id in (3, 7, 8, 9, 9)
        ]
        assert ("Broadcast" in explain_plan(deduped_df)) == bool(max_rows)


def test_empty_input(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shift", "tolerance"), [(0, 0), (5, 0.012), (26, 0.025), (81, 0.04)]
)
def test_odd_sketch_error_decreases_as_similarity_increases(shift, tolerance):
    def estimate_similarity(start):
        pair = make_texts(
            numbered(start, start + 1_004),
            numbered(start + shift, start + shift + 1_004),
        )
        return estimated_similarities(
            odd_sketches(minhash_signatures(*shingle_sets(pair, 5)))
        )[0, 1]

    errors = np.array([estimate_similarity(2_000 * trial) for trial in range(100)]) - (
        1_000 - shift
    ) / (1_000 + shift)
    assert np.sqrt(np.mean(errors**2)) <= tolerance
    assert abs(errors.mean()) <= tolerance / 3


def test_lsh_bands_and_sketches_have_no_false_negatives_at_threshold():
    banding = LshBanding.for_similarity(0.85)
    paired_texts = [
        numbered(start, start + num_words)
        for start in range(0, 90_000, 30)
        for num_words in (24, 21)
    ]
    signatures = minhash_signatures(*shingle_sets(make_texts(*paired_texts), 5))
    band_keys = banding.keys(signatures)
    sketches = odd_sketches(signatures)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.85**banding.band_samples, abs=0.01
    )
    estimates = [
        estimated_similarities(sketches[start : start + 2])[0, 1]
        for start in range(0, len(paired_texts), 2)
    ]
    assert min(estimates) >= banding.least_estimate > 0.65
