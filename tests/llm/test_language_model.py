"""Test the HMM recursions against brute-force path enumeration, and the scores against a unigram reference."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm import language_model, queries, ragged
from scorebook.llm.language_model import TrainingConfig, score_documents
from scorebook.llm.markov import HiddenMarkovModel
from tests.llm.corpus import corpus, edge_case_rows, prose, split_words
from tests.support import collect_sorted

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def path_probabilities(model, sequence):
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(
            model.emission[symbol_state] for symbol_state in zip(sequence, path)
        )
        for path in product(range(3), repeat=len(sequence))
    }


def pack_sequences(sequences):
    return np.concatenate(sequences), ragged.lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def reference_scores(rows, is_held_out):
    tokenized_docs = [[*split_words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row))

    assert sort_rows(actual) == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(expected)
    ]


def test_forward_algorithm_matches_sum_over_all_paths(model):
    expected = [
        math.log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(*pack_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_weight_paths_by_posterior_probability(model):
    start = np.zeros(3)
    transition = np.zeros((3, 3))
    emission = np.zeros((4, 3))
    for sequence in SEQUENCES:
        paths = path_probabilities(model, sequence)
        for path, probability in paths.items():
            weight = probability / sum(paths.values())
            start[path[0]] += weight
            for state_pair in pairwise(path):
                transition[state_pair] += weight
            np.add.at(emission, (sequence, path), weight)
    counts = model.expected_counts(*pack_sequences(SEQUENCES))
    for actual, expected in [
        (counts.start, start),
        (counts.transition, transition),
        (counts.emission, emission),
    ]:
        assert actual == pytest.approx(expected)


def test_counts_and_base_scores_match_reference_on_edge_cases(spark):
    rows = [*((n, prose(n, 5 * n)) for n in range(30)), *edge_case_rows()]
    scored_df = score_documents(
        corpus(spark, rows),
        F.col("doc_id") % 3 == 0,
        TrainingConfig(frequent_words=50, passes=1),
    )
    actual = collect_sorted(scored_df)
    assert_close(
        [row[:-1] for row in actual],
        reference_scores(rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0),
    )
    assert all(-math.inf < score < 0 for *_, score in actual)


def test_untrained_identical_states_match_unigram_scores_with_rare_words(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_INITIAL_SPREAD", 0)
    docs_df = corpus(spark, [(n, prose(n, 40)) for n in range(20)])
    scored_df = score_documents(
        docs_df, F.col("doc_id") < 5, TrainingConfig(frequent_words=7, passes=0)
    )
    assert all(
        score == pytest.approx(base_score)
        for base_score, score in collect_sorted(scored_df, "base_score", "score")
    )


def test_trained_model_scores_interleaved_languages_lower(spark):
    rows = [(n, prose(n, 120, ("ka ki", "mo mu")[n % 2])) for n in range(200)]
    words_a = prose(300, 99, "ka ki").split()
    words_b = prose(301, 99, "mo mu").split()
    interleaved = [word for pair in zip(words_a, words_b) for word in pair]
    docs_df = corpus(
        spark, [*rows, (-2, " ".join(words_a + words_b)), (-1, " ".join(interleaved))]
    )
    (
        (_, base_score, concatenated_score),
        (_, interleaved_base_score, interleaved_score),
        *_,
    ) = collect_sorted(
        score_documents(docs_df, F.col("doc_id") < 0), "doc_id", "base_score", "score"
    )
    assert base_score == pytest.approx(interleaved_base_score)
    assert concatenated_score > base_score + 40 and interleaved_score < base_score - 40


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    rows = [(1, "a b"), (2, None)]
    config = TrainingConfig(passes=1)
    actual = collect_sorted(
        score_documents(corpus(spark, rows), F.lit(True), config).drop("score")
    )
    assert_close(actual, reference_scores(rows, lambda _: True))
    assert score_documents(corpus(spark, []), F.lit(False), config).collect() == []


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = collect_sorted(
        queries.language_model_scores(spark, sample_dir).where("held_out"),
        "base_score",
        "score",
    )
    assert 100 < len(held_out) < 190
    assert sum(score > base_score for base_score, score in held_out) > 0.85 * len(
        held_out
    )
