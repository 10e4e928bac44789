"""Tests for the network's chunking and gradients against brute force, and its accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm import queries
from scorebook.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    PADDING,
    ByteNetwork,
    chunk_texts,
)
from scorebook.llm.quality_classifier import classify, train_classifier
from tests.llm.corpus import corpus, edge_case_rows, prose, make_texts
from tests.support import collect_sorted

LABELS = "doc_id LONG, label INT"


def shouted(seed, words):
    return prose(seed, words).upper().replace(" ", "!! ")


def byte_ngrams(data):
    return {
        bytes(data[start : start + FILTER_WIDTH])
        for start in range(len(data) - FILTER_WIDTH + 1)
    }


@pytest.mark.parametrize("size", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 504, 505, 9_999])
def test_chunks_cover_all_ngrams_without_crossing_document_boundaries(size):
    text = "".join(f"{n:x}." for n in range(size))[:size]
    chunks, offsets = chunk_texts(make_texts("BEFORE", text, "AFTER"))
    ngrams = set().union(
        *(
            byte_ngrams(chunk[chunk != PADDING])
            for chunk in chunks[offsets[1] : offsets[2]]
        )
    )
    assert ngrams == byte_ngrams(text.encode())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = make_texts(prose(1, 100), shouted(2, 20))
    labels = np.array([1, 0])
    network = ByteNetwork.untrained(rng)
    network.output[:] = rng.normal(size=network.output.shape)

    def loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in (
        network.gradients(*chunk_texts(texts), labels)._asdict().items()
    ):
        step = 1e-4 * np.sign(gradient)
        model_plus, model_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert loss(model_plus) - loss(model_minus) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        )


def test_scores_full_text_of_unseen_and_edge_case_documents(spark):
    examples = [(n, (shouted, prose)[n % 2](n, 30 + n)) for n in range(80)]
    labels = [
        *((n, n % 2) for n in range(80)),
        (3, 1),
        (4, None),
        (None, 1),
        (777, 0),
        (9_051, 1),
    ]
    network = train_classifier(
        corpus(spark, examples + edge_case_rows()),
        spark.createDataFrame(labels, LABELS),
        max_examples=60,
        steps=80,
    )
    unseen = [
        (1, prose(101, 50)),
        (2, shouted(102, 50)),
        (3, f"{prose(103, 2_000)} {shouted(104, 20_000)}"),
    ]
    scored = collect_sorted(
        classify(corpus(spark, unseen + edge_case_rows()), network),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in scored[:3]] == [1, 0, 0]
    assert len(scored) == 3 + len(edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in scored
    )
    (_, _, null_score), (_, _, empty_score) = scored[3:5]
    assert null_score == pytest.approx(empty_score)


def test_empty_training_set_scores_one_half_and_predicts_positive(spark):
    network = train_classifier(corpus(spark, []), spark.createDataFrame([], LABELS))
    assert collect_sorted(
        classify(corpus(spark, [(1, "text")]), network), "score", "predicted"
    ) == [(0.5, 1)]
    assert classify(corpus(spark, []), network).collect() == []


def test_quality_scores_are_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_quality = F.when(queries.in_fold(0, 5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scores = collect_sorted(queries.quality_scores(spark, sample_dir))
    assert [
        row[2] for row in collect_sorted(queries.quality_scores(spark, str(tmp_path)))
    ] == pytest.approx([row[2] for row in scores])
    labels = dict(collect_sorted(labels_df, "doc_id", "quality"))
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) >= 0.95
