"""Train a byte-level classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from scorebook.llm.texts import Columns, Texts, with_text_columns
from scorebook.workspace import materialize


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_192,
    chunks_per_example: int = 4,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on ``(doc_id, label)`` rows with labels 0 or 1, using document text as the only feature.

    Training uses a bounded sample: up to ``max_examples`` labelled documents, selected by id hash, with up to
    ``chunks_per_example`` chunks spread across each document. That is at most 8 MB by default.

    Null labels, null ids and labels with no matching document are ignored. For duplicate ids, labels are averaged
    and only one text is used. With no training examples, the network scores every text 0.5.
    """
    targets = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sample = _sample_by_hash(
        materialize(targets.join(docs.select("doc_id").distinct(), "doc_id")),
        max_examples,
        seed,
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    with_chunks = with_text_columns(
        labelled, partial(_extract_chunks, chunks_per_example), "chunks BINARY"
    )
    examples = (
        with_chunks.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )

    packed = Texts.of(examples["chunks"].combine_chunks())
    chunks = packed.data.reshape(-1, CHUNK_BYTES)
    offsets = packed.offsets // CHUNK_BYTES
    return ByteNetwork.fit(chunks, offsets, examples["label"].to_numpy(), steps, seed)


def classify(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Long texts are not truncated. A null text is scored as an empty string, which is a single chunk of padding.
    Every input row is returned and is scored on its text alone, so no shuffle is needed.
    """
    scored = with_text_columns(
        docs, lambda texts: {"score": network.probabilities(texts)}, "score DOUBLE"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_by_hash(targets: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the rows with the smallest id hashes. A prefilter limits the sort to about ``2 * sample_size`` rows."""
    hash_fraction = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / 2**52
    candidates = targets.where(hash_fraction * targets.count() < 2 * sample_size + 100)
    return materialize(
        candidates.orderBy(hash_fraction, "doc_id").limit(sample_size),
        "training-sample",
    )


def _extract_chunks(most: int, texts: Texts) -> Columns:
    chunks, offsets = chunk_texts(texts, most)
    return {"chunks": Texts(chunks.ravel(), offsets * CHUNK_BYTES).to_arrow()}
