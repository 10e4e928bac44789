"""Score texts with a hidden Markov language model trained on the corpus itself using Baum-Welch.

Tokens are lowercased words plus one end-of-text token. Each of the most frequent words has its own symbol. All other
words share one symbol and split its probability in proportion to their add-one smoothed counts. This bounds the size
of the model sent to tasks, while the full word counts stay in a DataFrame. Only rare words are joined to those counts,
so the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm import ragged
from scorebook.llm.markov import HiddenMarkovModel
from scorebook.llm.texts import Columns, Texts, map_texts, with_text_columns
from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize

END, RARE, FIRST_WORD = range(3)

_SYMBOL_DTYPE = np.dtype("<u2")
_QUANTILE_ACCURACY = 10_000
_TRAINING_BATCH_TOKENS = 1 << 17
_SCORING_BATCH_TOKENS = 1 << 18
_ENCODED_SCHEMA = (
    "symbols BINARY, n_tokens LONG, rare_words ARRAY<LONG>, own_log_counts DOUBLE"
)

# Start with high self-transition probabilities and perturbed emissions, so states specialize by language or topic.
_INITIAL_CHANGE = 0.01
_INITIAL_SPREAD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Each of the ``passes`` reads every training token. For training only, long texts are split into sequences of
    ``segment_tokens`` so that the computation can be vectorized across them.
    """

    states: int = 8
    frequent_words: int = 50_000
    passes: int = 5
    segment_tokens: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if FIRST_WORD + self.frequent_words > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                "Symbols are stored in 16 bits; choose fewer frequent words."
            )


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the full text: ``score`` from the HMM and ``base_score`` from an add-one unigram baseline.

    A null or empty text has only the end-of-text token, and a long text is scored as one sequence. A null ``held_out``
    is treated as false. Duplicate rows are all counted and returned, regardless of id. Word frequency ties are broken
    by hash. Without training rows every token is unknown, and empty input gives empty output. Other input columns are
    ignored.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    vocabulary = count_words(docs.where(~F.col("held_out")), config.frequent_words)
    encoded = materialize(
        vocabulary.encode(docs).withColumn("row", F.monotonically_increasing_id()),
        "symbols",
    )
    model = baum_welch(encoded.where(~F.col("held_out")), vocabulary.weights, config)

    rare_tokens = encoded.select("row", F.explode("rare_words").alias("word"))
    rare_stats = (
        lookup_join(rare_tokens, vocabulary.counts, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_likelihood_udf = F.arrow_udf(
        lambda symbols: _log10_likelihoods(model, symbols), "double"
    )
    scored = encoded.withColumns(
        {"symbol_score": log_likelihood_udf("symbols"), "n_rare": F.size("rare_words")}
    )

    n_tokens = F.col("n_tokens")
    n_rare = F.col("n_rare")
    rare_log_counts = F.zeroifnull("rare_log_counts")
    n_known = (
        n_tokens - n_rare + F.zeroifnull("rare_known") - int(vocabulary.tokens == 0)
    )
    base_score = (
        F.col("own_log_counts")
        + rare_log_counts
        - n_tokens * float(np.log10(vocabulary.add_one_total))
    )
    score = (
        F.col("symbol_score")
        + rare_log_counts
        - n_rare * float(np.log10(vocabulary.weights[RARE]))
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A ``(word, count)`` table keyed by word hash, plus the hashes of the frequent words that have their own symbols.

    ``weights`` holds each symbol's add-one count. The ``RARE`` weight includes one count shared by all unseen words.
    """

    counts: DataFrame
    frequent: np.ndarray
    weights: np.ndarray
    tokens: int
    add_one_total: int

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``symbols``, ``n_tokens``, ``rare_words`` and non-rare tokens' summed log10 weights."""
        return with_text_columns(
            docs,
            partial(_encode, pd.Index(self.frequent), self.weights),
            _ENCODED_SCHEMA,
        ).drop("text")


def count_words(docs: DataFrame, frequent_words: int) -> Vocabulary:
    """Count all tokens to build the vocabulary. Only the top ``frequent_words`` words are collected to the driver."""
    partial_counts = map_texts(docs, _count_tokens, "word LONG, count LONG")
    token_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    is_word = F.col("word").isNotNull()
    totals = token_counts.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(is_word, F.col("count"))),
        F.count("word"),
    )
    n_tokens, n_distinct_tokens, n_words, n_distinct_words = (
        total or 0 for total in totals.first()
    )

    word_counts = token_counts.where(is_word)
    # Words below this quantile cannot be in the top k, so filtering them out leaves each task few candidates.
    cutoff_quantile = max(
        1 - frequent_words / max(n_distinct_words, 1) - 2 / _QUANTILE_ACCURACY, 0.0
    )
    min_count = word_counts.agg(
        F.percentile_approx("count", cutoff_quantile, _QUANTILE_ACCURACY)
    ).first()[0]
    top_words = (
        word_counts.where(F.col("count") >= (min_count or 0))
        .orderBy(F.desc("count"), "word")
        .limit(frequent_words)
        .toArrow()
    )
    word_weights = top_words["count"].to_numpy() + 1
    rare_weight = n_words + n_distinct_words - word_weights.sum() + 1
    weights = np.concatenate([[n_tokens - n_words + 1, rare_weight], word_weights])
    return Vocabulary(
        word_counts,
        top_words["word"].to_numpy(),
        weights,
        n_tokens,
        n_tokens + n_distinct_tokens + 1,
    )


def baum_welch(
    encoded: DataFrame, weights: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column, initializing emissions from ``weights``.

    Each task sums the expected counts for its partition, and Spark aggregates them by parameter row. Smoothing adds
    pseudocounts: one start, one transition per state, and one emission per symbol, distributed according to the weights.
    """
    n_states = config.states
    unigram = (weights / weights.sum())[:, None]
    emission = unigram * np.random.default_rng(config.seed).lognormal(
        0, _INITIAL_SPREAD, (len(weights), n_states)
    )
    transition = (1 - _INITIAL_CHANGE) * np.eye(n_states) + _INITIAL_CHANGE / n_states
    model = _build_normalized_model(np.ones(n_states), transition, emission)

    columns = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["row INT", *(f"{name} FLOAT" for name in columns)])
    for _ in range(config.passes):
        e_step = partial(
            _compute_expected_counts, model, config.segment_tokens, columns
        )
        totals = (
            encoded.select("symbols")
            .mapInArrow(e_step, schema)
            .groupBy("row")
            .sum(*columns)
            .toArrow()
        )
        count_matrix = np.zeros((1 + n_states + len(weights), n_states))
        count_matrix[totals["row"].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in totals.columns[1:]]
        )
        (start,), transition, emission = np.split(count_matrix, [1, 1 + n_states])
        model = _build_normalized_model(
            start + 1 / n_states,
            transition + 1 / n_states,
            emission + unigram * len(weights) / n_states,
        )
    return model


def _build_normalized_model(
    start: np.ndarray, transition: np.ndarray, emission: np.ndarray
) -> HiddenMarkovModel:
    return HiddenMarkovModel(
        start / start.sum(),
        transition / transition.sum(1)[:, None],
        emission / emission.sum(0),
    )


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return texts.lowered().hashes(words).view(np.int64), words.offsets


def _count_tokens(texts: Texts) -> Columns:
    """Count tokens by word hash, using a null word for the end-of-text token."""
    words, counts = np.unique(_word_hashes(texts)[0], return_counts=True)
    tokens = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
    return {"word": tokens, "count": np.append(counts, len(texts))}


def _encode(frequent: pd.Index, weights: np.ndarray, texts: Texts) -> Columns:
    words, word_offsets = _word_hashes(texts)
    rank = frequent.get_indexer(words)
    symbols = np.insert(
        np.where(rank < 0, RARE, FIRST_WORD + rank), word_offsets[1:], END
    )
    offsets = word_offsets + np.arange(len(word_offsets))
    rare_indices = np.flatnonzero(rank < 0)
    log_counts = np.log10(weights) * (np.arange(len(weights)) != RARE)
    return {
        "symbols": Texts(
            symbols.astype(_SYMBOL_DTYPE).view(np.uint8),
            offsets * _SYMBOL_DTYPE.itemsize,
        ).to_arrow(),
        "n_tokens": np.diff(offsets),
        "rare_words": ragged.to_lists(
            words[rare_indices], np.searchsorted(rare_indices, word_offsets)
        ),
        "own_log_counts": np.add.reduceat(log_counts[symbols], offsets[:-1]),
    }


def _iter_sequence_batches(
    column: pa.Array, batch_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, packed in Texts.of(column).slabs(batch_tokens * _SYMBOL_DTYPE.itemsize):
        yield packed.data.view(_SYMBOL_DTYPE), packed.offsets // _SYMBOL_DTYPE.itemsize


def _compute_expected_counts(
    model: HiddenMarkovModel,
    segment_tokens: int,
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected start, transition and emission counts, stacked with one column per state."""
    count_matrix = np.zeros((1 + len(columns) + len(model.emission), len(columns)))
    for batch in batches:
        for symbols, offsets in _iter_sequence_batches(
            batch.column(0), _TRAINING_BATCH_TOKENS
        ):
            counts = model.expected_counts(
                symbols.astype(np.intp), ragged.split_segments(offsets, segment_tokens)
            )
            count_matrix += np.vstack(
                [counts.start, counts.transition, counts.emission]
            )
    nonzero_rows = np.flatnonzero(count_matrix.any(axis=1))
    yield pa.record_batch(
        [
            nonzero_rows.astype(np.int32),
            *count_matrix[nonzero_rows].T.astype(np.float32),
        ],
        ["row", *columns],
    )


def _log10_likelihoods(model: HiddenMarkovModel, column: pa.Array) -> pa.Array:
    batches = _iter_sequence_batches(column, _SCORING_BATCH_TOKENS)
    return pa.array(
        np.concatenate(
            [model.log10_likelihoods(symbols, offsets) for symbols, offsets in batches]
        )
    )
