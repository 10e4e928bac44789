"""A small byte-level CNN text classifier that is tokenizer-free and language-agnostic.

Each text is split into overlapping chunks. Each chunk goes through a convolution, max pooling and a hidden layer to
produce a logit, and the mean logit over all chunks gives the text's probability. Pooling per chunk prevents a single
outlier passage from dominating the score of a long text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scorebook.llm import ragged
from scorebook.llm.texts import Texts

CHUNK_BYTES = 256
# Larger than the filter width, so every convolution window is fully contained in at least one chunk.
OVERLAP_BYTES = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 16

# Pads texts that are shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_CHUNKS_PER_BATCH = 8
_TEXTS_PER_BATCH = 32
_LEARNING_RATE = 0.02


def chunk_texts(
    texts: Texts, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks, returning one row of bytes per chunk and the row offsets of each text.

    Chunks are evenly spaced from a text's first byte to its last, and cover it fully unless capped by ``max_chunks``.
    """
    excess_bytes = np.maximum(np.diff(texts.offsets) - CHUNK_BYTES, 0)
    counts = (1 - (-excess_bytes // (CHUNK_BYTES - OVERLAP_BYTES))).clip(1, max_chunks)
    offsets = ragged.lengths_to_offsets(counts)
    text_ids = ragged.segment_ids(offsets)
    starts = texts.offsets[text_ids] + excess_bytes[text_ids] * ragged.concat_ranges(
        0, counts
    ) // np.maximum(counts[text_ids] - 1, 1)
    padded = np.concatenate([texts.data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    chunks[
        np.arange(CHUNK_BYTES) >= (texts.offsets[text_ids + 1] - starts)[:, None]
    ] = PADDING
    return chunks, offsets


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[position, byte]`` holds each filter's weight for a byte at that window position."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Randomly initialize a network that always predicts 0.5, with pooled activations near 0 on typical text."""
        filters = rng.normal(-0.3, 0.25, (FILTER_WIDTH, 256, FILTERS))
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS))
        return cls(
            filters, hidden, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(1)
        )

    @classmethod
    def fit(
        cls,
        chunks: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> ByteNetwork:
        """Train on random mini-batches of the chunked texts, minimizing cross-entropy loss with Adam."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        for step in range(1, steps + 1 if len(labels) else 0):
            batch = rng.integers(len(labels), size=_TEXTS_PER_BATCH)
            counts = np.diff(offsets)[batch]
            rows = ragged.concat_ranges(offsets[batch], counts)
            gradients = network.gradients(
                chunks[rows], ragged.lengths_to_offsets(counts), labels[batch]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        filters = self.filters.astype(np.float32)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_convolve(filters, batch).max(axis=0) for batch in batches]
        )
        return self._combine(pooled, offsets)[1]

    def gradients(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Backpropagate the mean cross-entropy loss. Each filter receives gradient only from its argmax window."""
        feature_maps = _convolve(self.filters.astype(np.float32), chunks)
        pooled = feature_maps.max(axis=0)
        max_indices = feature_maps.argmax(axis=0)
        activations, probabilities = self._combine(pooled, offsets)

        grad_logits = ((probabilities - labels) / np.diff(offsets) / len(labels))[
            ragged.segment_ids(offsets)
        ]
        grad_preactivations = grad_logits[:, None] * self.output * (1 - activations**2)
        grad_pooled = grad_preactivations @ self.hidden.T
        grad_filters = np.zeros_like(self.filters)
        for position, grad_table in enumerate(grad_filters):
            np.add.at(
                grad_table,
                (
                    np.take_along_axis(chunks, max_indices + position, axis=1),
                    np.arange(FILTERS),
                ),
                grad_pooled,
            )
        grad_hidden = pooled.T @ grad_preactivations
        grad_output = grad_logits @ activations
        return ByteNetwork(
            grad_filters,
            grad_hidden,
            grad_preactivations.sum(axis=0),
            grad_output,
            grad_logits.sum(keepdims=True),
        )

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations of each chunk and the predicted probability of each text."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (
            np.add.reduceat(activations @ self.output, offsets[:-1]) / np.diff(offsets)
            + self.output_bias
        )
        return activations, (1 + np.tanh(logits / 2)) / 2


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Return feature maps indexed by (window, chunk, filter). Bytes are one-hot, so products reduce to lookups."""
    bytes_by_position = chunks.T.astype(np.intp, order="C")
    n_windows = CHUNK_BYTES - FILTER_WIDTH + 1
    feature_maps = filters[0].take(bytes_by_position[:n_windows], axis=0)
    for position in range(1, FILTER_WIDTH):
        feature_maps += filters[position].take(
            bytes_by_position[position : position + n_windows], axis=0
        )
    return feature_maps
