"""Shingling, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit for each MinHash value. Values shared by two sets
cancel when their sketches are XORed, so the remaining bits reflect only the differences. The estimate gets more
precise as similarity increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from scorebook.llm import ragged
from scorebook.llm.texts import Texts, window_hashes

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Maximum probability that LSH banding, or the sketch filter, misses a pair exactly at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-6

_MULTIPLIERS = (ragged.pseudorandom_uint64(NUM_PERMUTATIONS) | 1).astype(np.uint32)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for a similarity threshold: band count, rows per band and the minimum accepted sketch estimate."""

    bands: int
    band_samples: int
    least_estimate: float

    @classmethod
    def for_similarity(cls, threshold: float) -> LshBanding:
        """Return the most selective parameters that satisfy ``FALSE_NEGATIVE_RATE``."""
        if not 0.5 <= threshold <= 1:
            raise ValueError("Odd sketches suit similarities from 0.5 to 1.")
        n_bands, rows_per_band = next(
            (n_bands, rows_per_band)
            for rows_per_band in range(NUM_PERMUTATIONS, 0, -1)
            for n_bands in range(1, NUM_PERMUTATIONS // rows_per_band + 1)
            if (1 - threshold**rows_per_band) ** n_bands <= FALSE_NEGATIVE_RATE
        )
        mismatch_pmf = (
            math.comb(NUM_PERMUTATIONS, n_mismatches)
            * (1 - threshold) ** n_mismatches
            * threshold ** (NUM_PERMUTATIONS - n_mismatches)
            for n_mismatches in range(NUM_PERMUTATIONS + 1)
        )
        max_mismatches = next(
            n_mismatches
            for n_mismatches, cdf in enumerate(accumulate(mismatch_pmf))
            if cdf >= 1 - FALSE_NEGATIVE_RATE
        )
        # Each signature mismatch sets at most two bits, so sketching does not increase the false negative rate.
        return cls(
            n_bands, rows_per_band, float(_JACCARD_ESTIMATES[2 * max_mismatches])
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets that share a key are candidate pairs."""
        band_values = signatures[:, : self.bands * self.band_samples]
        return band_values.reshape(len(signatures), self.bands, self.band_samples).sum(
            axis=2
        )


def shingle_sets(texts: Texts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct lowercased word n-grams, and the per-text offsets.

    A text with fewer than ``ngram_size`` words produces one shingle of all its words. A text with no words has none.
    """
    words = texts.words()
    n_words = np.diff(words.offsets)
    text_starts = words.offsets[:-1] + ngram_size * np.arange(len(texts))
    padded_hashes = np.zeros(len(words.starts) + ngram_size * len(texts), np.uint64)
    padded_hashes[ragged.concat_ranges(text_starts, n_words)] = texts.lowered().hashes(
        words
    )

    n_shingles = np.maximum(n_words - ngram_size + 1, n_words > 0)
    shingles = window_hashes(padded_hashes, ngram_size)[
        ragged.concat_ranges(text_starts, n_shingles)
    ]
    offsets = ragged.lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``NUM_PERMUTATIONS`` values per set, each a hash of the permutation index and the set's minimum under it."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    odd_hashes = shingles.astype(np.uint32) | 1
    min_hashes = np.zeros((len(offsets) - 1, NUM_PERMUTATIONS), np.uint64)
    for permutation_idx, multiplier in enumerate(_MULTIPLIERS):
        min_hashes[non_empty, permutation_idx] = np.minimum.reduceat(
            odd_hashes * multiplier, starts
        )
    return ragged.mix64(ragged.hash_with_tags(min_hashes, np.arange(NUM_PERMUTATIONS)))


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build each signature's odd sketch as 64-bit words. A bit is set if an odd number of MinHash values map to it."""
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    sketches = np.zeros(len(signatures) * SKETCH_BITS // 64, np.uint64)
    np.bitwise_xor.at(
        sketches, bit_indices.ravel() // 64, np.uint64(1) << signatures.ravel() % 64
    )
    return sketches.reshape(len(signatures), -1)


def estimated_similarities(sketches: np.ndarray) -> np.ndarray:
    """Estimate pairwise Jaccard similarity for a small group of sets from the Hamming distances of their sketches."""
    hamming_distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in np.ascontiguousarray(sketches.T):
        hamming_distances += np.bitwise_count(word[:, None] ^ word)
    return _JACCARD_ESTIMATES[hamming_distances]


def _estimate_jaccard(hamming_distance: int) -> float:
    parity_bias = 1 - 2 * hamming_distance / SKETCH_BITS
    return (
        max(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * math.log(parity_bias), 0.0)
        if parity_bias > 0
        else 0.0
    )


_JACCARD_ESTIMATES = np.array(
    [_estimate_jaccard(distance) for distance in range(SKETCH_BITS + 1)]
)
