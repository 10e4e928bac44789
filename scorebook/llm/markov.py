"""The forward-backward algorithm for hidden Markov models, vectorized over a batch of sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from scorebook.llm import ragged


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities or expected counts: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        sequence_ids, positions, steps = _pack_time_major(offsets)
        _, scales = self._forward(symbols[positions], steps)
        return np.bincount(sequence_ids, np.log10(scales), len(offsets) - 1)

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> HiddenMarkovModel:
        """Compute the expected start, transition and emission counts for the sequences (the Baum-Welch E-step)."""
        _, positions, steps = _pack_time_major(offsets)
        observations = symbols[positions]
        state_probs, _ = self._forward(observations, steps)
        # The backward pass turns filtered state probabilities into smoothed ones, conditioned on the full sequence.
        transition_weights = np.zeros_like(self.transition)
        for next_step, step in pairwise(reversed(steps)):
            active_probs = state_probs[step][: next_step.stop - next_step.start]
            smoothing_ratio = state_probs[next_step] / (active_probs @ self.transition)
            transition_weights += active_probs.T @ smoothing_ratio
            active_probs *= smoothing_ratio @ self.transition.T
        emission_counts = np.column_stack(
            [
                np.bincount(observations, posterior, len(self.emission))
                for posterior in state_probs.T
            ]
        )
        return HiddenMarkovModel(
            state_probs[steps[0]].sum(axis=0),
            transition_weights * self.transition,
            emission_counts,
        )

    def _forward(
        self, observations: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution at each symbol, and the symbol's probability given the preceding ones.

        Rescaling by that probability at every step prevents underflow for sequences of any length.
        """
        state_probs = self.emission.take(observations, axis=0)
        scales = np.empty((len(observations), 1))
        prior = self.start[None, :]
        ones = np.ones((len(self.start), 1))
        for step in steps:
            step_probs = state_probs[step]
            step_probs *= prior[: len(step_probs)]
            step_probs /= step_probs.dot(ones, out=scales[step])
            prior = step_probs.dot(self.transition)
        return state_probs, scales[:, 0]


def _pack_time_major(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Compute a packed time-major layout: symbols ordered by time step, then by descending sequence length.

    Returns each symbol's sequence id and original position, and the slice for each time step.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = ragged.lengths_to_offsets(batch_sizes)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        ragged.concat_ranges(0, batch_sizes)
    ]
    steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
    return sequence_ids, offsets[sequence_ids] + ragged.segment_ids(step_offsets), steps
