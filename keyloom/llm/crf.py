"""Batched forward-backward inference for linear-chain CRFs."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from keyloom.llm.arrays import lengths_to_bounds, get_parent_indices


class Posterior(NamedTuple):
    """Forward and backward messages, with one row per position and one column per label. Each row sums to 1.

    `forward` covers a position and all before it; `backward` covers the same position and all after it.
    `moves` holds the transition potentials.
    """

    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    has_next: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the probability of each label at each position, given the whole sequence."""
        beta = np.roll(self.backward, -1, axis=0) @ self.moves.T
        beta[~self.has_next] = 1
        return _normalize_rows(self.forward * beta)

    def expected_moves(self) -> np.ndarray:
        """Return the expected count of each (label, next label) transition, summed over all sequences."""
        forward = self.forward[self.has_next]
        next_backward = self.backward[np.roll(self.has_next, 1)]
        normalizer = ((forward @ self.moves) * next_backward).sum(axis=1, keepdims=True)
        return self.moves * (forward.T @ (next_backward / normalizer))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> Posterior:
    """Run exact inference from log scores per (position, label) and per (label, next label)."""
    emission_potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    lengths = np.diff(bounds)
    sequence_idx = get_parent_indices(bounds)
    positions = np.arange(len(sequence_idx)) - bounds[sequence_idx]
    steps_to_end = lengths[sequence_idx] - 1 - positions

    # Use a time-major layout, longest sequence first, so each step is one slice aligned with a prefix of the previous step.
    length_rank = np.argsort(np.argsort(-lengths))[sequence_idx]
    step_bounds = lengths_to_bounds(np.bincount(positions))

    def propagate(step_idx, transition_matrix):
        packed_idx = step_bounds[step_idx] + length_rank
        messages = np.empty_like(emission_potentials)
        messages[packed_idx] = emission_potentials
        previous = None
        ones = np.ones_like(transition_potentials)
        for start, end in pairwise(step_bounds.tolist()):
            current = messages[start:end]
            if previous is not None:
                current *= previous[: end - start].dot(transition_matrix)
            current /= current.dot(ones)
            previous = current
        return messages[packed_idx]

    return Posterior(
        propagate(positions, transition_potentials),
        propagate(steps_to_end, transition_potentials.T),
        transition_potentials,
        steps_to_end > 0,
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
