"""Batched forward-backward inference for linear chains with binary labels.

A label sequence's score is the sum of the ``emissions`` at positions labelled 1, plus ``coupling``
for each adjacent pair with the same label. Messages are log odds, so inference is numerically
stable for any chain length.
"""

import numpy as np

from fluebook.llm.arrays import row_starts


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Chains:
    """A batch of chains stored contiguously. All ``lengths`` must be positive."""

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        self._firsts = row_starts(lengths)[longest_first]
        self._lasts = self._firsts + lengths[longest_first] - 1
        # Number of active chains at each step: those longer than 1, longer than 2, and so on.
        self._still_going = (
            len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
        ).tolist()
        self.has_next = np.ones(lengths.sum(), bool)
        self.has_next[self._lasts] = False

    def marginals(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, float]:
        """Return P(label = 1) per position and the expected count of same-label adjacent pairs."""
        forward = self._sweep(emissions, coupling, self._firsts, 1)
        backward = self._sweep(emissions, coupling, self._lasts, -1)
        left = np.flatnonzero(self.has_next)
        alpha, beta = forward[left], backward[left + 1]
        match_probs = sigmoid(
            coupling + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
        )
        return sigmoid(forward + backward - emissions), match_probs.sum()

    def _sweep(
        self, emissions: np.ndarray, coupling: float, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Run a forward or backward pass, returning log odds given the emissions seen so far."""
        belief = emissions.copy()
        for num_active in self._still_going:
            prev = belief[positions[:num_active]]
            positions = positions[:num_active] + step
            belief[positions] += np.logaddexp(prev + coupling, 0) - np.logaddexp(
                prev, coupling
            )
        return belief
