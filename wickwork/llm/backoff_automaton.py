"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from dataclasses import dataclass

import numpy as np

ROOT = 0

# The input is split into lanes of this many tokens, which are processed in lockstep with vectorized operations.
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff automaton whose states are n-gram histories and whose weights are log10 probabilities.

    ``labels`` is a sorted array of ``state * alphabet + token`` for each arc; ``weights`` and ``targets`` are parallel
    arrays. A state's failure arc drops the oldest token of its history. ``ROOT`` has an arc for every token, so
    backoff always terminates. ``memory`` is the maximum history length.
    """

    alphabet: int
    memory: int
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens, in a single stateful pass.

        The pass is vectorized across lanes. Each lane warms up on the preceding ``memory`` tokens, which puts it in
        the same state as a sequential pass from the start of the input.
        """
        scores = np.empty(len(tokens))
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), ROOT)
        for step in range(-self.memory, _TOKENS_PER_LANE):
            lanes = np.flatnonzero((starts + step >= 0) & (starts + step < len(tokens)))
            weights, states[lanes] = self.advance(
                states[lanes], tokens[starts[lanes] + step]
            )
            if step >= 0:
                scores[starts[lanes] + step] = weights
        return scores

    def advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until each state has an arc for its token, and return the weights and next states."""
        states, arcs, backoff_weights = (
            states.copy(),
            tokens.astype(np.int64),
            np.zeros(len(states)),
        )
        pending = np.flatnonzero(states != ROOT)
        while len(pending):
            search_labels = states[pending] * self.alphabet + tokens[pending]
            indices = np.searchsorted(self.labels, search_labels, "right") - 1
            found = self.labels[indices] == search_labels
            arcs[pending[found]] = indices[found]
            unmatched = pending[~found]
            backoff_weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failure_targets[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT]
        return backoff_weights + self.weights[arcs], self.targets[arcs]
