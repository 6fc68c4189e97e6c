"""A weighted automaton with failure arcs, used to score tokens with a backoff language model."""

import math
from dataclasses import dataclass

import numpy as np

ROOT_STATE = 0
# Split a token stream into this many vectorised lanes, each advancing one token per step.
LANES = 4096


def arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each (source state, label) pair into a 64-bit arc lookup key."""
    return (states.astype(np.int64) << 32) | labels


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose states are contexts of at most `depth` tokens, with the empty context as the root.

    If a state has no arc for a token, its failure arc backs off to the context that is one token
    shorter, and the lookup is retried. The root's failure arc consumes any token and stays at the root.
    Weights are log-probabilities, and arcs are sorted by ascending key.
    """

    depth: int
    keys: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token from each state, and return the next states and the accumulated weights."""
        states, total_weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            lookup_keys = arc_keys(states[pending], labels[pending])
            sort_order = np.argsort(lookup_keys)
            pending = pending[sort_order]
            lookup_keys = lookup_keys[sort_order]
            arcs = np.searchsorted(self.keys, lookup_keys)
            has_arc = arcs < len(self.keys)
            has_arc[has_arc] = self.keys[arcs[has_arc]] == lookup_keys[has_arc]
            matched = pending[has_arc]
            unmatched = pending[~has_arc]
            arcs = arcs[has_arc]
            total_weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            source_states = states[unmatched]
            total_weights[unmatched] += self.failure_weights[source_states]
            states[unmatched] = self.failure_targets[source_states]
            pending = unmatched[source_states != ROOT_STATE]
        return states, total_weights

    def read(
        self, labels: np.ndarray, reset_mask: np.ndarray, start_state: int
    ) -> np.ndarray:
        """Return the weight of each token in a stream, read from left to right.

        Positions flagged in `reset_mask` have zero weight and reset the automaton to `start_state`.
        Each lane warms up on the preceding `depth` tokens, which fully determine its state.
        """
        lane_length = math.ceil(len(labels) / LANES)
        lane_starts = np.arange(0, len(labels), lane_length)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((len(lane_starts), self.depth + lane_length))
        for step in range(self.depth + lane_length):
            positions = np.clip(lane_starts + step - self.depth, 0, len(labels) - 1)
            states, weights[:, step] = self.step(states, labels[positions])
            states[reset_mask[positions]] = start_state
        return np.where(
            reset_mask, 0.0, weights[:, self.depth :].ravel()[: len(labels)]
        )
