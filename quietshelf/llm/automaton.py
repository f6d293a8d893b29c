"""An Aho-Corasick automaton over integer symbols, stored in four flat arrays.

States are numbered in breadth-first order, so their incoming edges are sorted and a transition is a
binary search. A state depends only on the last N symbols, where N is the maximum pattern length.
Long inputs are therefore split into lanes that overlap by N symbols and are scanned in lockstep.
"""

from typing import NamedTuple

import numpy as np

# Sentinel for symbols that do not occur in any pattern.
UNKNOWN = -1

_SYMBOL_BITS = 32
_LANE_LENGTH = 128


class Automaton(NamedTuple):
    """Each array has one entry per state; state 0 is the root."""

    edges: np.ndarray
    """The incoming edge: the parent state in the high bits and the symbol in the low bits."""
    failures: np.ndarray
    """The failure link: the state of the longest proper suffix that is also a pattern prefix."""
    outputs: np.ndarray
    """The output link: the state of the longest pattern that ends here, or 0 if there is none."""
    depths: np.ndarray
    """The number of symbols on the path from the root."""

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN)
        states = states[pending]
        while len(pending):
            edges = states.astype(np.int64) << _SYMBOL_BITS | symbols[pending]
            children = np.searchsorted(self.edges, edges)
            has_edge = self.edges.take(children, mode="clip") == edges
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and final state of every match, sorted by end offset."""
        overlap = int(self.depths[-1])
        padded = np.pad(symbols, (overlap, _LANE_LENGTH), constant_values=UNKNOWN)
        lane_starts = np.arange(0, len(symbols), _LANE_LENGTH)
        state_history = [np.zeros(len(lane_starts), np.int32)]
        for offset in range(overlap + _LANE_LENGTH):
            state_history.append(
                self.step(state_history[-1], padded[lane_starts + offset])
            )
        longest_matches = self.outputs[
            np.column_stack(state_history[-_LANE_LENGTH:]).ravel()[: len(symbols)]
        ]

        ends = [np.flatnonzero(longest_matches) + 1]
        states = [longest_matches[longest_matches > 0]]
        while len(states[-1]):
            suffix_matches = self.outputs[self.failures[states[-1]]]
            ends.append(ends[-1][suffix_matches > 0])
            states.append(suffix_matches[suffix_matches > 0])
        order = np.argsort(np.concatenate(ends), kind="stable")
        return np.concatenate(ends)[order], np.concatenate(states)[order]


def build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton from slices of ``symbols`` and return it with each pattern's final state.

    Patterns must be non-empty. Duplicate patterns share a final state.
    """
    final_states = np.zeros(len(starts), np.int64)
    levels = [np.array([-1])]
    num_states = 1
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edges = final_states[active] << _SYMBOL_BITS | symbols[starts[active] + depth]
        level, inverse = np.unique(edges, return_inverse=True)
        final_states[active] = num_states + inverse
        levels.append(level)
        num_states += len(level)

    level_sizes = list(map(len, levels))
    depths = np.repeat(
        np.arange(len(levels), dtype=np.min_scalar_type(len(levels))), level_sizes
    )
    failures = np.zeros(num_states, np.int32)
    outputs = np.zeros(num_states, np.int32)
    automaton = Automaton(np.concatenate(levels), failures, outputs, depths)

    # Failure links point to shallower levels, whose links have already been computed.
    outputs[final_states] = final_states
    for level, end in zip(levels[2:], np.cumsum(level_sizes)[2:]):
        level_slice = slice(end - len(level), end)
        parents, last_symbols = np.divmod(level, 1 << _SYMBOL_BITS)
        failures[level_slice] = automaton.step(failures[parents], last_symbols)
        outputs[level_slice] = np.where(
            outputs[level_slice] > 0,
            outputs[level_slice],
            outputs[failures[level_slice]],
        )
    return automaton, final_states
