"""An array-backed Aho-Corasick automaton over word ids, with vectorized scanning."""

from __future__ import annotations

import numpy as np

NO_SYMBOL = -1

_LANE_SYMBOLS = 64


class AhoCorasickAutomaton:
    """Finds every occurrence of many short patterns in one pass.

    ``patterns`` has one row of symbols per pattern, padded with ``NO_SYMBOL``. State 0 is the root,
    and states are numbered in breadth-first order. The key of each state's incoming arc, which
    encodes its parent and symbol, therefore increases with the state id, so transitions can be
    found by binary search. ``pattern_states`` holds the accepting state of each pattern, and
    ``depths`` holds each state's depth in the trie.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self._longest = patterns.shape[1]
        self._n_symbols = int(patterns.max(initial=0)) + 1
        self.pattern_states = np.zeros(len(patterns), dtype=np.int64)
        levels = [np.array([-1])]
        for symbols in patterns.T:
            is_active = symbols != NO_SYMBOL
            arc_keys = (
                self.pattern_states[is_active] * self._n_symbols + symbols[is_active]
            )
            unique_keys, inverse = np.unique(arc_keys, return_inverse=True)
            self.pattern_states[is_active] = sum(map(len, levels)) + inverse
            levels.append(unique_keys)
        self._keys = np.concatenate(levels)
        self.depths = np.repeat(
            np.arange(len(levels), dtype=np.int32), list(map(len, levels))
        )
        self._link_suffixes()

    def _link_suffixes(self) -> None:
        """Build the failure and output links.

        A state's failure link points to its longest proper suffix in the trie, and its output link
        to its longest suffix that is a pattern.
        """
        self._fallback = np.zeros(len(self._keys), dtype=np.int32)
        self._output = np.zeros(len(self._keys), dtype=np.int32)
        self._output[self.pattern_states] = self.pattern_states
        # The last entry is reserved for ``NO_SYMBOL`` (index -1), which has no arc.
        self._from_root = np.zeros(self._n_symbols + 1, dtype=np.int64)
        self._from_root[self._keys[self.depths == 1]] = np.flatnonzero(self.depths == 1)
        for depth in range(2, self._longest + 1):
            states = np.flatnonzero(self.depths == depth)
            parents, symbols = np.divmod(self._keys[states], self._n_symbols)
            self._fallback[states] = self._step(self._fallback[parents], symbols)
            non_accepting = states[self._output[states] == 0]
            self._output[non_accepting] = self._output[self._fallback[non_accepting]]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each symbol, following failure links until an arc matches."""
        next_states = self._from_root[symbols]
        lanes = np.flatnonzero((states > 0) & (symbols != NO_SYMBOL))
        states = states[lanes]
        while len(lanes):
            lookup_keys = states.astype(np.int64) * self._n_symbols + symbols[lanes]
            targets = np.searchsorted(self._keys, lookup_keys, side="right") - 1
            found = self._keys[targets] == lookup_keys
            next_states[lanes[found]] = targets[found]
            states = self._fallback[states]
            is_active = ~found & (states > 0)
            lanes = lanes[is_active]
            states = states[is_active]
        return next_states

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and the accepting state of every match.

        A state depends only on the last few symbols, bounded by the maximum pattern length. The
        stream is therefore split into lanes that are scanned in lockstep, each overlapping the
        previous lane by enough symbols to recover its state.
        """
        overlap = self._longest - 1
        n_lanes = len(symbols) // _LANE_SYMBOLS + 1
        end_padding = n_lanes * _LANE_SYMBOLS - len(symbols)
        stream = np.pad(symbols, (overlap, end_padding), constant_values=NO_SYMBOL)
        outputs = np.empty((overlap + _LANE_SYMBOLS, n_lanes), dtype=np.int32)
        states = np.zeros(n_lanes, dtype=np.int64)
        for step in range(len(outputs)):
            states = self._step(states, stream[step::_LANE_SYMBOLS][:n_lanes])
            outputs[step] = self._output[states]

        longest_match = outputs[overlap:].T.ravel()
        positions = [np.flatnonzero(longest_match)]
        matches = [longest_match[longest_match > 0]]
        while len(positions[-1]):
            suffix_match = self._output[self._fallback[matches[-1]]]
            positions.append(positions[-1][suffix_match > 0])
            matches.append(suffix_match[suffix_match > 0])
        return np.concatenate(positions), np.concatenate(matches)
