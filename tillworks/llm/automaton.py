"""An Aho-Corasick automaton (Aho and Corasick, 1975) over integer symbols, such as word ids.

States are numbered breadth-first, and within a level by parent and symbol. The trie is therefore a single sorted
array in which an arc's index is its target state. Each state takes 16 bytes, including its failure link and output.
"""

import numpy as np

ROOT = 0
NO_SYMBOL = NO_PATTERN = -1
LANE_LENGTHS = 10


class Automaton:
    """A matcher for distinct, non-empty patterns. Pattern n is ``symbols[offsets[n] : offsets[n + 1]]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        self._depth = int(self.lengths.max(initial=1))
        self._n_symbols = np.int64(symbols.max(initial=0)) + 1
        # Indexed by state: the incoming arc, the failure link, and the longest pattern ending at that state.
        self._arcs = np.array([NO_SYMBOL], np.int64)
        self._failures = np.array([ROOT], np.int32)
        self._outputs = np.array([NO_PATTERN], np.int32)
        # Indexed by pattern: its longest proper suffix that is also a pattern.
        self._shorter = np.full(len(self.lengths), NO_PATTERN, np.int32)

        states = np.full(len(self.lengths), ROOT)
        for level in range(self._depth):
            patterns = np.flatnonzero(self.lengths > level)
            arcs = (
                states[patterns] * self._n_symbols + symbols[offsets[patterns] + level]
            )
            states[patterns] = self._add_level(arcs)
            completed = patterns[self.lengths[patterns] == level + 1]
            self._shorter[completed] = self._outputs[states[completed]]
            self._outputs[states[completed]] = completed

    def _add_level(self, arcs: np.ndarray) -> np.ndarray:
        """Add a state per distinct arc and return each arc's target state. Failure links point to earlier levels."""
        unique_arcs, inverse = np.unique(arcs, return_inverse=True)
        parents, symbols = np.divmod(unique_arcs, self._n_symbols)
        failures = self._advanced(self._failures[parents], symbols)
        targets = len(self._arcs) + inverse
        self._arcs = np.append(self._arcs, unique_arcs)
        self._failures = np.append(self._failures, failures)
        self._outputs = np.append(self._outputs, self._outputs[failures])
        return targets

    def _advanced(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol), following failure links up to the root if no arc matches."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(symbols != NO_SYMBOL)
        states = states[pending]
        while len(pending):
            arcs = states * self._n_symbols + symbols[pending]
            targets = np.searchsorted(self._arcs, arcs, "right") - 1
            found = self._arcs[targets] == arcs
            next_states[pending[found]] = targets[found]
            needs_fallback = ~found & (states != ROOT)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states

    def _states(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. The input is split into lanes that advance in one vectorised step.

        A state's context is at most as long as the longest pattern, so each lane starts early enough to cover it.
        """
        is_text_start = np.zeros(len(symbols) + 1, bool)
        is_text_start[offsets] = True
        lane_size = LANE_LENGTHS * self._depth
        lane_starts = np.arange(0, len(symbols), lane_size)
        states = np.full(len(lane_starts), ROOT)
        history = []
        for step in range(1 - self._depth, lane_size):
            positions = np.clip(lane_starts + step, 0, len(symbols) - 1)
            states = self._advanced(
                np.where(is_text_start[positions], ROOT, states), symbols[positions]
            )
            history.append(states)
        return np.stack(history[-lane_size:], axis=1).ravel()[: len(symbols)]

    def occurrences(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's inclusive end position, in ascending order, and pattern id. Matches never span texts.

        Texts are concatenated like the patterns. ``NO_SYMBOL`` represents any symbol that appears in no pattern.
        """
        patterns = self._outputs[self._states(symbols, offsets)]
        positions = np.arange(len(symbols))
        matches = [np.empty((2, 0), np.int64)]
        while (is_match := patterns != NO_PATTERN).any():
            positions = positions[is_match]
            patterns = patterns[is_match]
            matches.append(np.stack([positions, patterns]))
            patterns = self._shorter[patterns]
        positions, patterns = np.concatenate(matches, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], patterns[order]
