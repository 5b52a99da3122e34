"""Suffix automaton for parsing texts into phrases that are substrings of a reference text."""

import numpy as np

PADDING = 0


class SuffixAutomaton:
    """Accepts the substrings of a byte string, which must not contain ``PADDING``.

    Stored as arrays, with fewer than two states and three transitions per byte (Blumer et al.,
    1985).
    """

    def __init__(self, text: bytes) -> None:
        transitions = _build_transitions(text)
        self.size = len(text)
        self._n_states = len(transitions)
        self._sources = np.repeat(
            np.arange(len(transitions), dtype=np.int32),
            [len(edges) for edges in transitions],
        )
        self._labels = np.array(
            [byte for edges in transitions for byte in edges], np.uint8
        )
        self._targets = np.array(
            [state for edges in transitions for state in edges.values()], np.int32
        )

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column, read top to bottom.

        A byte missing from the reference text counts as its own phrase. Padding is not counted.
        """
        table, byte_to_symbol = self._parsing_table()
        n_symbols = table.shape[1]
        flat_table = table.ravel()
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        state = np.zeros(byte_matrix.shape[1], table.dtype)
        for row in byte_to_symbol[byte_matrix]:
            state = flat_table.take(np.multiply(state, n_symbols, dtype=np.intp) + row)
            phrase_counts += state < n_symbols
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a dense transition table in which a mismatch immediately starts the next phrase.

        The first rows, one per symbol, represent having just started a phrase with that symbol, so
        visits to them give the phrase count. The table is rebuilt on each use so that a task holds
        only one in memory, regardless of the number of languages.
        """
        alphabet = np.unique(self._labels)
        unknown = 0
        padding = 1
        n_symbols = len(alphabet) + 2
        byte_to_symbol = np.full(256, unknown, np.min_scalar_type(n_symbols))
        byte_to_symbol[alphabet], byte_to_symbol[PADDING] = (
            np.arange(2, n_symbols),
            padding,
        )
        root = n_symbols
        n_rows = root + self._n_states
        table = np.empty((n_rows, n_symbols), np.min_scalar_type(n_rows))
        table[:] = np.arange(n_symbols)
        table[:, padding] = root
        table[root + self._sources, byte_to_symbol[self._labels]] = root + self._targets
        table[2:root] = table[table[root, 2:]]
        return table, byte_to_symbol


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions one byte at a time by following suffix links."""
    transitions = [{}]
    link = [-1]
    depth = [0]
    last = 0

    def add_state(edges: dict[int, int], state_link: int, state_depth: int) -> int:
        transitions.append(edges)
        link.append(state_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        link[last] = target = transitions[state][byte]
        if depth[target] > depth[state] + 1:
            clone = add_state(dict(transitions[target]), link[target], depth[state] + 1)
            link[last] = link[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = link[state]
    return transitions
