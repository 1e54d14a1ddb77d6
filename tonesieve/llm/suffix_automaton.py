"""Suffix automaton construction, and cross-parsing of texts against a reference text."""

from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """The minimal automaton that accepts every substring of a text, stored as an edge list with start state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton in linear time, with at most two states and three edges per byte."""
        edges = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = edges[state][symbol]
            if max_length[target] == max_length[state] + 1:
                suffix_link[last] = target
                continue
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]
        edge_list = [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edge_list, np.int32).reshape(-1, 3).T)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column against the reference text.

        A byte absent from the reference counts as one phrase. All columns are processed together, row by row.
        """
        table, codes = self._restarting_table()
        width = table.shape[1]
        transitions = table.ravel()
        transitions *= width
        state = np.full(byte_matrix.shape[1], (width - 1) * width, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            state = transitions.take(state + codes.take(row))
            phrase_counts += state < width * width
        return phrase_counts

    def _restarting_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense transition table where missing edges start a new phrase, and a byte-to-column lookup.

        The first rows, one per column, are restart states: a new phrase has just begun with that byte. The
        automaton's own states follow. The last column handles bytes absent from the reference text.
        """
        alphabet = np.unique(self.symbols[self.sources == 0])
        width = len(alphabet) + 1
        codes = np.full(256, width - 1, np.intp)
        codes[alphabet] = np.arange(width - 1)
        table = np.tile(
            np.arange(width, dtype=np.int32),
            (width + self.targets.max(initial=0) + 1, 1),
        )
        table[self.sources + width, codes[self.symbols]] = self.targets + width
        table[: width - 1] = table[table[width, : width - 1]]
        return table, codes
