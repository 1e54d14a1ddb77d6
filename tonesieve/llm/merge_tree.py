"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Each leaf holds the rank of the pair that starts at a position, with the position in its low bits, and each
internal node holds the minimum of its children. The root is therefore the leftmost pair with the lowest rank.
A merge changes three leaves, each requiring one leaf-to-root update.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from tonesieve.llm.arrays import lengths_to_offsets, concat_ranges

EMPTY = -1
# With fewer unfinished words than this, plain Python is faster than another vectorised step.
MIN_VECTORISED_WORDS = 16
# Number of leaves per batch, chosen so that the trees fit in the CPU cache.
LEAVES_PER_FOREST = 1 << 16

_POSITION_BITS = 32


class Merges:
    """A ranked list of merge rules, each a (left, right, merged) tuple of token ids."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        left, right, merged = np.array(list(merges), np.int64).reshape(-1, 3).T
        self.merged = merged.copy()
        self.never = len(merged)
        self._rank_by_pair = {
            pair: rank for rank, pair in enumerate((left << 32 | right).tolist())
        }
        self._pairs = pd.Index(self._rank_by_pair.keys(), np.int64)
        self._ranks = np.array([*self._rank_by_pair.values(), self.never])

    def rank(self, left: int, right: int) -> int:
        """Return the rank of a pair, or the sentinel ``never`` if it has no merge rule."""
        return self._rank_by_pair.get(left << 32 | right, self.never)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorised version of ``rank``."""
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


class _Forest(NamedTuple):
    """Equal-width segment trees, one per word. Methods take arrays or scalars, matching ``rank`` and ``minimum``."""

    width: int
    nodes: np.ndarray
    symbols: np.ndarray
    before: np.ndarray
    after: np.ndarray
    merged: np.ndarray
    rank: Callable
    minimum: Callable

    def merge(self, root_value) -> None:
        """Apply the merge encoded in a root node's value."""
        left = root_value & (1 << _POSITION_BITS) - 1
        right = self.after[left]
        successor = self.after[right]
        self.symbols[left], self.symbols[right] = (
            self.merged[root_value >> _POSITION_BITS],
            EMPTY,
        )
        self.after[left], self.before[successor] = successor, left
        for position in (self.before[left], left, right):
            self._update(position)

    def _update(self, position) -> None:
        nodes = self.nodes
        leaf = position & self.width - 1
        tree_offset = 2 * (position - leaf)
        node = self.width + leaf
        rank = self.rank(self.symbols[position], self.symbols[self.after[position]])
        nodes[tree_offset + node] = min_value = rank << _POSITION_BITS | position
        for _ in range(self.width.bit_length() - 1):
            min_value = self.minimum(min_value, nodes[tree_offset + (node ^ 1)])
            node = node >> 1
            nodes[tree_offset + node] = min_value


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each concatenated word until none remain. Return the tokens and per-word token counts."""
    offsets = lengths_to_offsets(lengths)
    symbols = symbols.copy()
    # Padding to the next power of two above the length leaves an empty cell as a sentinel for both ends of the word.
    widths = 1 << np.frexp(np.maximum(lengths, 1))[1].astype(np.int64)
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        batch_size = max(LEAVES_PER_FOREST // width, 1)
        for word_indices in np.split(
            bucket, range(batch_size, len(bucket), batch_size)
        ):
            source = concat_ranges(offsets[word_indices], lengths[word_indices])
            target = concat_ranges(
                np.arange(len(word_indices)) * width, lengths[word_indices]
            )
            cells = np.full(len(word_indices) * width, EMPTY)
            cells[target] = symbols[source]
            _merge_cells(cells, width, merges)
            symbols[source] = cells[target]
    keep_mask = symbols != EMPTY
    return symbols[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])


def _merge_cells(cells: np.ndarray, width: int, merges: Merges) -> None:
    positions = np.arange(len(cells)).reshape(-1, width)
    prev_positions, next_positions = (
        np.roll(positions, shift, axis=1).ravel() for shift in (1, -1)
    )
    trees = np.zeros((len(positions), 2 * width), np.int64)
    trees[:, width:] = (
        merges.ranks(cells, cells[next_positions]).reshape(-1, width) << _POSITION_BITS
        | positions
    )
    for level_start in (width >> shift for shift in range(1, width.bit_length())):
        children = trees[:, 2 * level_start : 4 * level_start]
        trees[:, level_start : 2 * level_start] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    state = (trees.ravel(), cells, prev_positions, next_positions, merges.merged)
    vectorised_forest = _Forest(width, *state, merges.ranks, np.minimum)
    no_merge_threshold = merges.never << _POSITION_BITS
    roots = 2 * positions[:, 0] + 1
    while (
        len(roots := roots[vectorised_forest.nodes[roots] < no_merge_threshold])
        >= MIN_VECTORISED_WORDS
    ):
        vectorised_forest.merge(vectorised_forest.nodes[roots])
    scalar_forest = _Forest(width, *map(memoryview, state), merges.rank, min)
    for root in roots.tolist():
        while scalar_forest.nodes[root] < no_merge_threshold:
            scalar_forest.merge(scalar_forest.nodes[root])
