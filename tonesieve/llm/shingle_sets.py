"""Word shingle sets and their Voronoi partitioning under Jaccard distance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonesieve.llm.arrays import (
    mark_run_starts,
    find,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from tonesieve.llm.words import hash_strings, split_words

# Sets farther than this from every pivot are assigned to an outlier region. Otherwise, the many sets that
# are roughly equidistant from all pivots would be replicated into every pivot's window.
PIVOT_REACH = 0.5
MAX_PIVOTS = 32
PIVOT_SAMPLE = 96
# A region of at most this many sets is not split further.
LEAF_SETS = 32

# Tolerance for floating-point error in distances. It must widen the windows and narrow the cores.
_EPSILON = 1e-9
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, concatenated into a flat array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build each text's set of ``n_words``-word shingles, lowercasing A-Z. A shorter text is one shingle."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad short texts to the length of one shingle.
        padded_lengths = np.where(
            words.per_text > 0, np.maximum(words.per_text, n_words), 0
        )
        starts = lengths_to_offsets(padded_lengths)
        counts = np.maximum(padded_lengths - n_words + 1, 0)
        hashes = np.zeros(starts[-1] + n_words, np.uint64)
        hashes[concat_ranges(starts[:-1], words.per_text)] = hash_strings(
            words.distinct
        )[words.sequence]
        combined = np.zeros(starts[-1], np.uint64)
        for shift, factor in enumerate(mix64(np.arange(n_words)) | 1):
            combined += hashes[shift : shift + len(combined)] * factor
        shingles = mix64(combined[concat_ranges(starts[:-1], counts)])
        row_indices = lengths_to_parent_indices(counts)
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        is_first = mark_run_starts(shingles, row_indices)
        return cls(
            shingles[is_first], np.bincount(row_indices[is_first], minlength=len(texts))
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        return ShingleSets(
            self.shingles[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def overlaps(self, other: "ShingleSets") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and ``other``."""
        if other is self:
            shingles, counts = np.unique(self.shingles, return_counts=True)
            shared = shingles[counts > 1]
        else:
            shared = np.unique(other.shingles)
        sides = [
            (
                len(sets),
                lengths_to_parent_indices(sets.sizes),
                find(shared, sets.shingles),
            )
            for sets in (self, other)
        ]
        intersection_sizes = np.zeros((len(self), len(other)), np.int64)
        step = max(_MATRIX_CELLS // max(intersection_sizes.shape), 1)
        for start in range(0, len(shared), step):
            left, right = (
                _build_incidence_matrix(*side, start, min(start + step, len(shared)))
                for side in sides
            )
            intersection_sizes += (left @ right.T).astype(np.int64)
        if other is self:
            np.fill_diagonal(intersection_sizes, self.sizes)
        return (
            intersection_sizes,
            self.sizes[:, None] + other.sizes - intersection_sizes,
        )

    def distances(self, other: "ShingleSets") -> np.ndarray:
        """Return the pairwise Jaccard distances between these sets and ``other``. Sets must be non-empty."""
        intersection_sizes, union_sizes = self.overlaps(other)
        return 1 - intersection_sizes / union_sizes


class Regions(NamedTuple):
    """Region assignments per set: primary region (``home``), membership mask (``member``) and ``in_core`` flag."""

    home: np.ndarray
    member: np.ndarray
    in_core: np.ndarray


def choose_pivots(sample: ShingleSets) -> ShingleSets:
    """Build a pivot for each of the sample's densest clusters from the shingles found in most of its sets."""
    is_neighbour = sample.distances(sample) <= PIVOT_REACH
    unassigned = np.ones(len(sample), bool)
    pivots = []
    for seed in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
        if unassigned[seed] and len(pivots) < MAX_PIVOTS:
            cluster = sample.take(np.flatnonzero(is_neighbour[seed] & unassigned))
            shingles, counts = np.unique(cluster.shingles, return_counts=True)
            pivots.append(shingles[2 * counts > len(cluster)])
            unassigned &= ~is_neighbour[seed]
    return ShingleSets(
        np.concatenate(pivots), np.array([len(pivot) for pivot in pivots])
    )


def voronoi_regions(sets: ShingleSets, pivots: ShingleSets, radius: float) -> Regions:
    """Assign regions so that any two sets within ``radius`` share the lower-indexed of their home regions.

    If x is within the radius of y, whose nearest pivot is p, then by the triangle inequality x is within
    ``PIVOT_REACH + radius`` of p, and at most two radii farther from p than from any other pivot. These bounds
    define the window of p. The outlier region has the last index. Sets within half a radius of a pivot form
    its core, and any two of them are within one radius of each other.
    """
    distances = sets.distances(pivots)
    min_distance = distances.min(axis=1)
    home = np.where(min_distance <= PIVOT_REACH, distances.argmin(axis=1), len(pivots))
    in_window = (
        distances
        <= np.minimum(min_distance + 2 * radius, PIVOT_REACH + radius)[:, None]
        + _EPSILON
    )
    membership = np.arange(len(pivots) + 1) == home[:, None]
    membership[:, :-1] |= in_window & (np.arange(len(pivots)) < home[:, None])
    return Regions(home, membership, min_distance <= radius / 2 - _EPSILON)


def join_recursively(
    sets: ShingleSets, percent: int, leaf_sets: int = LEAF_SETS
) -> np.ndarray:
    """Return the adjacency matrix of pairs whose Jaccard similarity is at least ``percent``.

    Regions are split recursively as long as splitting saves enough pairwise comparisons.
    """
    adjacency = np.zeros((len(sets),) * 2, bool)
    pending = [np.arange(len(sets))]
    while pending:
        indices = pending.pop()
        region = sets.take(indices)
        if len(indices) > leaf_sets:
            sample = region.take(
                np.argsort(mix64(indices))[: min(len(indices) // 2, PIVOT_SAMPLE)]
            )
            membership = voronoi_regions(
                region, choose_pivots(sample), 1 - percent / 100
            ).member
            if (membership.sum(axis=0) ** 2).sum() <= 0.75 * len(indices) ** 2:
                pending += [
                    indices[in_region]
                    for in_region in membership.T
                    if in_region.sum() > 1
                ]
                continue
        intersection_sizes, union_sizes = region.overlaps(region)
        adjacency[np.ix_(indices, indices)] = (
            100 * intersection_sizes >= percent * union_sizes
        )
    return adjacency


def _build_incidence_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int, end: int
) -> np.ndarray:
    matrix = np.zeros((n_rows, end - start), np.float32)
    in_range = (columns >= start) & (columns < end)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix
