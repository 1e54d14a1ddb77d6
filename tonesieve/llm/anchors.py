"""Winnowing fingerprints (anchors) for sliding byte windows (Schleimer et al., 2003).

An anchor is a window's minimum n-gram hash. It depends only on that window, and adjacent windows usually share it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonesieve.llm.arrays import (
    mark_run_starts,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    unpack_binary,
)

MIN_WINDOW_BYTES = 8
# Number of positions hashed per chunk, small enough to keep the hashes in the CPU cache.
_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, each with its row and [start, stop) range of window offsets."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def choose_gram_bytes(window: int) -> int:
    """Choose an n-gram length long enough to avoid chance matches but short enough to fit many per window."""
    return max(window * 4 // 7, MIN_WINDOW_BYTES)


def find_anchor_runs(
    texts: pa.Array, window: int, gram: int, max_run_length: int
) -> AnchorRuns:
    """Group all windows into runs by anchor, splitting runs at multiples of ``max_run_length`` within each text."""
    data, lengths = unpack_binary(texts)
    offsets = lengths_to_offsets(lengths)
    n_windows = np.maximum(lengths - window + 1, 0)
    min_hashes = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk_hashes = _window_min_hashes(
            data[start : start + _CHUNK_SIZE + window - 1], window, gram
        )
        min_hashes[start : start + len(chunk_hashes)] = chunk_hashes

    is_start = mark_run_starts(min_hashes)
    n_splits = -(-n_windows // max_run_length)
    is_start[
        offsets[lengths_to_parent_indices(n_splits)]
        + concat_ranges(np.zeros_like(n_splits), n_splits) * max_run_length
    ] = True
    is_start[offsets[:-1] + n_windows] = is_start[-1] = True
    boundaries = np.flatnonzero(is_start)
    rows = lengths_to_parent_indices(np.diff(np.searchsorted(boundaries, offsets)))
    starts = boundaries[:-1] - offsets[rows]
    stops = boundaries[1:] - offsets[rows]
    in_bounds = starts < n_windows[rows]
    return AnchorRuns(
        mix64(min_hashes[boundaries[:-1][in_bounds]]),
        rows[in_bounds],
        starts[in_bounds],
        stops[in_bounds],
    )


def distinct_anchors(
    texts: pa.Array, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors, deduplicated within each text, and their row indices."""
    anchors, rows, _, _ = find_anchor_runs(texts, window, gram, 1 << 62)
    dedup_keys = anchors + rows.view(np.uint64)
    order = np.argsort(dedup_keys)
    unique_indices = order[mark_run_starts(dedup_keys[order])]
    return anchors[unique_indices], rows[unique_indices]


def _window_min_hashes(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    words = sliding_uint64(data)
    hashes = np.zeros(len(data) - gram + 1, np.uint64)
    for shift in (*range(0, gram - 8, 8), gram - 8):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    grams_covered = 1
    grams_per_window = window - gram + 1
    while grams_covered < grams_per_window:
        shift = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        grams_covered = grams_covered + shift
    return hashes
