"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An S-type suffix directly after
an L-type one is leftmost S-type (LMS). The order of all other suffixes is induced from the sorted LMS suffixes.
"""

import numpy as np

from tonesieve.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges

_PENDING = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values are computed directly (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(data)
    previous = np.full(n, n)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_byte = np.concatenate([[-1], data[:-1], [-2]]).astype(np.int16)
    irreducible = np.flatnonzero(preceding_byte[:n] != preceding_byte[previous])
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(n)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small integers terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s = np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1

    # One induced sort orders the LMS substrings, regardless of the initial order of the LMS suffixes.
    position_to_lms = np.full(len(text), -1, np.int32)
    position_to_lms[lms] = np.arange(len(lms))
    lms_indices = position_to_lms[
        _induced_sort(text, is_s, lms[np.argsort(text[lms], kind="stable")])
    ]
    order = lms_indices[lms_indices >= 0]
    names = np.empty(len(lms), np.int32)
    names[order] = _name_substrings(
        text, lms[order], np.diff(lms, append=len(text) - 1)[order] + 1
    )
    if names.max() + 1 < len(lms):
        order = _sort_suffixes(names)
    return _induced_sort(text, is_s, lms[order])


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    pair_lengths = lengths[same_length]
    positions = concat_ranges(starts[same_length], pair_lengths)
    mismatches = (
        text[positions]
        != text[
            positions
            + np.repeat(starts[same_length + 1] - starts[same_length], pair_lengths)
        ]
    )
    differs[
        same_length[
            np.searchsorted(
                np.cumsum(pair_lengths), np.flatnonzero(mismatches), "right"
            )
        ]
    ] = True
    return lengths_to_offsets(differs)


def _induced_sort(
    text: np.ndarray, is_s: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place sorted LMS suffixes in their buckets, then induce the L-type and S-type suffixes in turn."""
    n, counts = len(text), np.bincount(text)
    bounds = lengths_to_offsets(counts)
    n_l = np.bincount(text[~is_s], minlength=len(counts))
    is_l_slot = np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([n_l, counts - n_l]).ravel(),
    )
    # Unused slots hold position 0, which has no predecessor to induce.
    slots = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    slots[(bounds[:-1] + n_l)[text[sorted_lms]] + _rank_in_run(text[sorted_lms])] = (
        sorted_lms
    )
    no_bucket = text.dtype.type(-1)
    _sweep(
        slots, bounds[:-1].copy(), np.append(no_bucket, np.where(is_s, no_bucket, text))
    )
    reversed_slots = np.where(is_l_slot, slots, np.int32(_PENDING))[::-1].copy()
    reversed_slots[-1] = n - 1
    _sweep(
        reversed_slots,
        n - bounds[1:],
        np.append(no_bucket, np.where(is_s, text, no_bucket)),
    )
    return reversed_slots[::-1]


def _sweep(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots once, inserting each suffix's predecessor at the head of its bucket, if it has one.

    Suffixes induced by a block of filled slots always land after that block, so each block can be vectorised.
    """
    cursor, lookahead = 0, 256
    while cursor < len(slots):
        block = slots[cursor : cursor + lookahead]
        first_gap = block.argmin()
        if block[first_gap] == _PENDING:
            block = block[:first_gap]
        cursor = cursor + len(block)
        lookahead = 4 * len(block) + 256
        buckets = predecessor_buckets.take(block)
        inducing = (buckets >= 0).nonzero()[0]
        if len(inducing):
            keys = buckets.take(inducing).astype(np.int64) << 32 | inducing
            keys.sort()
            buckets = keys >> 32
            targets = heads.take(buckets) + _rank_in_run(buckets)
            slots[targets] = block.take(keys & 0xFFFFFFFF) - 1
            heads[buckets] = targets + 1


def _rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    positions = np.arange(len(values))
    run_starts = positions.copy()
    run_starts[1:] *= values[1:] != values[:-1]
    return positions - np.maximum.accumulate(run_starts)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte words with a doubling stride."""
    words = sliding_uint64(data)
    limits = len(data) - np.maximum(left, right)
    lengths, active_pairs, stride = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        first_mismatch = (left_words != right_words).argmax(axis=1)
        diff_bits = (left_words ^ right_words)[
            np.arange(len(first_mismatch)), first_mismatch
        ]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        lengths[active_pairs] += np.where(
            diff_bits == 0, 8 * stride, 8 * first_mismatch + equal_bytes
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (lengths[active_pairs] < limits[active_pairs])
        ]
        stride *= 2
    return np.minimum(lengths, limits)
