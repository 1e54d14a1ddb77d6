"""A minimal perfect hash function built from cascading bit arrays (BBHash; Limasset et al., 2017)."""

from typing import NamedTuple

import numpy as np

from tonesieve.llm.arrays import lengths_to_offsets, mix64

# Bits allocated per remaining key at each level. All levels together use about 3.3 bits per key.
BITS_PER_KEY = 2


class PerfectHash(NamedTuple):
    """Maps n distinct 128-bit keys to slots 0 to n - 1 without storing the keys.

    Each key sets a bit in the first level where it has no collision. Its slot is the rank of that bit,
    i.e. the number of set bits before it. Each key is a row of two unsigned 64-bit integers.
    """

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == 64:
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        rank_offsets = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word, bit = np.divmod(
                start + _hash_to_slots(keys[unresolved], level, size), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            hit = self.bits[word] & bit_mask != 0
            slots[unresolved[hit]] = (
                rank_offsets[word] + np.bitwise_count(self.bits[word] & (bit_mask - 1))
            )[hit]
            unresolved = unresolved[~hit]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys[:, 0] ^ mix64(keys[:, 1] + level)) % np.uint64(size)).astype(
        np.int64
    )
