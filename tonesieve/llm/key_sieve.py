"""A fixed-size bitmap filter that lets a task drop keys with no match in a downstream join."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

# A prime number of bits (8 MB). More keys raise the false positive rate but never cause false negatives.
SIEVE_BITS = (1 << 26) - 5


class KeySieve(NamedTuple):
    """An approximate membership filter that sets bit ``key % SIEVE_BITS`` for each key."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_column: str) -> "KeySieve":
        """Build the bitmap on the cluster from a column of uniformly distributed longs."""
        bit_index = pmod(key_column, lit(SIEVE_BITS)).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
        nonzero_words = (
            df.groupBy(shiftright(bit_index, 6).alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(SIEVE_BITS // 64 + 1, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``keys``, with possible false positives but no false negatives."""
        bit_indices = keys % SIEVE_BITS
        return self.words[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
