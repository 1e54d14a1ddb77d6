"""Selective joins that use a Bloom filter to drop non-matching rows before the shuffle.

The blocked Bloom filter is a DataFrame, built with one aggregation and applied with one broadcast join. Each key
hashes to a block and sets one bit in each of that block's words (Putze, Sanders and Singler, 2007).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tonesieve.llm.runtime import fits_broadcast, temp_column_name

WORDS_PER_BLOCK = 8
# This load gives a false positive rate of about 1 in 300.
KEYS_PER_BLOCK = 40
# Caps the filter at 32 MB. Above 20 million keys, false positives increase, but there are no false negatives.
MAX_BLOCKS = 500_000
# Above this load, most absent keys would be false positives, so the filter is skipped.
MAX_KEYS_PER_BLOCK = 160


def join_with_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> DataFrame:
    """Inner join a wide ``probe_df`` with a narrow, materialised ``build_df``.

    A small build side is broadcast. A larger one uses a shuffle join, prefiltered to the rows that may match.
    """
    n_keys = build_df.count()
    if fits_broadcast(n_keys):
        return probe_df.join(broadcast(build_df), key)
    if n_keys <= MAX_BLOCKS * MAX_KEYS_PER_BLOCK:
        probe_df = apply_bloom_filter(
            probe_df,
            build_df,
            key,
            min(max(math.ceil(n_keys / KEYS_PER_BLOCK), 1), MAX_BLOCKS),
        )
    return probe_df.join(build_df, key)


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, n_blocks: int
) -> DataFrame:
    """Keep all rows whose ``key`` is in ``build_df``, plus some false positives, without shuffling ``probe_df``."""
    # Cast to the probe key's type, because equal numbers of different types hash differently.
    join_key = col(key).try_cast(probe_df.schema[key].dataType.simpleString())
    block_id = pmod(xxhash64(join_key), lit(n_blocks))
    bit_hash = xxhash64(lit("bits"), join_key)
    bit_positions = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]
    word_masks = (
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
        for bit in bit_positions
    )
    block_id_col = temp_column_name()
    words_col = temp_column_name()
    blocks_df = build_df.groupBy(block_id.alias(block_id_col)).agg(
        array(*word_masks).alias(words_col)
    )
    bit_conditions = [
        getbit(col(words_col)[word], bit) == 1 for word, bit in enumerate(bit_positions)
    ]
    return probe_df.join(
        broadcast(blocks_df),
        [block_id == col(block_id_col), *bit_conditions],
        "left_semi",
    )
