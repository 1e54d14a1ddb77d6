"""Find texts in a corpus that share 64-bit tokens, shuffling eight bytes per token.

Each entry packs a token's high bits and a truncated hash of its text (the *holder*) into one integer. The
token's low bits determine its shard. Truncating both values can cause false positives but never false
negatives. Tokens frequent enough to skew a shard are excluded from the shuffle and broadcast instead.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tonesieve.llm.arrays import find, pack_binary, find_runs, unpack_binary
from tonesieve.llm.runtime import repartition_by_shard, map_groups, map_texts
from tonesieve.llm.sampling import collect_most_frequent
from tonesieve.sources.tables import scratch_table

ENTRIES_PER_SHARD = 2_000_000
# A token is common if it reaches the minimum count in a sample. At 32 bytes each, at most 32 MB are broadcast.
COMMON_SAMPLE_SHARE = 1 / 64
MIN_SAMPLE_COUNT = 4
MAX_COMMON_TOKENS = 1 << 20
# Extra holder hash bits, beyond those needed to count the texts, to keep collisions rare.
SPARE_HOLDER_BITS = 8

# Returns the tokens of a batch of texts, deduplicated per text, and the row index of each token.
Tokeniser = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_SIEVE_BITS = 22


class CommonTokens(NamedTuple):
    """Sorted tokens, each with the count, minimum hash and hash digest of the sampled texts containing it."""

    tokens: np.ndarray
    n_holders: np.ndarray
    first_holder: np.ndarray
    signature: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index among the common tokens, or -1. A bitmap prefilter avoids most searches."""
        bitmap = np.zeros(1 << _SIEVE_BITS, bool)
        bitmap[self.tokens >> 64 - _SIEVE_BITS] = True
        candidates = np.flatnonzero(bitmap[(tokens >> 64 - _SIEVE_BITS).view(np.int64)])
        positions = np.full(len(tokens), -1)
        positions[candidates] = find(self.tokens, tokens[candidates])
        return positions


class SharedEntries(NamedTuple):
    """A shard's entries for tokens that occur more than once, sorted by key and holder."""

    keys: np.ndarray
    holders: np.ndarray


def find_common_tokens(
    docs: DataFrame, tokenise: Tokeniser, sample_fraction: float
) -> Broadcast:
    """Broadcast the ``CommonTokens`` of the ``text`` column. Sampling affects work distribution, never results."""

    def explode_tokens(batch: pa.RecordBatch) -> list:
        tokens, row_indices = tokenise(batch["text"])
        return [tokens.view(np.int64), batch["holder"].take(row_indices)]

    sample = (
        docs.select("text")
        .sample(sample_fraction, seed=0)
        .withColumn("holder", xxhash64("text"))
    )
    signature = xxhash64(F.min("holder"), bit_xor("holder"))
    counts = (
        map_texts(sample, explode_tokens, "token long, holder long")
        .groupBy("token")
        .agg(
            count("*").alias("n"),
            F.min("holder").alias("first"),
            signature.alias("signature"),
        )
        .filter(col("n") >= MIN_SAMPLE_COUNT)
    )
    with scratch_table(counts, "common-tokens") as stored_df:
        most_frequent = collect_most_frequent(stored_df, col("n"), MAX_COMMON_TOKENS)
    tokens, *token_stats = (column.to_numpy() for column in most_frequent.columns)
    order = np.argsort(tokens.view(np.uint64))
    common = CommonTokens(
        tokens.view(np.uint64)[order], *(column[order] for column in token_stats)
    )
    return docs.sparkSession.sparkContext.broadcast(common)


@dataclass(frozen=True)
class Exchange:
    """Bit-packing and sharding layout for the token shuffle."""

    holder_bits: int
    n_shards: int

    @classmethod
    def sized_for(cls, n_texts: int, n_tokens: int) -> "Exchange":
        """Choose a layout for a corpus of the given size."""
        n_shards = max(math.ceil(n_tokens / ENTRIES_PER_SHARD), 1)
        return cls(max(n_texts, n_shards).bit_length() + SPARE_HOLDER_BITS, n_shards)

    def holder(self, text_hash: Column) -> Column:
        """Truncate a text's ``xxhash64`` to its holder hash."""
        return text_hash.bitwiseAND((1 << self.holder_bits) - 1)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's key: its high bits combined with its shard id."""
        return tokens >> self.holder_bits << self.holder_bits | tokens % self.n_shards

    def map_shared(
        self,
        docs: DataFrame,
        tokenise: Tokeniser,
        common: Broadcast,
        kernel: Callable[[SharedEntries], Sequence],
        schema: str,
    ) -> DataFrame:
        """Shard the ``text`` tokens that are not in ``common``, and apply a kernel to each shard's shared entries."""
        holder_mask = np.uint64((1 << self.holder_bits) - 1)

        def pack_entries(batch: pa.RecordBatch) -> list:
            tokens, row_indices = tokenise(batch["text"])
            is_rare = common.value.find(tokens) < 0
            entries = (
                tokens & ~holder_mask
                | batch["holder"].to_numpy().view(np.uint64)[row_indices]
            )[is_rare]
            shard_ids = (tokens[is_rare] % self.n_shards).astype(
                np.min_scalar_type(self.n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            starts, lengths = find_runs(shard_ids[order])
            return [
                shard_ids[order[starts]].astype(np.int32),
                pack_binary(entries[order], lengths),
            ]

        def process_shard(shard: pa.Table) -> Sequence:
            entries = np.sort(unpack_binary(shard["entries"], np.uint64)[0])
            same_key_as_next = entries[1:] ^ entries[:-1] <= holder_mask
            entries = entries[
                np.append(same_key_as_next, False) | np.append(False, same_key_as_next)
            ]
            keys = entries & ~holder_mask | np.uint64(shard["shard"][0].as_py())
            return kernel(SharedEntries(keys, (entries & holder_mask).view(np.int64)))

        texts = docs.select("text", self.holder(xxhash64("text")).alias("holder"))
        sharded_df = repartition_by_shard(
            map_texts(texts, pack_entries, "shard int, entries binary"),
            "shard",
            self.n_shards,
        )
        return map_groups([sharded_df], ["shard"], process_shard, schema)
