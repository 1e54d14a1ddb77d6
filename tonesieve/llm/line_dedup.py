"""Cross-document line deduplication using a sharded minimal perfect hash.

Counting shuffles only line hashes. Each index shard consists of a perfect hash function over its distinct
hashes and three flat arrays, about 20 bytes per line. Document lines are looked up in those arrays.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from tonesieve.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tonesieve.llm.perfect_hash import PerfectHash
from tonesieve.llm.runtime import (
    broadcast_if_small,
    make_kernel_udf,
    content_key,
    map_groups,
    map_texts,
    with_struct_fields,
    with_lookup_fields,
)
from tonesieve.sources.tables import materialise, scratch_table

LINES_PER_SHARD = 250_000
PROBES_PER_TASK = 1_000_000
# An index of this many lines takes about 64 MB.
MAX_BROADCAST_LINES = 3_000_000

_SHARD_SCHEMA = (
    "shard long, n_lines long, n_occurrences long, "
    "level_sizes binary, bits binary, fingerprints binary, counts binary, keepers binary"
)
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """A materialised table with one row per shard, and the metadata needed to probe it."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_length: int
    min_count: int


class _Shard(NamedTuple):
    """An index shard. Each slot holds a line's fingerprint (half its hash), document count and largest ``doc_id``."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def read(cls, row: Mapping) -> "_Shard":
        return cls(
            PerfectHash(
                np.frombuffer(row["level_sizes"], np.int64),
                np.frombuffer(row["bits"], np.uint64),
            ),
            np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["counts"], np.uint32),
            np.frombuffer(row["keepers"], np.int64),
        )

    def drops(self, hashes: np.ndarray, doc_ids: pa.Array, min_docs: int) -> np.ndarray:
        """Return a mask of the lines to drop from their documents."""
        slots = self.perfect_hash.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        kept_in_other_doc = np.asarray(
            pc.not_equal(doc_ids, self.keepers[slots]).fill_null(True)
        )
        return is_indexed & (self.counts[slots] >= min_docs) & kept_in_other_doc


class _Lines:
    """The flattened lines of a batch of texts."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.fill_null(""), "\n")
        self.texts = texts
        self.lines = line_lists.flatten()
        self.per_text = line_lists.value_lengths().to_numpy()
        self.rows, self.starts = lengths_to_parent_indices(
            self.per_text
        ), lengths_to_offsets(self.per_text)

    def hashed(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and 128-bit hashes of normalised lines with at least ``min_length`` code points."""
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        key_bytes = (
            keys.take(positions).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return positions, np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, key_bytes)), np.uint64
        ).reshape(-1, 2)

    def without(self, positions: np.ndarray) -> list:
        """Return the result columns with the lines at ``positions`` removed."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[positions] = False
        n_dropped = np.bincount(self.rows[positions], minlength=len(self.texts))
        deduplicated_texts = pc.binary_join(
            to_list_array(self.lines.filter(keep_mask), self.per_text - n_dropped), "\n"
        )
        return [
            pc.if_else(self.texts.is_valid(), deduplicated_texts, None),
            self.per_text,
            n_dropped,
        ]


def build_line_index(
    docs: DataFrame,
    min_length: int = 40,
    min_count: int = 2,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Compute each line's document frequency and index the lines found in at least ``min_count`` documents.

    A line's key is the line with ASCII whitespace stripped and A-Z lower-cased; keys of fewer than
    ``min_length`` code points are ignored. Documents are identified by ``doc_id``, so rows with the same id count
    once and rows with a null id are not counted. Most lines occur only once and need no slot in the index.
    """

    def hash_lines(batch: pa.RecordBatch) -> list:
        lines = _Lines(batch["text"])
        positions, hashes = lines.hashed(min_length)
        return [batch["doc_id"].take(lines.rows[positions]), *hashes.view(np.int64).T]

    counts = (
        map_texts(
            docs.select("doc_id", "text"),
            hash_lines,
            "doc_id long, high long, low long",
        )
        .groupBy("high", "low")
        .agg(
            count_distinct("doc_id").alias("n_docs"),
            count("*").alias("n_occurrences"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("n_docs") >= max(min_count, 1))
    )
    with scratch_table(counts, "line-counts") as stored_counts:
        n_lines = stored_counts.count()
        n_shards = max(math.ceil(n_lines / lines_per_shard), 1)
        sharded_counts = stored_counts.withColumn("shard", pmod("high", lit(n_shards)))
        shards = materialise(
            map_groups([sharded_counts], ["shard"], _build_shard, _SHARD_SCHEMA),
            "line-index",
        )
    return LineIndex(shards, n_shards, n_lines, min_length, min_count)


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = 5,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from ``text``, except in the one with the largest id.

    Adds ``n_lines`` (the original line count) and ``n_dropped``, overwriting columns with those names; other
    columns pass through. A null or empty text counts as one empty line and is left unchanged. Rows with a null
    id lose all common lines, and duplicate rows get the same result.

    An index of up to ``max_broadcast_lines`` lines is broadcast, and no text is shuffled. For larger indexes,
    probes are shuffled to the shards and the line numbers to drop are joined back to the documents.
    """
    if min_docs < index.min_count:
        raise ValueError(
            f"The index lacks the lines of fewer than {index.min_count} documents."
        )
    if index.n_lines > max_broadcast_lines:
        return _probe_remote_shards(docs, index, min_docs)
    rows = index.shards.toArrow().to_pylist()
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        {row["shard"]: _Shard.read(row) for row in rows}
    )
    n_shards = index.n_shards
    min_length = index.min_length

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        lines = _Lines(batch["text"])
        positions, hashes = lines.hashed(min_length)
        doc_ids = batch["doc_id"].take(lines.rows[positions])
        shard_ids = hashes[:, 0].view(np.int64) % n_shards
        drop_mask = np.zeros(len(positions), bool)
        for shard_id, shard in broadcast_shards.value.items():
            probe_indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[probe_indices] = shard.drops(
                hashes[probe_indices], doc_ids.take(probe_indices), min_docs
            )
        return lines.without(positions[drop_mask])

    drop_lines_udf = make_kernel_udf(
        docs.sparkSession, deduplicate_batch, _RESULT_SCHEMA
    )
    return with_struct_fields(
        docs, drop_lines_udf(text=col("text"), doc_id=col("doc_id"))
    )


def _build_shard(counts: pa.Table) -> list:
    hashes = _extract_hashes(counts)
    perfect_hash = PerfectHash.of(hashes)
    order = np.argsort(perfect_hash.slots(hashes))
    n_docs = np.minimum(counts["n_docs"].to_numpy(), np.iinfo(np.uint32).max).astype(
        np.uint32
    )
    arrays = [
        *perfect_hash,
        hashes[order, 1],
        n_docs[order],
        counts["keeper"].to_numpy()[order],
    ]
    sizes = [len(counts), pc.sum(counts["n_occurrences"]).as_py()]
    return [
        counts["shard"][:1],
        *([size] for size in sizes),
        *([array.tobytes()] for array in arrays),
    ]


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _probe_remote_shards(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Probe an index of any size, replicating each shard in proportion to its estimated probe count."""
    key = content_key(col("doc_id"), col("text"))
    n_probes = docs.agg(F.sum(regexp_count("text", lit("\n")) + 1)).first()[0] or 0
    n_replicas = ceil(
        (col("n_occurrences") + n_probes / index.n_shards) / PROBES_PER_TASK
    )
    replicas = index.shards.withColumn(
        "replica", explode(sequence(lit(0), n_replicas - 1))
    )
    probes = (
        map_texts(
            docs.select(key.alias("key"), "doc_id", "text"),
            partial(_make_probes, min_length=index.min_length),
            "key struct<high: long, low: long>, doc_id long, line long, high long, low long",
        )
        .withColumn("shard", pmod("high", lit(index.n_shards)))
        .join(
            broadcast_if_small(
                index.shards.select("shard", n_replicas.alias("n_replicas"))
            ),
            "shard",
        )
        .withColumn("replica", pmod(xxhash64("key", "line"), "n_replicas"))
    )
    probe_shard = partial(_answer_probes, min_docs=min_docs)
    hits = map_groups(
        [probes, replicas],
        ["shard", "replica"],
        probe_shard,
        probes.select("key", "line").schema.toDDL(),
    )
    lines_to_drop = hits.groupBy("key").agg(collect_set("line").alias("lines"))
    drop_lines_udf = make_kernel_udf(
        docs.sparkSession, _drop_listed_lines, _RESULT_SCHEMA
    )
    return with_lookup_fields(
        docs,
        key,
        lines_to_drop,
        lambda matched: drop_lines_udf(text=col("text"), lines=matched["lines"]),
    )


def _make_probes(batch: pa.RecordBatch, min_length: int) -> list:
    lines = _Lines(batch["text"])
    positions, hashes = lines.hashed(min_length)
    row_indices = lines.rows[positions]
    doc_columns = batch.select(["key", "doc_id"]).take(row_indices).columns
    return [
        *doc_columns,
        positions - lines.starts[row_indices],
        *hashes.view(np.int64).T,
    ]


def _answer_probes(probes: pa.Table, replica: pa.Table, min_docs: int) -> list:
    drop_mask = _Shard.read(replica.to_pylist()[0]).drops(
        _extract_hashes(probes), probes["doc_id"], min_docs
    )
    return probes.select(["key", "line"]).filter(drop_mask).columns


def _drop_listed_lines(batch: pa.RecordBatch) -> list:
    lines = _Lines(batch["text"])
    lines_to_drop = batch["lines"]
    row_indices = lengths_to_parent_indices(
        lines_to_drop.value_lengths().fill_null(0).to_numpy()
    )
    return lines.without(lines.starts[row_indices] + lines_to_drop.flatten().to_numpy())
