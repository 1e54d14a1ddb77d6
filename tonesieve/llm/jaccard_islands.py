"""Partition distinct texts into candidate groups by prefix filtering, so that no link crosses groups.

Unrelated texts share no shingles, so they are all at Jaccard distance 1 from each other and from any pivot,
and pivots cannot separate them. The metric join therefore starts from candidate groups (the ``island`` column).
With shingles in a global order, rarest first, two sets with 80% similarity must share a shingle in their
prefixes: the positions at which at least 80% of the set remains. Texts that share a prefix shingle are assigned
to the same group. This stage does not generate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tonesieve.llm.arrays import (
    mark_run_starts,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from tonesieve.llm.components import connected_components
from tonesieve.llm.runtime import Store, broadcast_if_small, content_key, map_texts
from tonesieve.llm.shared_tokens import (
    Exchange,
    SharedEntries,
    Tokeniser,
    find_common_tokens,
)
from tonesieve.llm.shingle_sets import ShingleSets

# Shingles that occur in the same texts (``holder`` ids) are adjacent in the global order, so only their count
# is needed. ``signature`` is a hash of those ids, and ``commonness`` is their count, the document frequency.
_RANK_SCHEMA = "commonness long, signature long"
_COMMON_RANK_OFFSET = 1 << 62


def find_candidate_groups(
    docs: DataFrame, n_words: int, percent: int, sample_fraction: float, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all nodes, one per distinct non-blank text, and the subset whose ``island`` has multiple nodes.

    Each node has ``key`` (the ``content_key`` of its text), ``node`` (a numeric id), ``n_shingles``,
    ``copies`` (the number of rows with that text) and ``first_id`` (their smallest ``doc_id``).
    """
    tokenise = partial(_shingles_with_rows, n_words=n_words)
    common = find_common_tokens(docs, tokenise, sample_fraction)
    nodes = store(_build_nodes(docs, tokenise, common, percent))
    n_texts, n_shingles = nodes.agg(
        count("*"), F.sum(col("n_shingles") * col("copies"))
    ).first()
    exchange = Exchange.sized_for(n_texts, n_shingles or 0)
    nodes = nodes.withColumn("holder", exchange.holder(col("text_hash")))

    ranked = exchange.map_shared(
        docs, tokenise, common, _rank_shared, f"holder long, {_RANK_SCHEMA}"
    )
    shingle_counts = ranked.groupBy(ranked.columns).agg(count("*").alias("n"))
    prefixes = store(
        _select_prefix_signatures(shingle_counts, nodes).union(
            nodes.select("holder", explode("early_common"))
        )
    )
    representatives = store(
        prefixes.groupBy("signature").agg(F.min("holder").alias("hub"))
    )
    edges = prefixes.join(broadcast_if_small(representatives), "signature").select(
        "holder", "hub"
    )
    components = connected_components(edges, store).toDF("holder", "island")

    nodes = nodes.drop("text_hash", "n_needed", "n_common", "early_common")
    assigned = nodes.join(broadcast_if_small(components), "holder", "left")
    assigned = assigned.withColumn("island", coalesce("island", "holder"))
    multi_node_groups = store(
        assigned.groupBy("island").count().filter(col("count") > 1)
    )
    return nodes, store(
        assigned.join(broadcast_if_small(multi_node_groups), "island", "left_semi")
    )


def _shingles_with_rows(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    sets = ShingleSets.of(texts, n_words)
    return sets.shingles, lengths_to_parent_indices(sets.sizes)


def _build_nodes(
    docs: DataFrame, tokenise: Tokeniser, common: Broadcast, percent: int
) -> DataFrame:
    """Build nodes with their minimum overlap for a link (``n_needed``) and common shingle count (``n_common``).

    Common shingles sort last, so each task can determine locally which of their signatures are in the
    prefix (``early_common``).
    """

    def compute_shingle_stats(batch: pa.RecordBatch) -> list:
        shingles, rows = tokenise(batch["text"])
        sizes = np.bincount(rows, minlength=len(batch))
        common_indices = common.value.find(shingles)
        min_overlap = -(-sizes * percent // 100)
        rows = rows[common_indices >= 0]
        common_indices = common_indices[common_indices >= 0]
        n_common = np.bincount(rows, minlength=len(batch))
        signatures = common.value.signature[common_indices]
        by_frequency_desc = np.lexsort(
            [signatures, -common.value.n_holders[common_indices], rows]
        )
        prefix_indices = by_frequency_desc[
            concat_ranges(np.ones_like(n_common), n_common) >= min_overlap[rows]
        ]
        prefix_indices = prefix_indices[
            mark_run_starts(rows[prefix_indices], signatures[prefix_indices])
        ]
        prefix_signatures = to_list_array(
            signatures[prefix_indices],
            np.bincount(rows[prefix_indices], minlength=len(batch)),
        )
        return [
            *batch.drop_columns("text").columns,
            sizes,
            min_overlap,
            n_common,
            prefix_signatures,
        ]

    texts = docs.select(
        content_key(col("text")).alias("key"), xxhash64("text"), "doc_id", "text"
    )
    schema = (
        "key struct<high: long, low: long>, text_hash long, doc_id long, "
        "n_shingles long, n_needed long, n_common long, early_common array<long>"
    )
    shingle_stats = map_texts(texts, compute_shingle_stats, schema).filter(
        col("n_shingles") > 0
    )
    return (
        shingle_stats.groupBy(shingle_stats.drop("doc_id").columns)
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _rank_shared(shared: SharedEntries) -> list[np.ndarray]:
    """Return the holder id and global sort key of each entry whose shingle has a document frequency above 1."""
    starts, lengths = find_runs(shared.keys)
    is_new_holder = mark_run_starts(shared.keys, shared.holders)
    doc_frequency = np.repeat(
        np.add.reduceat(is_new_holder, starts, dtype=np.int64), lengths
    )
    signatures = np.repeat(
        np.add.reduceat(mix64(shared.holders) * is_new_holder, starts), lengths
    )
    shared_indices = np.flatnonzero(doc_frequency > 1)
    by_holder = shared_indices[np.argsort(shared.holders[shared_indices])]
    return [
        column[by_holder]
        for column in (shared.holders, doc_frequency, signatures.view(np.int64))
    ]


def _select_prefix_signatures(shingle_counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the prefix of each ``holder``: every ``signature`` at which enough shingles remain for a link.

    A text's counts include its duplicates and any other text whose holder id collides with its own.
    Duplicates are accounted for, and collisions can only lengthen the prefix.
    """
    overlap_thresholds = nodes.select(
        "holder",
        lit(_COMMON_RANK_OFFSET).alias("commonness"),
        (col("n_common") * col("copies")).alias("n"),
        (col("n_needed") * col("copies")).alias("needed"),
    )
    holder_window = Window.partitionBy("holder")
    suffix_size = F.sum("n").over(
        holder_window.orderBy(desc("commonness"), "signature")
    )
    return (
        shingle_counts.unionByName(overlap_thresholds, allowMissingColumns=True)
        .repartition("holder")
        .groupBy("holder", "commonness", "signature")
        .agg(F.sum("n").alias("n"), F.min("needed").alias("needed"))
        .withColumn("is_early", suffix_size >= F.min("needed").over(holder_window))
        .filter(col("is_early") & col("signature").isNotNull())
        .select("holder", "signature")
    )
