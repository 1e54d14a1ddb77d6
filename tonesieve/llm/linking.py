"""Shared helpers for near-duplicate detection: pairwise comparison in regions of any size, and link aggregation.

A *node* represents all ``copies`` of one value. A *region* is a group of candidate nodes. A *core* is a set
of nodes so close to one centre that they are all linked without comparison. Links are never materialised as rows:
each task emits *link results*, which give each of its nodes' local link count and a ``root`` node
in the same connected component.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tonesieve.llm.arrays import mark_run_starts
from tonesieve.llm.components import connected_components, local_connected_components
from tonesieve.llm.runtime import Store, broadcast_if_small, map_partitions

LINK_RESULT_SCHEMA = "node long, n_links long, root long"
# Number of low bits of the ``sides`` bitmask reserved for tiling. Nodes whose masks overlap are not compared.
TILE_BITS = 2


def assign_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Add ``tile``, so that any two members of a ``region`` are compared in exactly one tile of bounded size.

    A member's ``load`` is the fraction of a block it occupies. A region larger than two blocks is split into
    blocks, and each pair of blocks forms a tile. The region's largest core gets dedicated blocks that are not
    paired with each other, so the cost of a large near-duplicate cluster stays linear in its size.
    """
    loads = members.groupBy("region", "core").agg(F.sum("load").alias("load"))
    largest_core = F.max(when(col("core").isNotNull(), struct("load", "core")))
    core_load = coalesce("largest.load", lit(0.0))
    layout = (
        loads.groupBy("region")
        .agg(F.sum("load").alias("total"), largest_core.alias("largest"))
        .filter(col("total") > 2)
        .select(
            "region",
            col("largest.core").alias("main_core"),
            ceil(core_load).alias("n_core_blocks"),
            ceil(col("total") - core_load).alias("n_open_blocks"),
        )
    )
    n_open_blocks = coalesce("n_open_blocks", lit(1))
    n_core_blocks = coalesce("n_core_blocks", lit(0))
    in_main_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    block = when(
        in_main_core, n_open_blocks + pmod(node_hash, n_core_blocks)
    ).otherwise(pmod(node_hash, n_open_blocks))
    n_partners = when(in_main_core, n_open_blocks).otherwise(
        n_open_blocks + n_core_blocks
    )
    partner_block = col("partner")
    side = when(block < partner_block, 1).when(block > partner_block, 2).otherwise(0)
    return (
        members.join(broadcast_if_small(store(layout)), "region", "left")
        .withColumn(
            "partner", explode(when(n_partners > 0, sequence(lit(0), n_partners - 1)))
        )
        .withColumn("sides", col("sides").bitwiseOR(side))
        .select(
            *members.columns,
            xxhash64(
                "region", least(block, partner_block), greatest(block, partner_block)
            ).alias("tile"),
        )
        .drop("region", "load")
    )


def map_tiles(
    tiles: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply a kernel to batches of about ``batch_size`` rows, never splitting a tile across batches."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_starts = np.flatnonzero(mark_run_starts(batch["tile"].to_numpy()))
            boundaries = tile_starts[mark_run_starts(tile_starts // batch_size)]
            yield from (
                kernel(batch[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            )
            pending = [batch[start:] for start in boundaries[-1:]]
        yield from map(kernel, pending)

    return map_partitions(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        process_partition,
        schema,
    )


def pairs_to_compare(tiles: pa.RecordBatch) -> np.ndarray:
    """Return an upper-triangular mask of the row pairs to compare in these tiles."""
    tile_ids = tiles["tile"].to_numpy()
    sides = tiles["sides"].to_numpy()
    pair_mask = np.triu(
        (tile_ids[:, None] == tile_ids) & (sides[:, None] & sides == 0), 1
    )
    core_rows = np.flatnonzero(tiles["core"].is_valid().to_numpy(zero_copy_only=False))
    cores = tiles["core"].drop_null().to_numpy()
    pair_mask[np.ix_(core_rows, core_rows)] &= cores[:, None] != cores
    return pair_mask


def build_link_results(
    tiles: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Build link results from the linked row pairs given by ``left`` and ``right``."""
    nodes = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    n_rows = len(tiles)
    n_links = (
        np.bincount(left, copies[right], n_rows)
        + np.bincount(right, copies[left], n_rows)
    ).astype(np.int64)
    return [
        column[n_links > 0]
        for column in (
            nodes,
            n_links,
            nodes[local_connected_components(left, right, n_rows)],
        )
    ]


def build_core_link_results(members: DataFrame, store: Store) -> DataFrame:
    """Build link results for the links within each core. Expects one row per node."""
    core_members = members.select("node", "copies", "core").dropna()
    cores = store(
        core_members.groupBy("core").agg(
            F.sum("copies").alias("size"), F.min("node").alias("root")
        )
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return core_members.join(broadcast_if_small(cores), "core").select(
        "node", n_links, "root"
    )


def aggregate_link_results(
    nodes: DataFrame, link_results: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links``, including exact duplicates, and ``component_id``, the component's smallest ``first_id``.

    ``leads`` flags the node with that id. Ties are broken by the smallest ``key``.
    """
    link_results = store(link_results)
    components = connected_components(link_results.select("node", "root"), store)
    counts_and_components = link_results.drop("root").unionByName(
        components, allowMissingColumns=True
    )
    node_stats = counts_and_components.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        coalesce(F.min("component"), "node").alias("component"),
    )
    joined = nodes.join(broadcast_if_small(store(node_stats)), "node", "left")
    sort_key = struct(col("first_id").isNull().alias("has_no_id"), "first_id", "key")
    leaders = (
        joined.dropna(subset="component")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    return joined.join(broadcast_if_small(store(leaders)), "component", "left").select(
        *nodes.columns,
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("leader.first_id", "first_id").alias("component_id"),
        coalesce(col("leader.key") == col("key"), lit(True)).alias("leads"),
    )
