"""An exact metric-space self-join on the Jaccard similarity of word shingles.

Each candidate group is an initial region. Pivots partition a region into Voronoi regions, and texts near a
boundary are replicated to the neighbouring region using triangle inequality bounds. Partitioning is recursive:
it runs on the cluster while a region is too large for one task, then within the task. Pairs in the leaf
regions are compared exactly.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tonesieve.llm.arrays import pack_binary, unpack_binary
from tonesieve.llm.bloom import join_with_bloom_filter
from tonesieve.llm.jaccard_islands import find_candidate_groups
from tonesieve.llm.linking import (
    LINK_RESULT_SCHEMA,
    TILE_BITS,
    build_core_link_results,
    assign_tiles,
    map_tiles,
    pairs_to_compare,
    build_link_results,
    aggregate_link_results,
)
from tonesieve.llm.runtime import (
    Store,
    broadcast_if_small,
    content_key,
    map_groups,
    map_texts,
    isolate_passthrough_columns,
    with_lookup_fields,
    workspace,
)
from tonesieve.llm.shared_tokens import COMMON_SAMPLE_SHARE
from tonesieve.llm.shingle_sets import (
    PIVOT_SAMPLE,
    ShingleSets,
    choose_pivots,
    join_recursively,
    voronoi_regions,
)
from tonesieve.operators.grouping import top_n_per_group
from tonesieve.sources.tables import materialise

BLOCK_SHINGLES = 1_000_000
# A region is split again only if it has at most this fraction of its parent's load. Otherwise its texts are
# too similar or too dissimilar for pivots to separate, and it is compared tile by tile.
MAX_REMAINING_SHARE = 0.75
# Each level uses one bit of ``sides`` to flag replicated rows, since a pair of them is compared elsewhere.
MAX_LEVELS = 63 - TILE_BITS

_MEMBER_SCHEMA = "node long, copies long, load double, region long, sides long, core long, shingles binary"


def find_similar_texts(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    block_texts: int = 512,
    sample_share: float = COMMON_SAMPLE_SHARE,
) -> DataFrame:
    """Link texts whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns a materialised table with one narrow row per distinct non-blank ``text``, for use with
    ``with_components`` and ``deduplicate_by_component``. A-Z are lower-cased, and a text with fewer than
    ``n_words`` words is a single shingle. No link is missed: ``block_texts`` and ``sample_share`` only
    affect how the work is distributed.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    with workspace(docs.sparkSession, "jaccard-join") as store:
        nodes, candidates = find_candidate_groups(
            docs, n_words, percent, sample_share, store
        )
        members = _split_large_regions(
            store(_fetch_shingle_sets(docs, candidates, n_words, block_texts)),
            percent,
            store,
        )
        tile_results = map_tiles(
            assign_tiles(members, store),
            partial(_join_tile, percent=percent),
            LINK_RESULT_SCHEMA,
            1,
        )
        results = tile_results.unionByName(
            build_core_link_results(members.filter(col("sides") == 0), store)
        )
        return materialise(
            aggregate_link_results(nodes.drop("holder"), results, store), "text-links"
        )


def with_components(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (direct link count) and ``component_id`` (smallest id in the component).

    Null or blank texts have no links. Each row is looked up by its text, so duplicate rows link to each other.
    A row with a null id never supplies a ``component_id``. Other columns pass through unless an output column
    replaces them.
    """

    def build_output_fields(match: Column) -> Column:
        return struct(
            coalesce(match["n_shingles"], lit(0)).alias("n_shingles"),
            coalesce(match["n_links"], lit(0)).alias("n_links"),
            coalesce(match["component_id"], "doc_id").alias("component_id"),
        )

    lookup = broadcast_if_small(
        links.select("key", "copies", "n_shingles", "n_links", "component_id")
    )
    return with_lookup_fields(
        docs, content_key(col("text")), lookup, build_output_fields, "copies"
    )


def deduplicate_by_component(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each connected component, breaking ties deterministically.

    All unlinked rows are kept, including those with null or blank text. The columns are unchanged.
    """

    def build_dedup_fields(match: Column) -> Column:
        # An equality predicate would become a join key and stop the two branches below from sharing a shuffle.
        is_first = coalesce(
            col("doc_id") <= match["first_id"], match["first_id"].isNull()
        )
        return struct(
            match["key"].alias("key"), (match["leads"] & is_first).alias("leads")
        )

    rows, restore_columns = isolate_passthrough_columns(docs, "doc_id", "text")
    lookup = broadcast_if_small(
        links.filter(col("n_links") > 0).select("key", "copies", "first_id", "leads")
    )
    flagged = with_lookup_fields(
        rows, content_key(col("text")), lookup, build_dedup_fields, "copies"
    )
    representatives = top_n_per_group(
        flagged.filter("leads"),
        ["key"],
        [xxhash64(struct(*rows.columns).cast("string"))],
        1,
        "rank",
    )
    return restore_columns(flagged.filter(col("key").isNull())).union(
        restore_columns(representatives)
    )


def _fetch_shingle_sets(
    docs: DataFrame, candidates: DataFrame, n_words: int, block_texts: int
) -> DataFrame:
    """Return one row per candidate node with its shingle set, using its ``island`` as the initial region.

    The join key combines the content key and document id so that duplicate texts spread across partitions.
    """

    def add_shingles(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], n_words)
        return [
            *batch.drop_columns("text").columns,
            pack_binary(sets.shingles, sets.sizes),
        ]

    def build_join_key(key: Column, id_column: str) -> Column:
        return struct(key.alias("key"), col(id_column).cast("long").alias("doc_id"))

    keyed_docs = docs.select(
        build_join_key(content_key(col("text")), "doc_id").alias("origin"), "text"
    )
    keyed_candidates = candidates.withColumn(
        "origin", build_join_key(col("key"), "first_id")
    )
    load = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / block_texts))
    texts = (
        join_with_bloom_filter(keyed_docs, keyed_candidates, "origin")
        .dropDuplicates(["node"])
        .withColumns(
            {"load": load, "sides": lit(0).cast("long"), "core": lit(None).cast("long")}
        )
        .select("node", "copies", "load", "island", "sides", "core", "text")
    )
    return map_texts(texts, add_shingles, _MEMBER_SCHEMA)


def _split_large_regions(members: DataFrame, percent: int, store: Store) -> DataFrame:
    """Partition regions that are too large for one tile into Voronoi regions, one level at a time."""
    leaf_members = []
    members = members.withColumn("parent_load", lit(float("inf")))
    for level in range(MAX_LEVELS):
        total_load = col("total")
        region_loads = members.groupBy("region", "parent_load").agg(
            F.sum("load").alias("total")
        )
        oversized = region_loads.filter(
            (total_load > 2) & (total_load <= MAX_REMAINING_SHARE * col("parent_load"))
        )
        oversized = store(
            oversized.select("region", "total", ceil(total_load).alias("n_parts"))
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        leaf_members.append(members.join(oversized, "region", "left_anti"))
        members = store(
            _split_regions(members.join(oversized, "region"), percent, level, store)
        )
    return reduce(DataFrame.unionByName, [*leaf_members, members]).drop("parent_load")


def _split_regions(
    members: DataFrame, percent: int, level: int, store: Store
) -> DataFrame:
    """Choose pivots from a sample of each region and assign its members to them in ``n_parts`` tasks."""
    node_hash = xxhash64("node", lit(level))
    sample_ids = store(
        top_n_per_group(
            members.select("region", "node"),
            ["region"],
            [node_hash],
            PIVOT_SAMPLE,
            "rank",
        )
    )
    sample = members.join(broadcast_if_small(sample_ids), ["region", "node"])
    pivots = map_groups(
        [sample],
        ["region"],
        _choose_region_pivots,
        "region long, n_parts long, shingles array<binary>",
    )
    pivot_replicas = pivots.withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    salted_members = members.withColumn("part", pmod(node_hash, "n_parts"))
    assign = partial(_assign_regions, radius=1 - percent / 100)
    schema = (
        f"{_MEMBER_SCHEMA}, parent_load double, pivot long, home long, in_core boolean"
    )
    assigned = map_groups(
        [salted_members, pivot_replicas], ["region", "part"], assign, schema
    )
    is_replicated = col("pivot") != col("home")
    return assigned.withColumns(
        {
            "region": xxhash64("region", "pivot"),
            "sides": col("sides")
            + shiftleft(is_replicated.cast("long"), TILE_BITS + level),
            # Cores are fixed at the first level, where each node still belongs to exactly one region.
            "core": (
                col("core")
                if level
                else when(col("in_core"), xxhash64("region", "home"))
            ),
        }
    ).drop("pivot", "home", "in_core")


def _unpack_shingle_sets(shingles: pa.Array) -> ShingleSets:
    return ShingleSets(*unpack_binary(shingles, np.uint64))


def _choose_region_pivots(sample: pa.Table) -> list:
    pivots = choose_pivots(_unpack_shingle_sets(sample.sort_by("rank")["shingles"]))
    return [
        sample["region"][:1],
        sample["n_parts"][:1],
        [pack_binary(pivots.shingles, pivots.sizes).to_pylist()],
    ]


def _assign_regions(part: pa.Table, replica: pa.Table, radius: float) -> list:
    regions = voronoi_regions(
        _unpack_shingle_sets(part["shingles"]),
        _unpack_shingle_sets(replica["shingles"][0].values),
        radius,
    )
    row_indices, pivot_indices = np.nonzero(regions.member)
    members = part.select(
        ["node", "copies", "load", "region", "sides", "core", "shingles", "total"]
    ).take(row_indices)
    return [
        *members.columns,
        pivot_indices,
        regions.home[row_indices],
        regions.in_core[row_indices],
    ]


def _join_tile(tile: pa.RecordBatch, percent: int) -> list[np.ndarray]:
    pair_mask = pairs_to_compare(tile)
    link_mask = (
        pair_mask & join_recursively(_unpack_shingle_sets(tile["shingles"]), percent)
        if pair_mask.any()
        else pair_mask
    )
    return build_link_results(tile, *np.nonzero(link_mask))
