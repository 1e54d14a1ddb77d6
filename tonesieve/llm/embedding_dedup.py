"""Near-duplicate detection for embeddings, using learned binary codes in multi-index Hamming tables.

Codes that collide in a bucket are filtered by Hamming distance to produce candidate pairs. Only vectors in a
candidate pair are then shuffled to that bucket and reranked by exact cosine similarity.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tonesieve.llm.arrays import to_list_array, lengths_to_parent_indices, concat_ranges
from tonesieve.llm.binary_codes import learn_coder
from tonesieve.llm.linking import (
    LINK_RESULT_SCHEMA,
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
    make_kernel_udf,
    content_key,
    with_struct_fields,
    with_lookup_fields,
    workspace,
)
from tonesieve.llm.sampling import sample_distinct
from tonesieve.sources.tables import materialise

# Target number of vectors per bucket. Determines the key length, within the limits below.
BUCKET_VECTORS = 64
MIN_KEY_BITS, MAX_KEY_BITS = 8, 30
# Minimum size and maximum count of dense near-duplicate clusters in the sample. Each centroid defines a core.
MIN_CROWD, MAX_CROWDS = 8, 256
# Small buckets are batched into comparison matrices of about this many rows.
ROWS_PER_MATRIX = 256
PAIRS_PER_STEP = 1 << 16


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    sample_size: int = 2048,
    block_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Adds ``n_links`` (the number of directly linked rows), ``component_id`` (the smallest ``vec_id`` in the
    connected component) and ``kept`` (whether the row has that id). Codes are learned from ``sample_size``
    vectors and every row is indexed. A pair at the threshold is found with a probability of about ``recall``,
    which increases with similarity. Pairs below the threshold are never linked.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite element.
    Vectors of different dimensions never link. Duplicate rows link to each other. A row with a null id never
    supplies a ``component_id`` and is not kept. Other columns pass through unless an output column replaces them.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    key = content_key(
        coalesce(is_valid, lit(False)), col("label"), size(embedding), embedding
    )
    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy(
            key.alias("key"),
            xxhash64("label", size(embedding)).alias("group"),
            "embedding",
        )
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    with workspace(vectors.sparkSession, "embedding-dedup") as store:
        nodes = store(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        results = _find_links(
            nodes, store, min_cosine, recall, sample_size, block_vectors, seed
        )
        aggregated = aggregate_link_results(nodes, results, store).select(
            "key", "copies", "n_links", "component_id"
        )
        links = materialise(aggregated, "embedding-links")

    def build_output_fields(match: Column) -> Column:
        component_id = coalesce(match["component_id"], "vec_id").cast("long")
        return struct(
            coalesce(match["n_links"], lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        )

    return with_lookup_fields(
        vectors, key, broadcast_if_small(links), build_output_fields, "copies"
    )


def _find_links(
    nodes: DataFrame,
    store: Store,
    min_cosine: float,
    recall: float,
    sample_size: int,
    block_vectors: int,
    seed: int,
) -> DataFrame:
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select(
            "node", col("copies").alias("n_links"), col("node").alias("root")
        )
    sample = (
        sample_distinct(nodes, lit(0), col("embedding"), sample_size, seed)
        .toArrow()
        .sort_by("rank")
    )
    sample_vectors = sample["item"].combine_chunks()
    dim = int(np.bincount(sample_vectors.value_lengths()).argmax())
    unit_vectors = _to_unit_vectors(sample_vectors, dim)
    centroids, is_clustered = _find_dense_clusters(unit_vectors, min_cosine)
    key_bits = min(
        max(math.ceil(math.log2(n_nodes / BUCKET_VECTORS)), MIN_KEY_BITS), MAX_KEY_BITS
    )
    coder = learn_coder(
        np.vstack([unit_vectors[~is_clustered], centroids]),
        min_cosine,
        key_bits,
        recall,
        seed,
    )
    # Two vectors within half the threshold angle of a centroid are within the threshold angle of each other.
    core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def encode_batch(batch: pa.RecordBatch) -> list:
        batch_vectors = _to_unit_vectors(batch["embedding"], dim)
        nearest = np.column_stack(
            [np.full(len(batch_vectors), core_cosine), batch_vectors @ centroids.T]
        ).argmax(axis=1)
        outside_core = (nearest == 0) | (
            batch["embedding"].value_lengths().to_numpy() != dim
        )
        keys = coder.encode(batch_vectors)
        return [
            to_list_array(keys.ravel(), np.full(len(keys), coder.n_tables)),
            pa.array(nearest, mask=outside_core),
        ]

    encoding = make_kernel_udf(
        nodes.sparkSession, encode_batch, "code array<int>, core long"
    )(embedding=col("embedding"))
    core = when(col("core").isNotNull(), xxhash64("group", "core")).alias("core")
    encoded = store(
        with_struct_fields(nodes, encoding).select(
            "node", "group", "copies", "code", core
        )
    )
    index_entries = encoded.select(
        "node", "core", "code", "group", posexplode("code").alias("table", "bucket")
    )
    members = index_entries.withColumns(
        {
            "region": xxhash64("group", "table", "bucket"),
            "load": lit(1 / block_vectors),
            "sides": lit(0),
        }
    )
    tiles = assign_tiles(members.drop("group", "bucket"), store)
    candidates = map_tiles(
        tiles,
        partial(_select_candidate_rows, radius=coder.radius),
        tiles.schema.toDDL(),
        ROWS_PER_MATRIX,
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "embedding"), "node"
    )
    rerank = partial(_rerank, radius=coder.radius, min_cosine=min_cosine)
    return map_tiles(
        candidate_vectors, rerank, LINK_RESULT_SCHEMA, ROWS_PER_MATRIX
    ).unionByName(build_core_link_results(encoded, store))


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalised float64 rows of size ``dim``. Longer vectors wrap around; shorter ones are zero-padded."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    flat_indices = (
        lengths_to_parent_indices(lengths) * dim
        + concat_ranges(np.zeros_like(lengths), lengths) % dim
    )
    matrix = np.bincount(flat_indices, values, len(lengths) * dim).reshape(-1, dim)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _find_dense_clusters(
    unit_vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of a sample's largest near-duplicate clusters and a mask of the clustered vectors."""
    is_similar = unit_vectors @ unit_vectors.T >= min_cosine
    is_clustered = np.zeros(len(unit_vectors), bool)
    centroids = []
    for seed_index in np.argsort(-is_similar.sum(axis=1), kind="stable"):
        cluster_mask = is_similar[seed_index] & ~is_clustered
        if cluster_mask.sum() >= MIN_CROWD and len(centroids) < MAX_CROWDS:
            vector_sum = unit_vectors[cluster_mask].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            is_clustered |= cluster_mask
    return np.reshape(centroids, (-1, unit_vectors.shape[1])), is_clustered


def _find_candidate_pairs(
    tiles: pa.RecordBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within the Hamming radius, emitting each only for the first table in which it collides."""
    codes = tiles["code"].flatten().to_numpy().reshape(len(tiles), -1)
    tables = tiles["table"].to_numpy()
    left, right = np.nonzero(pairs_to_compare(tiles))
    is_candidate = np.zeros(len(left), bool)
    for chunk in (
        slice(start, start + PAIRS_PER_STEP)
        for start in range(0, len(left), PAIRS_PER_STEP)
    ):
        distances = np.bitwise_count(codes[left[chunk]] ^ codes[right[chunk]])
        is_candidate[chunk] = (distances.sum(axis=1) <= radius) & (
            distances.argmin(axis=1) == tables[left[chunk]]
        )
    return left[is_candidate], right[is_candidate]


def _select_candidate_rows(tiles: pa.RecordBatch, radius: int) -> list[pa.Array]:
    return tiles.take(np.union1d(*_find_candidate_pairs(tiles, radius))).columns


def _rerank(tiles: pa.RecordBatch, radius: int, min_cosine: float) -> list[np.ndarray]:
    left, right = _find_candidate_pairs(tiles, radius)
    unit_vectors = _to_unit_vectors(
        tiles["embedding"], tiles["embedding"].value_lengths().to_numpy().max()
    )
    is_similar = (unit_vectors @ unit_vectors.T)[left, right] >= min_cosine
    return build_link_results(tiles, left[is_similar], right[is_similar])
