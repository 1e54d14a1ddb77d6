"""Connected components of a graph stored as a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tonesieve.llm.runtime import Store, map_partitions

# Number of edges that a task contracts locally at a time, before the shuffle.
EDGES_PER_CONTRACTION = 1_000_000


def connected_components(
    edges: DataFrame, store: Store, batch_edges: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return each ``node`` with its smallest reachable node as ``component``, omitting the component roots.

    ``edges`` has two integer columns. In each iteration, every node picks its smallest neighbour as its parent
    and shortcuts to its grandparent, while all other edges are relinked to their endpoints' parents (Liu and
    Tarjan, 2019). Path lengths halve and the edge count never grows. High-degree nodes are only aggregated and
    joined; their adjacency lists are never collected.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= batch_edges:
                yield from map(
                    _contract_to_stars,
                    pa.Table.from_batches(buffer)
                    .combine_chunks()
                    .to_batches(batch_edges),
                )
                buffer, n_buffered = [], 0
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    while True:
        edges = store(
            map_partitions(edges, contract_partition, "high long, low long").distinct()
        )
        endpoints_df = edges.select(
            inline(
                array(
                    _endpoint_struct("high", col("low")),
                    _endpoint_struct("low", lit(None).cast("long")),
                )
            )
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("lower").alias("parent"), count("*").alias("degree")
        )
        children_df = store(nodes_df.dropna())
        if children_df.filter(col("degree") > 1).isEmpty():
            return children_df.select("node", col("parent").alias("component"))
        edge_parents_df = edges.join(
            _select_endpoint_parents(children_df, "high"), "high"
        ).join(_select_endpoint_parents(children_df, "low"), "low", "left")
        edges = edge_parents_df.select(
            when(col("high_parent") == col("low"), col("high"))
            .otherwise(col("high_parent"))
            .alias("a"),
            coalesce("low_parent", "low").alias("b"),
        )


def local_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node 0, 1, ... of a graph that fits in one task's memory."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_to_stars(
    edges: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[
        local_connected_components(*endpoint_indices.reshape(2, -1), len(nodes))
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _endpoint_struct(node_col: str, lower_neighbour: Column) -> Column:
    return struct(col(node_col).alias("node"), lower_neighbour.alias("lower"))


def _select_endpoint_parents(children_df: DataFrame, endpoint_col: str) -> DataFrame:
    return children_df.select(
        col("node").alias(endpoint_col), col("parent").alias(f"{endpoint_col}_parent")
    )
