"""Test connected components on long paths, stars and random graphs."""

import random

from tests.llm.corpus import brute_force_components
from tonesieve.llm.components import connected_components
from tonesieve.llm.runtime import workspace
from tonesieve.sources.tables import create_small_dataframe


def test_matches_brute_force_with_minimal_local_contraction(spark, without_broadcasts):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 300)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(100, 180)]
    edges += [(rng.randrange(180, 300), rng.randrange(180, 300)) for _ in range(80)]
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(nodes, lambda a, b: (a, b) in symmetric_edges)
    with workspace(spark, "test") as store:
        edges_df = create_small_dataframe(
            spark, [(nodes[a], nodes[b]) for a, b in edges], "a long, b long"
        )
        components = dict(
            connected_components(edges_df, store, batch_edges=2).collect()
        )
    assert components == {
        node: component_id
        for node, (_, component_id) in zip(nodes, expected)
        if node != component_id
    }
