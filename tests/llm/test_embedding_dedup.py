"""Test that the Hamming hash tables give high recall and no false positives against an all-pairs search."""

import math

import numpy as np

from tests.llm.corpus import (
    assert_columns_preserved,
    brute_force_components,
    collect_in_input_order,
    with_conflicting_columns,
)
from tonesieve.llm.binary_codes import learn_coder, learn_rotation
from tonesieve.llm.embedding_dedup import link_embeddings
from tonesieve.sources.tables import create_small_dataframe


def make_embeddings_df(spark, rows):
    schema = "row long, vec_id long, embedding array<double>, label int"
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    ).coalesce(3)


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(rng, vectors, cosines):
    """Return unit vectors with exactly the given cosine similarities to ``vectors``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_high_recall_at_threshold_and_no_links_below_it(spark):
    rng = np.random.default_rng(1)
    # Like real embeddings, these are anisotropic and have a large non-zero mean.
    originals = l2_normalise(
        rng.standard_normal((1200, 96)) * np.geomspace(2, 0.2, 96) + 0.6
    )
    neighbours = rotate_to_cosines(rng, originals, np.repeat([0.9301, 0.9299], 600))
    vectors = np.vstack([originals, neighbours])
    rows = [
        (n, (vector * (1 + n % 7)).tolist(), n % 3) for n, vector in enumerate(vectors)
    ]
    n_links = np.array(
        collect_in_input_order(
            link_embeddings(make_embeddings_df(spark, rows)), "n_links"
        )
    ).ravel()
    labels = np.arange(len(rows)) % 3
    expected_links = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    assert (
        expected_links.sum() == 1200
        and (n_links <= expected_links).all()
        and n_links.sum() >= 0.98 * expected_links.sum()
    )


def test_links_in_tiled_dense_clusters_are_counted_once(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    centres = l2_normalise(rng.standard_normal((3, 32)))
    clustered_vectors = rotate_to_cosines(
        rng, np.repeat(centres, [150, 40, 10], axis=0), rng.uniform(0.95, 1, 200)
    )
    vectors = np.vstack(
        [
            clustered_vectors,
            clustered_vectors[:30],
            l2_normalise(rng.standard_normal((70, 32))),
        ]
    )
    rows = [
        (1000 - n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)
    ]
    is_similar = vectors @ vectors.T >= 0.93
    expected = brute_force_components(
        [row[0] for row in rows],
        lambda a, b: is_similar[a, b] and rows[a][2] == rows[b][2],
    )
    linked_df = link_embeddings(
        make_embeddings_df(spark, rows), recall=1.0, block_vectors=8
    )
    n_links, components = np.array(
        collect_in_input_order(linked_df, "n_links", "component_id")
    ).T
    expected_links, expected_components = np.array(expected).T
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.998 * expected_links.sum()
    assert components.tolist() == expected_components.tolist()


def test_edge_case_rows(spark):
    base_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 2.0, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, 2.0, math.inf],
    ]
    rows = [(5, base_vector, 1), (5, base_vector, 1), (None, base_vector, 1)]
    rows += [(4, [1e-200, 2e-200, 3e-200], 1), (9, [1e200, 2e200, 3.1e200], 1)]
    rows += [
        (1, base_vector, 2),
        (2, base_vector, None),
        (3, base_vector, None),
        (6, [*base_vector, 0.0], 1),
        (7, [*base_vector, 0.1], 1),
    ]
    rows += [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (None, [-1.0, 0.0, 0.0], 1)
    ]
    result_df = link_embeddings(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "kept", "group", "code"
        )
    )
    assert collect_in_input_order(result_df, "n_links", "component_id", "kept") == [
        *[(4, 4, False)] * 3,
        *[
            (4, 4, True),
            (4, 4, False),
            (0, 1, True),
            (0, 2, True),
            (0, 3, True),
            (1, 6, True),
            (1, 6, False),
        ],
        *[(0, 10 + n, True) for n in range(12)],
        (0, None, False),
    ]
    assert_columns_preserved(result_df, "group", "code")


def test_empty_input(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = np.random.default_rng(3).standard_normal((2000, 16)) * np.geomspace(
        3, 0.3, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(0), iterations)
        for iterations in (0, 25)
    )
    errors = [
        np.square(np.sign(points @ rotation) - points @ rotation).sum()
        for rotation in (initial, learned)
    ]
    assert errors[1] < errors[0] and np.allclose(learned @ learned.T, np.eye(16))
    unit_vectors = l2_normalise(points + 1)
    keys = learn_coder(unit_vectors, 0.93, key_bits=10, recall=0.99, seed=0).encode(
        unit_vectors
    )
    assert all(
        abs((keys >> bit & 1).mean(axis=0) - 0.5).max() < 0.12 for bit in range(10)
    )
