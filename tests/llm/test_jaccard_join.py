"""Test that the Jaccard similarity join finds exactly the same links as an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    brute_force_components,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tonesieve.llm.jaccard_join import (
    find_similar_texts,
    deduplicate_by_component,
    with_components,
)
from tonesieve.llm.shingle_sets import (
    ShingleSets,
    choose_pivots,
    join_recursively,
    voronoi_regions,
)
from tonesieve.sources.tables import materialise


def shingles(text, n_words=5):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[n : n + n_words])
        for n in range(max(len(words) - n_words + 1, 1))
        if words
    }


def meets_jaccard_threshold(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def compute_expected(rows, n_words=5, percent=80):
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    components = brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent),
    )
    return [
        (len(shingle_set), *component)
        for shingle_set, component in zip(shingle_sets, components)
    ]


def run_jaccard_join(docs, **settings):
    return collect_in_input_order(
        with_components(docs, find_similar_texts(docs, **settings)),
        "n_shingles",
        "n_links",
        "component_id",
    )


def make_varied_texts():
    """Generate tight and loose clusters, a long chain spanning many regions, shared boilerplate, and singletons."""
    chain_words = generate_text("road", 700).split()
    boilerplate = generate_text("notice", 90)
    return [
        *(make_near_duplicate(generate_text("tight", 200), n, 1) for n in range(40)),
        *(
            make_near_duplicate(generate_text(f"loose{n % 4}", 120), n, n % 5)
            for n in range(60)
        ),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 600, 5)),
        *(f"{generate_text(f'own{n}', n)} {boilerplate}" for n in range(30)),
        *(generate_text(n, 60) for n in range(30)),
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"n_words": 2, "percent": 60, "block_texts": 20}]
)
def test_links_match_brute_force(spark, settings):
    rows = list(enumerate(make_varied_texts()))
    assert run_jaccard_join(
        make_documents_df(spark, rows), **settings
    ) == compute_expected(rows, *list(settings.values())[:2])


def test_distributed_region_splits_do_not_drop_or_duplicate_links(
    spark, without_broadcasts
):
    rows = list(enumerate(make_varied_texts() * 2))
    assert run_jaccard_join(
        make_documents_df(spark, rows), block_texts=4, sample_share=0.3
    ) == compute_expected(rows)


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(14)]
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One two",
        "one\tTWO ",
        "Été",
        "été",
        long_text,
        make_near_duplicate(long_text, 0, 900),
    ]
    rows = [
        *enumerate(texts),
        (50, " ".join(words)),
        (51, " ".join(words[:12])),
        (52, " ".join(words[3:])),
    ]
    rows += [
        (60, generate_text(1, 30)),
        (60, generate_text(1, 30)),
        (60, generate_text(2, 30)),
        (None, generate_text(2, 30)),
        (None, "lone"),
    ]
    rows += [
        (70, generate_text(3, 200)),
        (70, make_near_duplicate(generate_text(3, 200), 0, 1)),
        (None, "no id"),
        (None, "No id"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_links", "first_id", "leads"
    )
    links = find_similar_texts(docs)
    result_df = with_components(docs, links)
    expected = compute_expected(rows)
    assert (
        collect_in_input_order(result_df, "n_shingles", "n_links", "component_id")
        == expected
    )
    assert expected[len(texts) : len(texts) + 3] == [
        (10, 1, 50),
        (8, 1, 50),
        (7, 0, 52),
    ]
    assert_columns_preserved(result_df, "first_id")

    deduplicated_df = deduplicate_by_component(docs, links)
    assert deduplicated_df.columns == docs.columns
    doc_ids = [doc_id for doc_id, in collect_in_input_order(deduplicated_df, "doc_id")]
    assert doc_ids == [*range(12), 16, 18, 19, 20, 50, 52, 60, 60, None, 70, None]


def test_deduplication_shuffles_texts_once_above_broadcast_limit(
    spark, without_broadcasts, capsys
):
    rows = [(n, generate_text(max(n, 9), 40)) for n in range(30)] + [
        (0, generate_text(9, 40)),
        (None, generate_text(9, 40)),
        (40, None),
    ]
    docs = materialise(make_documents_df(spark, rows), "documents")
    deduplicated_df = deduplicate_by_component(docs, find_similar_texts(docs))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(10, 30),
        40,
    ]
    deduplicated_df.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("FileScan parquet [row")
        == 1
    )


def test_empty_input(spark):
    assert run_jaccard_join(make_documents_df(spark, [])) == []


def test_region_windows_colocate_every_linked_pair():
    texts = make_varied_texts()
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    reference_sets = [shingles(text) for text in texts]
    is_linked = np.array(
        [
            [meets_jaccard_threshold(a, b) for b in reference_sets]
            for a in reference_sets
        ]
    )
    home_region, membership, in_core = voronoi_regions(
        shingle_sets, choose_pivots(shingle_sets.take(np.arange(0, len(texts), 3))), 0.2
    )
    left, right = np.nonzero(is_linked)
    join_region = np.minimum(home_region[left], home_region[right])
    assert (home_region[left] != home_region[right]).any() and membership[
        left, join_region
    ].all()
    assert (
        membership.sum() < 1.5 * len(texts)
        and membership.sum(axis=0).max() < len(texts) / 4
    )
    assert (
        in_core.sum() > 40
        and is_linked[
            (home_region[:, None] == home_region) & in_core[:, None] & in_core
        ].all()
    )
    assert np.array_equal(
        np.triu(join_recursively(shingle_sets, 80, leaf_sets=3), 1),
        np.triu(is_linked, 1),
    )
