"""Tests that suffix arrays and sharded substring deduplication match brute-force implementations."""

import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tonesieve.llm.substring_dedup import remove_repeated_strings
from tonesieve.llm.suffix_array import permuted_lcp, build_suffix_array


def compute_expected(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def run_substring_dedup(docs, **options):
    return collect_in_input_order(
        remove_repeated_strings(docs, **options), "removed_spans", "kept_bytes"
    )


def make_varied_rows():
    passage = generate_text("passage", 70, "cc")
    texts = [
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, n)}"
            for n in range(40)
        ),
        *(
            make_near_duplicate(generate_text(f"group{n % 3}", 150), n, n % 4)
            for n in range(30)
        ),
        *(generate_text(f"alone{n}", 80) for n in range(20)),
        *("ab" * (20 + 7 * n) + "=" * (30 + 9 * n) for n in range(6)),
    ]
    return [(n * 37 % 101 - 20, text) for n, text in enumerate(texts)]


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=80)
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab" * 4])).map(
        b"".join
    )
)
@example(b"mmiissiissiippii")
@example(b"\0" * 700)
def test_suffix_array_and_lcp_match_brute_force(data):
    suffix_order = sorted(range(len(data)), key=lambda start: data[start:])
    array = np.frombuffer(data, np.uint8)
    assert build_suffix_array(array).tolist() == suffix_order
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_order], suffix_order)
    ]
    assert (
        permuted_lcp(array, np.array(suffix_order, int))[suffix_order].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("window", [50, 13])
def test_removed_spans_match_brute_force(spark, window):
    rows = make_varied_rows()
    assert run_substring_dedup(
        make_documents_df(spark, rows), min_bytes=window
    ) == compute_expected(rows, window)


def test_finds_all_duplicates_when_skewed_keys_are_split_across_shards(
    spark, without_broadcasts
):
    rows = [*make_varied_rows(), (-99, "-" * 20_000), (99, "-" * 9_000)]
    assert run_substring_dedup(
        make_documents_df(spark, rows), shard_bytes=2000, sample_share=0.3
    ) == compute_expected(rows)


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    min_match = generate_text(1, 40)[:50]
    long_text = generate_text("long", 40_000)
    repeated = generate_text(2, 30)
    rows = [
        (1, min_match),
        (2, f"<{min_match}>"),
        (3, f"[{min_match[:49]}]"),
        (4, min_match[:25]),
        (5, min_match[25:]),
        (6, min_match * 2),
    ]
    rows += [
        (7, repeated + repeated),
        (7, repeated),
        (7, repeated),
        (None, repeated),
        (None, generate_text(3, 30)),
        (8, generate_text(3, 30)),
    ]
    rows += [
        *enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                long_text,
                "intro " + make_near_duplicate(long_text, 0, 20),
            ],
            10,
        )
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "text_hash", "kept_bytes"
    )
    result = remove_repeated_strings(docs)
    expected = compute_expected(rows)
    assert collect_in_input_order(result, "removed_spans", "kept_bytes") == expected
    assert [spans for spans, _ in expected[:12]] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
        [(0, 100)],
        *[[]] * 6,
    ]
    assert_columns_preserved(result, "spans", "text_hash")


def test_handles_tables_without_duplicates(spark):
    assert run_substring_dedup(make_documents_df(spark, [])) == []
    assert run_substring_dedup(make_documents_df(spark, [(1, "x" * 60)])) == [
        ([], b"x" * 60)
    ]
