"""Test the minimal perfect hash, and line deduplication with both broadcast and routed index lookups."""

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tonesieve.llm import line_dedup
from tonesieve.llm.line_dedup import build_line_index, drop_common_lines
from tonesieve.llm.perfect_hash import PerfectHash

parametrize_lookup_strategies = pytest.mark.parametrize(
    "limit", [10**6, -1], ids=["broadcast", "routed"]
)


def compute_expected(rows):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)] |= {doc_id} - {None}
    common_line_owners = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if common_line_owners.get(normalise_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("n", [0, 1, 63, 20_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(n):
    keys = np.column_stack([np.arange(n) // 2, np.arange(n) % 2]).astype(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert perfect_hash.bits.nbytes * 8 <= 3.6 * n + 256
    assert perfect_hash.slots(keys + np.uint64(10**9)).max(initial=-1) < n


@parametrize_lookup_strategies
def test_drops_common_lines_across_many_shards(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 100)
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    generate_text("hot", 12),
                    generate_text(doc_id, 12),
                    *(generate_text(f"shared{doc_id * n % 211}", 12) for n in range(5)),
                ]
            ),
        )
        for doc_id in range(200)
    ]
    docs = make_documents_df(spark, rows)
    index = build_line_index(docs, min_count=1, lines_per_shard=50)
    result_df = drop_common_lines(docs, index, max_broadcast_lines=limit)
    assert index.n_shards > 5 and collect_in_input_order(
        result_df, "text", "n_lines", "n_dropped"
    ) == compute_expected(rows)


@parametrize_lookup_strategies
def test_edge_case_rows_and_length_and_frequency_thresholds(spark, limit):
    min_length_line = "É" + "x" * 39
    short_line = "é" * 39
    rare_line = "y" * 40
    variants = [
        min_length_line,
        min_length_line.upper(),
        f" \t{min_length_line}\r",
        f"{min_length_line}\n{min_length_line}",
        f"{min_length_line}\n{min_length_line}",
    ]
    rows = [
        (doc_id, f"{text}\n{short_line}\n{rare_line if doc_id else ''}")
        for doc_id, text in enumerate(variants)
    ]
    rows += [
        rows[1],
        (1, min_length_line),
        (None, f"{min_length_line}\n{rare_line}"),
        (-1, min_length_line.lower()),
        (-2, f"\u00a0{min_length_line}"),
    ]
    rows += [
        (-3, f"{min_length_line}\nkept\n" * 30_000),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "n_lines", "lines")
    result_df = drop_common_lines(
        docs, build_line_index(docs), max_broadcast_lines=limit
    )
    actual = collect_in_input_order(result_df, "text", "n_lines", "n_dropped")
    assert actual == compute_expected(rows)
    assert [n_dropped for _, _, n_dropped in actual[:11]] == [
        1,
        1,
        1,
        2,
        0,
        1,
        1,
        1,
        0,
        0,
        30_000,
    ]
    assert_columns_preserved(result_df, "lines")


@parametrize_lookup_strategies
def test_empty_input(spark, limit):
    docs = make_documents_df(spark, [])
    assert (
        drop_common_lines(
            docs, build_line_index(docs), max_broadcast_lines=limit
        ).collect()
        == []
    )
