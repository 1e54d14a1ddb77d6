"""Tests for the queries on the sample tables, checked against SQL, brute-force results or held-out labels."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from tests.llm import test_bpe, test_mixing, test_quality_rules, test_substring_dedup
from tests.llm.corpus import brute_force_components, split_words
from tests.support import assert_same_rows, read_rows
from tonesieve.llm import inputs, queries, queries_sql
from tonesieve.sources.tables import table_path


@pytest.fixture(scope="module")
def docs(sample_tables) -> dict[int, dict]:
    labels = {row["doc_id"]: row for row in read_rows(sample_tables, "labels")}
    return {
        row["doc_id"]: row | labels.get(row["doc_id"], {})
        for row in read_rows(sample_tables, "documents")
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries_sql.LINES_KEPT),
        (queries.jaccard_join, queries_sql.SIMILAR_TEXT_GROUPS),
    ],
    ids=["lines", "similar texts"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_tables, "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, sample_tables), conn.sql(statement).to_arrow_table()
        )


def test_embedding_dedup(spark, sample_tables):
    ids, vectors, labels = zip(
        *(row.values() for row in read_rows(sample_tables, "embeddings"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.93
    components = brute_force_components(
        ids, lambda a, b: is_similar[a, b] and labels[a] == labels[b]
    )
    expected = [
        (id, n_links, component_id, id == component_id)
        for id, (n_links, component_id) in zip(ids, components)
    ]
    assert_same_rows(queries.embedding_dedup(spark, sample_tables), expected)


def test_toxicity_on_held_out_labels(spark, large_tables):
    scored_df = queries.toxicity(spark, large_tables).join(
        inputs.read(spark, large_tables, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_language_id_on_held_out_labels(spark, sample_tables, docs):
    rows = queries.language_id(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(docs)
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_bpe_round_trip(spark, sample_tables, docs):
    _, reference_tokenizer = test_bpe.both(test_bpe.WORDS)
    expected = []
    for doc_id, doc in docs.items():
        token_ids = reference_tokenizer.encode(
            doc["text"], add_special_tokens=False
        ).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_tables), expected)


def test_substring_dedup(spark, sample_tables, docs):
    results = test_substring_dedup.compute_expected(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()]
    )
    expected = []
    for doc_id, (spans, kept_bytes) in zip(docs, results):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.substring_dedup(spark, sample_tables), expected)


def test_quality_rules_match_reference_stats_and_labels(spark, sample_tables, docs):
    rows = queries.quality_rules(spark, sample_tables).collect()
    expected = {
        doc_id: test_quality_rules.compute_expected_base_stats(doc["text"])
        for doc_id, doc in docs.items()
    }
    assert {row.doc_id: row[1:7] for row in rows} == expected
    eval_rows = [
        row for row in rows if not row.base_failed and "quality" in docs[row.doc_id]
    ]
    assert (
        np.mean([row.kept == docs[row.doc_id]["quality"] for row in eval_rows]) > 0.99
    )


def test_labelled_sample_uses_broadcast_join_to_avoid_shuffling_text(
    spark, sample_tables, docs, without_broadcasts, capsys
):
    sample_df = inputs.load_labelled_sample(spark, sample_tables, "quality", 50)
    sample_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    rows = sample_df.collect()
    assert len({row.doc_id for row in rows}) == 50
    assert all(row.asDict().items() <= docs[row.doc_id].items() for row in rows)


def test_templates_block_only_spam_like_urls(spark, large_tables):
    rows = queries.url_filter(spark, large_tables).collect()
    assert len(rows) == len(read_rows(large_tables, "pages"))
    blocked_hosts = {
        row.host for row in rows if row.rule is None and row.verdict == "block"
    }
    assert blocked_hosts and all(
        re.search("|".join(inputs.SPAM_WORDS), host) for host in blocked_hosts
    )


def test_source_mix(spark, sample_tables, docs):
    source_sizes = test_mixing.sum_by_source(
        (doc["source"], len(split_words(doc["text"]))) for doc in docs.values()
    )
    sampled_sizes = test_mixing.sum_by_source(
        queries.source_mix(spark, sample_tables).select("source", "taken").collect()
    )
    assert dict(sampled_sizes) == pytest.approx(
        test_mixing.compute_expected_targets(source_sizes), rel=0.005
    )


@pytest.mark.parametrize(
    "query", [queries.url_filter, queries.quality_rules, queries.source_mix]
)
def test_native_queries_run_without_python_on_executors(
    spark, small_tables, capsys, query
):
    query(spark, small_tables).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity,
        queries.line_dedup,
        queries.language_id,
        queries.bpe_round_trip,
        queries.quality_rules,
    ],
)
def test_query_plan_has_single_scan_and_no_shuffle(spark, small_tables, capsys, query):
    query(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and plan.count("EvalPython") <= 1
    )
