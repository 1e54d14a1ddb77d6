"""Tests for the corpus pipeline: each stage on edge-case rows, and end to end on the sample tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tonesieve.llm import queries
from tonesieve.sources.tables import materialise

FOOTER = generate_text("footer", 12)
EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


def make_edge_case_corpus(spark):
    rows = [
        (n, f"{generate_text(n, 80)}\n{FOOTER}", "aa", f"source {n % 3}", 0)
        for n in range(20)
    ]
    rows += [
        (
            20 + n,
            make_near_duplicate(generate_text("copied", 200, "bb"), n, 1),
            "bb",
            None,
            None,
        )
        for n in range(4)
    ]
    rows += [
        rows[0],
        (30, generate_text(30, 80), None, "source 0", 0),
        (None, generate_text(31, 50_000), "aa", "source 1", 0),
    ]
    rows += [
        (40 + n, text, None, "source 2", 0)
        for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    conflicting_columns = (
        "score",
        "lang_pred",
        "n_dropped",
        "component_id",
        "copies",
        "taken",
        "decoded",
    )
    return (
        with_conflicting_columns(
            make_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA), *conflicting_columns
        ),
        conflicting_columns,
    )


def test_each_stage_applies_its_transformation(spark):
    docs, conflicting_columns = make_edge_case_corpus(spark)
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], ""), "stage"))
        assert_columns_preserved(results[-1], *conflicting_columns)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    _, language_filtered, trimmed, deduplicated, mixed, encoded = (
        sorted(result.collect(), key=lambda row: row.row) for result in results
    )

    assert [row.doc_id for row in language_filtered] == [
        *range(24),
        0,
        30,
        None,
    ] and language_filtered[-2].lang == "aa"
    assert len(trimmed) == len(language_filtered) and [
        row.doc_id for row in trimmed if FOOTER in row.text
    ] == [19]
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(21), 30, None]
    )
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.005)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded)


def test_drops_documents_in_unknown_languages(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for lang, count in [("aa", 100), ("bb", 3)]
        for n in range(count)
    ]
    rows += [
        (None, generate_text(f"unseen{n}", n, lang), None)
        for lang in ("aa", "bb")
        for n in (3, 500)
    ]
    # Synthetic texts: two in scripts absent from the labelled documents, and one of gibberish.
    unknown_texts = [
        generate_text(0, 200, "cc"),
        "漢字仮名 " * 100,
        "xqj vyx qqj jxv " * 50,
    ]
    docs = make_documents_df(
        spark, rows + [(None, text, None) for text in unknown_texts], "lang string"
    )
    actual = collect_in_input_order(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "text", "lang"
    )
    assert [text for text, _ in actual] == [text for _, text, _ in rows]
    assert [lang for _, lang in actual[-4:]] == ["aa", "aa", "bb", "bb"]


@pytest.mark.parametrize(("position", "n_rows"), list(enumerate([0, 8, 8, 0, 8])))
def test_stage_handles_empty_table_and_blank_documents(spark, position, n_rows):
    _, stage = corpus_pipeline.STAGES[position]
    blank_df = make_documents_df(
        spark,
        [(None, text, None, None, None) for text in EDGE_CASE_TEXTS[:4] * 2],
        EXTRA_COLUMNS_SCHEMA,
    )
    assert len(collect_in_input_order(stage(spark, blank_df, ""), "doc_id")) == n_rows
    assert (
        stage(spark, make_documents_df(spark, [], EXTRA_COLUMNS_SCHEMA), "").collect()
        == []
    )
