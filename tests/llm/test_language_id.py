"""Test that cross-parsing agrees with a naive longest-match search and distinguishes languages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tonesieve.llm.language_id import identify_languages, train_language_models
from tonesieve.llm.suffix_automaton import SuffixAutomaton


def make_labelled_df(spark, rows):
    return make_documents_df(
        spark, [(1, text, lang) for text, lang in rows], "lang string"
    )


@pytest.fixture(scope="module")
def languages(spark):
    """Train models on imbalanced data: one language has far less text, and a fourth has a single word."""
    rows = [
        (generate_text(n, 80, lang), lang)
        for lang, count in zip(SYLLABLES, (300, 100, 3))
        for n in range(count)
    ]
    return train_language_models(
        make_labelled_df(
            spark, [*rows, ("tako", "dd"), (None, "ee"), ("123", "ff"), ("words", None)]
        )
    )


@settings(deadline=None)
@given(st.text("abc", max_size=60), st.text("abcd", min_size=1, max_size=60))
def test_phrase_count_matches_naive_longest_match_search(reference_text, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in reference_text
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    automaton = SuffixAutomaton.of(reference_text.encode())
    assert automaton.count_phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    ).tolist() == [n_phrases]
    assert automaton.targets.max(initial=0) <= 2 * len(reference_text)


def test_identifies_language_of_unseen_texts(spark, languages):
    rows = [
        (generate_text(f"unseen{n}", 6 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    assert [language.name for language in languages] == ["aa", "bb", "cc", "dd"]
    predictions = collect_in_input_order(
        identify_languages(make_labelled_df(spark, rows), languages),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == lang_pred and score > 0.9 for lang, lang_pred, score in predictions
    )


def test_edge_case_rows_and_long_text_with_foreign_language_prefix(spark, languages):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5_000, "aa") + generate_text(0, 200_000, "bb"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2]), "score"
    )
    result_df = identify_languages(docs, languages)
    predictions = collect_in_input_order(result_df, "lang_pred", "score")
    assert predictions[: len(texts)] == predictions[len(texts) :] and predictions[
        -1
    ] == ("bb", 1.0)
    assert [row == ("und", 0.0) for row in predictions[: len(EDGE_CASE_TEXTS)]] == [
        True
    ] * 4 + [False, True, False, False]
    assert_columns_preserved(result_df)


def test_breaks_ties_by_language_name(spark):
    docs = make_labelled_df(spark, [("same words", "zz"), ("same words", "yy")])
    assert (
        collect_in_input_order(
            identify_languages(docs, train_language_models(docs)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )


def test_empty_inputs(spark, languages):
    assert train_language_models(make_labelled_df(spark, [])) == []
    assert identify_languages(make_labelled_df(spark, []), languages).collect() == []
    assert collect_in_input_order(
        identify_languages(make_labelled_df(spark, [("words", "aa")]), []), "lang_pred"
    ) == [("und",)]
