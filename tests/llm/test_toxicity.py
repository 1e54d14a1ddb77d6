"""Tests that both Kneser-Ney models are normalised and their likelihood ratio detects toxicity. All insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tonesieve.llm import kneser_ney
from tonesieve.llm.toxicity import train_toxicity_models, score_toxicity

INSULTS = ["blargish", "blargon", "Snerk!", "grub off"]


def text(seed, phrases) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labelled_df(spark, rows):
    return make_documents_df(spark, [(1, *row) for row in rows], "toxic int")


def train_test_models(spark):
    """Train on data where "grub" and "off" are as common in non-toxic texts, and one toxic text has many duplicates."""
    toxic_rows = [
        (text(n, [INSULTS[n % 4], INSULTS[n // 4 % 4]]), 1) for n in range(100)
    ]
    non_toxic_rows = [(text(-n, ["off", "grub"][: n % 3]), 0) for n in range(1, 900)]
    return train_toxicity_models(
        make_labelled_df(
            spark,
            [
                *toxic_rows,
                *toxic_rows[:1] * 30,
                *non_toxic_rows,
                (None, 1),
                ("snerk " * 500, None),
            ],
        )
    )


@pytest.fixture(scope="module")
def models(spark):
    return train_test_models(spark)


def test_detects_insults_unseen_variants_and_phrases_in_held_out_texts(spark, models):
    cases = [
        ([], 0),
        (["grub"], 0),
        (["SNERK"], 1),
        (["blargest"], 1),
        (["grub off"], 1),
    ]
    rows = [
        (text(f"unseen{n}", phrases), toxic)
        for n in range(30)
        for phrases, toxic in cases
    ]
    actual = collect_in_input_order(
        score_toxicity(make_labelled_df(spark, rows), models),
        "toxic",
        "predicted",
        "score",
    )
    assert all(
        toxic == predicted == (score >= 0.5) for toxic, predicted, score in actual
    )


def test_duplicate_training_texts_do_not_make_neutral_words_toxic(spark, models):
    assert collect_in_input_order(
        score_toxicity(make_labelled_df(spark, [(generate_text(0, 60), 0)]), models),
        "predicted",
    ) == [(0,)]


def test_detects_frequent_toxic_phrase_present_in_both_balanced_classes(spark):
    """Both classes contain each word equally often. The phrase follows 1,000 names in toxic texts and 40 in non-toxic ones."""
    names = [f"n{n % 1000}" for n in range(3000)]
    toxic_rows = [(text(n, [f"{name} grub off"]), 1) for n, name in enumerate(names)]
    non_toxic_phrases = [
        [f"{name} grub off"] if n < 40 else ["off", f"{name} grub"]
        for n, name in enumerate(names)
    ]
    non_toxic_rows = [
        (text(f"ordinary{n}", phrases), 0)
        for n, phrases in enumerate(non_toxic_phrases)
    ]
    balanced_models = train_toxicity_models(
        make_labelled_df(spark, toxic_rows + non_toxic_rows)
    )
    rows = [
        (text(f"unseen{n}", [phrase]), None)
        for n in range(30)
        for phrase in ("grub off", "off ta grub")
    ]
    assert (
        collect_in_input_order(
            score_toxicity(make_labelled_df(spark, rows), balanced_models), "predicted"
        )
        == [(1,), (0,)] * 30
    )


@pytest.mark.parametrize(("n_tokens", "n_bigrams"), [(0, 0), (200, 2), (400_000, 0)])
def test_scores_are_unchanged_when_models_exceed_broadcast_limits(
    spark, models, monkeypatch, without_broadcasts, n_tokens, n_bigrams
):
    monkeypatch.setattr(kneser_ney, "MAX_TOKENS", n_tokens)
    monkeypatch.setattr(kneser_ney, "MAX_BIGRAMS", n_bigrams)
    distributed_models = train_test_models(spark)
    assert (
        len(distributed_models.tokens) <= n_tokens
        and len(distributed_models.bigrams) <= n_bigrams
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(f"unseen{n}", INSULTS[n % 5 :]) for n in range(20)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 3]),
        "entry",
        "copies",
    )
    columns = "toxic_log_likelihood", "ordinary_log_likelihood", "score", "predicted"
    result = score_toxicity(docs, distributed_models)
    expected = collect_in_input_order(score_toxicity(docs, models), *columns)
    assert collect_in_input_order(result, *columns) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
    assert_columns_preserved(result, "entry", "copies")


def test_probabilities_sum_to_one_per_context_in_both_models(models):
    token_ids = np.arange(len(models.log_unigram))
    assert len(models.bigrams) > 0
    for context in [
        *np.flatnonzero(models.log_backoff.any(axis=1)),
        0,
        1,
        token_ids[-1],
    ]:
        assert np.allclose(
            np.exp(
                models.log_probabilities(np.full_like(token_ids, context), token_ids)
            ).sum(axis=0),
            1,
        )


def test_scores_edge_case_rows_and_long_text_with_toxic_suffix(spark, models):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 100_000) + " snerk ta" * 10_000]
    result = score_toxicity(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in texts * 2]), "score"
        ),
        models,
    )
    actual = collect_in_input_order(result, "score", "predicted")
    assert actual[: len(texts)] == actual[len(texts) :] and actual[:4] == [(0.0, 0)] * 4
    assert [predicted for _, predicted in actual[: len(texts)]] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1]
    assert all(0 <= score <= 1 for score, _ in actual)
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    "rows", [[], [(text(n, INSULTS), 1) for n in range(20)]], ids=["empty", "one class"]
)
def test_predicts_non_toxic_with_empty_or_single_class_training_data(spark, rows):
    docs = make_labelled_df(spark, rows)
    models = train_toxicity_models(docs)
    assert collect_in_input_order(score_toxicity(docs, models), "predicted") == [
        (0,)
    ] * len(rows)
    assert collect_in_input_order(
        score_toxicity(make_labelled_df(spark, [("snerk", None)]), models), "predicted"
    ) == [(0,)]
