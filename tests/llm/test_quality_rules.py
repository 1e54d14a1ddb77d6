"""Tests that quality statistics match a reference implementation and that rule learning recovers known rules."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tonesieve.llm.decision_list import DecisionList, Example, learn_decision_list
from tonesieve.llm.quality_rules import apply_quality_rules, learn_quality_rules

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_base_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_base_stats_match_reference_on_edge_case_random_and_boundary_texts(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 100_000),
        "spam " * 100_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [" ".join(words) for words in (unique_words[:49], unique_words[:50])]
    texts += [" ".join(unique_words[:n] + unique_words[:25]) for n in (75, 74)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "n_words"
    )
    result = apply_quality_rules(docs, DecisionList(()))
    assert collect_in_input_order(result, *BASE_COLUMNS) == [
        compute_expected_base_stats(text) for text in texts
    ]
    assert collect_in_input_order(result, "kept")[-4:] == [
        (False,),
        (True,),
        (True,),
        (False,),
    ]
    assert_columns_preserved(result)


def test_recovers_conjunctions_from_noisy_labels():
    rng = random.Random(1)
    points = [{name: rng.random() for name in "abcd"} for _ in range(6000)]
    true_labels = [
        point["a"] > 0.85 or (point["b"] <= 0.3 and point["c"] > 0.6)
        for point in points
    ]
    noisy_examples = [
        Example(point, label != (rng.random() < 0.03))
        for point, label in zip(points[:3000], true_labels)
    ]
    rules = learn_decision_list(noisy_examples, min_support=10, min_precision=0.8).rules
    predictions = [
        any(all(condition.test(point) for condition in rule) for rule in rules)
        for point in points
    ]
    assert (
        sum(
            prediction == label
            for prediction, label in zip(predictions[3000:], true_labels[3000:])
        )
        >= 0.99 * 3000
    )
    assert sorted(
        sorted(condition.statistic for condition in rule) for rule in rules
    ) == [["a"], ["b", "c"]]


def test_learned_rules_reject_unseen_low_quality_text_and_keep_prose_of_any_length(
    spark,
):
    # Low-quality examples are synthetic, generated by corrupting prose.
    variants = [
        (str.upper, 0),
        (lambda text: text.replace(" ", " | "), 0),
        *[(str.capitalize, 1)] * 4,
    ]

    def make_rows(lengths):
        return [
            (1, transform(generate_text(f"{n} {k}", n)), label)
            for n in lengths
            for k, (transform, label) in enumerate(variants)
        ]

    rows_with_nulls = [(1, None, 0), (1, generate_text(0, 70), None)]
    rules = learn_quality_rules(
        make_documents_df(
            spark, make_rows(range(60, 90)) + rows_with_nulls, "quality int"
        )
    )
    result = apply_quality_rules(
        make_documents_df(spark, make_rows([50, 55, 400, 5000]), "quality int"), rules
    )
    actual = collect_in_input_order(result, "quality", "kept", "rejected_by")
    assert len(rules.rules) == 2 and all(
        kept == (label == 1) == (rule is None) for label, kept, rule in actual
    )


def test_handles_empty_and_single_class_training_data(spark):
    for rows in (
        [],
        [(n, generate_text(n, 60), 0) for n in range(10)],
        [(n, generate_text(n, 60), 1) for n in range(10)],
    ):
        docs = make_documents_df(spark, rows, "quality int")
        assert collect_in_input_order(
            apply_quality_rules(docs, learn_quality_rules(docs)), "kept"
        ) == [(True,)] * len(rows)
