"""Tests for comment cleaning and labelling. All comments are synthetic."""

import json

import pytest
from pyspark.sql.functions import array, array_max, col, lit, struct

from tests.support import assert_same_rows, make_comment, make_df, read_rows
from tonesieve.operators import cleaning, labels
from tonesieve.plans import labelling
from tonesieve.schema import (
    COMMENT_COLUMNS,
    NOT_APPLICABLE,
    TOPIC,
    TOPIC_SCORES,
    TYPE,
    TYPE_SCORES,
)

NONE = NOT_APPLICABLE

# Each case is (input columns, expected standard labels, expected strict labels).
CASES = {
    "no scores": ({}, (0, "threat", "white"), (0, NONE, NONE)),
    "all zero": (
        dict.fromkeys(TYPE_SCORES + TOPIC_SCORES, "0.0"),
        (0, "threat", "white"),
        (0, NONE, NONE),
    ),
    "all unreadable": (
        dict.fromkeys(TYPE_SCORES + TOPIC_SCORES, "n/a"),
        (0, NONE, NONE),
        (0, NONE, NONE),
    ),
    "all negative": (
        dict.fromkeys(TYPE_SCORES, "-1"),
        (0, NONE, "white"),
        (0, NONE, NONE),
    ),
    "clear winners": (
        {"insult": ".9", "asian": "2e-1"},
        (0, "insult", "asian"),
        (0, "insult", "asian"),
    ),
    "tie": (
        {"insult": "0.5", "obscene": " 0.50 "},
        (0, "obscene", "white"),
        (0, "obscene", NONE),
    ),
    "NaN beats numbers": (
        {"insult": "NaN", "threat": "1"},
        (0, "insult", "white"),
        (0, "insult", NONE),
    ),
    "identity that is no topic": (
        {"hindu": "1"},
        (0, "threat", "white"),
        (0, NONE, NONE),
    ),
    "target at the threshold": (
        {"target": "0.5"},
        (1, "threat", "white"),
        (1, NONE, NONE),
    ),
    "target just below it": (
        {"target": "0.499999"},
        (0, "threat", "white"),
        (0, NONE, NONE),
    ),
    "unreadable target": ({"target": "abc"}, (1, "threat", "white"), None),
    "NaN target": ({"target": "NaN"}, (1, "threat", "white"), None),
    "empty text": ({"comment_text": ""}, (0, "threat", "white"), (0, NONE, NONE)),
    "no text": ({"comment_text": None}, None, None),
    "no target": ({"target": None}, None, None),
}


@pytest.fixture(scope="module")
def labels_by_rule(spark):
    rows = [
        make_comment(f"1 {case}", **columns) for case, (columns, _, _) in CASES.items()
    ]
    comments_df = make_df(spark, "raw_comments", rows)
    return [
        {
            row.id: (row.target, row.toxicity_type, row.toxicity_topic)
            for row in label_fn(comments_df).collect()
        }
        for label_fn in (labels.label_comments, labels.label_comments_strictly)
    ]


@pytest.mark.parametrize("case", CASES)
def test_standard_and_strict_labels(labels_by_rule, case):
    assert (
        tuple(labels_by_id.get(f"1 {case}") for labels_by_id in labels_by_rule)
        == CASES[case][1:]
    )


def test_valid_id_must_start_with_ascii_digit(spark):
    valid_ids = ["0", "9z", "2. and so"]
    invalid_ids = [None, "", " 1", "-1", "/1", ":1", "a1", "٣"]
    comments_df = make_df(
        spark,
        "raw_comments",
        [make_comment(comment_id) for comment_id in valid_ids + invalid_ids],
    )
    assert_same_rows(cleaning.filter_usable(comments_df).select("id"), zip(valid_ids))
    assert_same_rows(
        cleaning.filter_rejected(comments_df).select("id", "reason"),
        ((x, "bad_id") for x in invalid_ids),
    )


@pytest.mark.parametrize("kind", [TYPE, TOPIC], ids=lambda kind: kind.name)
def test_label_is_highest_scoring_class_with_ties_broken_by_name(
    spark, awkward_tables, kind
):
    cleaned_df = labelling.clean_rows(spark, awkward_tables).withColumn(
        NOT_APPLICABLE, lit("0")
    )
    pairs = [struct(col(name).try_cast("double"), lit(name)) for name in kind.classes]
    expected_df = cleaned_df.select(
        "id", array_max(array(*pairs))["col2"].alias(kind.column)
    )
    assert_same_rows(
        labelling.preprocess_labels(spark, awkward_tables).select("id", kind.column),
        expected_df,
    )


def test_cleaning_is_idempotent(spark, awkward_tables):
    cleaned_df = labelling.clean_rows(spark, awkward_tables)
    assert_same_rows(
        cleaning.fill_nulls(cleaning.filter_usable(cleaned_df)), cleaned_df
    )


def test_every_row_is_cleaned_or_quarantined_with_all_columns(
    spark, awkward_tables, tmp_path
):
    labelling.rejected_rows(spark, awkward_tables, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out"))
    assert quarantine_df.columns == [*COMMENT_COLUMNS, "reason"]
    n_cleaned = labelling.clean_rows(spark, awkward_tables).count()
    assert quarantine_df.count() + n_cleaned == len(
        read_rows(awkward_tables, "raw_comments")
    )


def test_strict_labelling_counts_and_quarantines_dropped_rows(
    spark, awkward_tables, tmp_path
):
    n_strict = labelling.preprocess_labels_strict(
        spark, awkward_tables, str(tmp_path / "out")
    ).count()
    n_dropped = labelling.preprocess_labels(spark, awkward_tables).count() - n_strict
    assert spark.read.parquet(str(tmp_path / "out")).count() == n_dropped > 0
    assert json.loads((tmp_path / "out" / "_count.json").read_text()) == {
        "n_rows": n_dropped
    }
