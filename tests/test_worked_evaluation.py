"""Tests for evaluation jobs on small synthetic prediction logs, with hand-computed expected rows."""

import math

import pytest

from tests.support import assert_same_rows, timestamp_at, to_sorted_tuples
from tonesieve.plans import evaluation
from tonesieve.streaming import backfill

COLUMNS = (
    "model",
    "comment_id",
    "publication_id",
    "label",
    "prediction",
    "probability",
)
PREDICTION_LOG = [
    ("lr_target", 1, 7, 0.0, 0.0, 0.15),
    ("lr_target", 2, 7, 0.0, 1.0, 0.6),
    ("lr_target", 3, 7, 1.0, 1.0, 0.95),
    ("lr_target", 4, None, 1.0, 1.0, math.nan),
    ("lr_target", 5, 7, None, 1.0, 0.9),
    ("rf_target", 1, 8, 0.0, 0.0, None),
    ("rf_target", 2, 8, 0.0, 0.0, None),
    ("rf_target", 2, 8, 0.0, 0.0, None),
    ("rf_target", 3, 8, 1.0, 0.0, None),
    ("rf_target", 4, 8, 1.0, math.nan, None),
]


@pytest.fixture(scope="module")
def run(spark, make_tables):
    rows = [
        {"run_id": 1, "scored_at": timestamp_at(n), **dict(zip(COLUMNS, row))}
        for n, row in enumerate(PREDICTION_LOG)
    ]
    tables = make_tables(holdout_pairs=rows)
    return lambda job: job(spark, tables).drop("run_id")


def test_majority_baseline_breaks_ties_by_lowest_label(run):
    assert_same_rows(
        run(evaluation.majority_baseline),
        [
            ("lr_target", 0.0, 0.5, 0.75, 1, 1.0, (2 / 3 + 4 / 5) / 2, False),
            ("rf_target", 0.0, 0.75, 0.75, 0, 0.0, 3 / 7, True),
        ],
    )


def test_class_weights_are_computed_per_publication(run):
    assert_same_rows(
        run(evaluation.metrics_by_publication),
        [
            ("lr_target", 7, 3, 2 / 3, 5 / 6, 2 / 3, 2 / 3),
            ("rf_target", 8, 4, 0.75, 9 / 16, 9 / 14, 0.75),
        ],
    )


def test_model_families_are_compared_once_per_shared_comment(run):
    assert to_sorted_tuples(run(evaluation.compare_families)) == [
        ("target", 3, 1, 1, 1, 0)
    ]


def test_probability_equal_to_threshold_is_not_flagged(run):
    sweep_df = run(evaluation.threshold_sweep)
    assert sweep_df.count() == 19
    assert_same_rows(
        sweep_df.filter("cutoff_percent IN (10, 15, 60, 95)").drop("model"),
        [
            (10, 1, 2, 0, 0, 1 / 3, 1.0),
            (15, 1, 1, 0, 1, 0.5, 1.0),
            (60, 1, 0, 0, 2, 1.0, 1.0),
            (95, 0, 0, 1, 2, 0.0, 0.0),
        ],
    )


def test_running_metrics_include_only_valid_pairs(run):
    assert_same_rows(
        run(backfill.stream_running_metrics),
        [
            ("lr_target", 4, timestamp_at(3), 0.75, 5 / 6, 0.75, 11 / 15),
            ("rf_target", 4, timestamp_at(8), 0.75, 9 / 16, 0.75, 9 / 14),
        ],
    )


def test_best_setting_prefers_complete_folds_and_breaks_ties_by_simpler_model(
    spark, make_tables
):
    correct_by_fold = {
        ("lr_type", 1000, 0.1): [True, True],
        ("lr_type", 100, 0.1): [True, True, False],
        ("lr_type", 10, 0.01): [True, False, True],
        ("lr_type", 10, 0.1): [False, True, True],
        ("rf_type", 10, None): [False],
    }
    columns = ("model", "num_features", "reg_param", "fold", "prediction")
    prediction_log = [
        {
            "comment_id": 1,
            "run_id": 1,
            "label": 1.0,
            **dict(zip(columns, (*setting, fold, float(is_correct)))),
        }
        for setting, outcomes in correct_by_fold.items()
        for fold, is_correct in enumerate(outcomes)
        for _ in range(fold + 1)
    ]
    assert_same_rows(
        evaluation.select_best_setting(
            spark, make_tables(fold_pairs=prediction_log)
        ).drop("run_id"),
        [
            ("lr_type", 1000, 0.1, 2, 1.0, False),
            ("lr_type", 100, 0.1, 3, 2 / 3, False),
            ("lr_type", 10, 0.01, 3, 2 / 3, False),
            ("lr_type", 10, 0.1, 3, 2 / 3, True),
            ("rf_type", 10, 0.0, 1, 0.0, True),
        ],
    )
