"""Tests for classification metrics, ranking metrics and the text report."""

import random
from itertools import product

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.support import timestamp_at, to_sorted_tuples
from tonesieve.operators import metrics, ranking
from tonesieve.plans import evaluation
from tonesieve.sources.tables import read_table, create_small_dataframe

REPORT = """\
Confusion Matrix for LR Model 2:\x20
10.0  2.0\x20\x20
0.0   4.0\x20\x20
Accuracy for LR Model 2:\x20
0.875
Precision for LR Model 2:\x20
0.9166666666666666
Recall for LR Model 2:\x20
0.875
F1Score for LR Model 2:\x20
0.8818181818181818

Confusion Matrix for RF Model 1:\x20
1.0\x20\x20
Accuracy for RF Model 1:\x20
0.25
Precision for RF Model 1:\x20
1.0
Recall for RF Model 1:\x20
0.25
F1Score for RF Model 1:\x20
0.4

"""


def make_prediction_rows(run_id: int, model: str, confusion_counts: dict) -> list[dict]:
    base_row = {
        "comment_id": 1,
        "run_id": run_id,
        "model": model,
        "scored_at": timestamp_at(0),
    }
    return [
        base_row | {"label": label, "prediction": prediction}
        for (label, prediction), count in confusion_counts.items()
        for _ in range(count)
    ]


def test_headline_metrics_match_mllib_evaluator(spark, sample_tables):
    log_df = read_table(spark, sample_tables, "holdout_pairs").filter(
        "model = 'lr_topic'"
    )
    pairs_df = metrics.filter_valid_pairs(log_df).select("label", "prediction")
    actual = (
        metrics.summarise_metrics(metrics.count_confusion_cells(pairs_df, []), [])
        .select(*metrics.HEADLINE_METRICS)
        .first()
    )
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(pairs_df)
        for name in metric_names
    ]
    assert list(actual) == pytest.approx(expected, rel=1e-12)


def test_prediction_only_class_is_excluded_from_matrix_but_counted_as_error(spark):
    rows = [(0, 2, 1), (0, 0, 1), (1, 1, 1), (1, 0, 1)]
    cells_df = create_small_dataframe(
        spark, rows, "label int, prediction int, n_pairs bigint"
    )
    assert to_sorted_tuples(metrics.build_confusion_matrix(cells_df, [])) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 1),
    ]
    summary = (
        metrics.summarise_metrics(cells_df, [])
        .select(*metrics.HEADLINE_METRICS)
        .first()
    )
    assert list(summary) == pytest.approx([0.5, 0.75, 0.5, 7 / 12])


@pytest.mark.parametrize("rows_per_band", [1, 7, 10_000])
def test_ranking_metrics_are_exact_for_any_band_size(spark, rows_per_band):
    rng = random.Random(4)
    rows = [
        ("m", rng.choice([0.0, 1.0]), rng.choice([0.5, round(rng.random(), 2)]))
        for _ in range(200)
    ]
    positives, negatives = (
        [score for _, label, score in rows if label == target] for target in (1, 0)
    )
    roc_auc = sum((p > n) + (p == n) / 2 for p, n in product(positives, negatives)) / (
        len(positives) * len(negatives)
    )
    precisions = [
        sum(x >= p for x in positives) / sum(x >= p for x in positives + negatives)
        for p in positives
    ]
    scored_df = create_small_dataframe(
        spark, rows, "model string, label double, probability double"
    )
    actual = ranking.compute_ranking_metrics(
        scored_df, ["model"], rows_per_band
    ).first()
    assert actual.roc_area == pytest.approx(roc_auc)
    assert actual.average_precision == pytest.approx(sum(precisions) / len(positives))


def test_writes_one_report_per_run_in_expected_format(spark, make_tables, tmp_path):
    prediction_log = [
        *make_prediction_rows(1, "rf_target", {(0, 0): 1, (0, 1): 3}),
        *make_prediction_rows(1, "lr_type", {(0, 0): 10, (0, 1): 2, (1, 1): 4}),
        *make_prediction_rows(1, "svm_type", {(0, 0): 5}),
        *make_prediction_rows(
            2, "lr_topic", {(label, label): 1 for label in range(14)}
        ),
    ]
    evaluation.write_evaluation_report(
        spark, make_tables(holdout_pairs=prediction_log), str(tmp_path / "out")
    )
    [first_report], [second_report] = (
        (tmp_path / "out" / f"run_id={run_id}").glob("part-*") for run_id in (1, 2)
    )
    assert first_report.read_text() == REPORT
    assert second_report.read_text().splitlines()[14] == "0.0  " * 13 + "1.0  "
