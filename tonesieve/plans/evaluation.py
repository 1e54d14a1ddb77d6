"""Jobs that evaluate earlier training runs from their logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonesieve.operators import metrics, ranking, report
from tonesieve.operators.metrics import HEADLINE_METRICS, RUN_MODEL_KEYS
from tonesieve.sources.storage import resolve_output_folder
from tonesieve.sources.tables import materialise, read_table, scratch_table


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the confusion matrix for each tested model, including zero-count cells."""
    return metrics.build_confusion_matrix(
        _load_confusion_cells(spark, tables_dir), RUN_MODEL_KEYS
    )


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each tested model, one ``metric`` per row."""
    summary_df = metrics.summarise_metrics(
        _load_confusion_cells(spark, tables_dir), RUN_MODEL_KEYS
    )
    return summary_df.unpivot(
        list(RUN_MODEL_KEYS), list(HEADLINE_METRICS), "metric", "value"
    )


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, since weighted averages hide performance on rare classes."""
    return metrics.compute_class_metrics(
        _load_confusion_cells(spark, tables_dir), RUN_MODEL_KEYS
    )


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each model with the majority-class baseline and flag models that predict only one class."""
    return metrics.summarise_metrics(
        _load_confusion_cells(spark, tables_dir), RUN_MODEL_KEYS
    ).select(
        *RUN_MODEL_KEYS,
        "majority_label",
        "majority_share",
        "accuracy",
        "extra_right",
        "minority_recall",
        "macro_f1",
        "one_class_only",
    )


def metrics_by_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each model per publication to find the sites where it underperforms."""
    keys = [*RUN_MODEL_KEYS, "publication_id"]
    cells_df = _load_confusion_cells(spark, tables_dir, keys).filter(
        col("publication_id").isNotNull()
    )
    return metrics.summarise_metrics(cells_df, keys).select(
        *keys,
        "n_pairs",
        "accuracy",
        "weighted_precision",
        "weighted_f1",
        "majority_share",
    )


def compare_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare logistic regression and random forest on the intersection of their test sets."""
    return metrics.head_to_head(
        metrics.filter_valid_pairs(read_table(spark, tables_dir, "holdout_pairs"))
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off for the toxic class at cutoffs from 5% to 95%."""
    return ranking.sweep_cutoffs(_read_scored_pairs(spark, tables_dir), RUN_MODEL_KEYS)


def ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute threshold-independent metrics (ROC AUC, average precision) for each binary toxicity model."""
    return ranking.compute_ranking_metrics(
        _read_scored_pairs(spark, tables_dir), RUN_MODEL_KEYS
    )


def probability_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each binary toxicity model's predicted probabilities with the observed toxic rates."""
    return ranking.compute_calibration(
        _read_scored_pairs(spark, tables_dir), RUN_MODEL_KEYS
    )


def select_best_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each model's best hyperparameters from its logged cross-validation predictions."""
    return metrics.select_best_settings(read_table(spark, tables_dir, "fold_pairs"))


def write_evaluation_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's text report to ``output/run_id=.../`` as a single file, and return the lines."""
    output = resolve_output_folder(spark, output, "reports")
    with scratch_table(_load_confusion_cells(spark, tables_dir), "cells") as cells_df:
        lines_df = materialise(
            report.build_report_lines(cells_df.repartition("run_id"), ["run_id"]),
            "report-lines",
        )
    report.write_reports(lines_df, output, ["run_id"])
    return lines_df


def _read_scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.filter_scored_pairs(read_table(spark, tables_dir, "holdout_pairs"))


def _load_confusion_cells(
    spark: SparkSession, tables_dir: str, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Compute confusion counts from the holdout predictions, partitioned by ``keys`` to avoid later shuffles."""
    predictions_df = metrics.filter_valid_pairs(
        read_table(spark, tables_dir, "holdout_pairs")
    )
    return metrics.count_confusion_cells(predictions_df, keys).repartition(*keys)
