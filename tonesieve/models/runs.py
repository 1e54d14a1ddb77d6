"""End-to-end pipelines that train and evaluate models on labelled comments."""

from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from tonesieve.functions.draws import DEFAULT_SEED
from tonesieve.models.concurrency import run_concurrently, choose_fit_parallelism
from tonesieve.models.examples import materialise_examples, stored_folds
from tonesieve.models.fitting import Classifier, fit
from tonesieve.models.tuning import holdout_cells, tune
from tonesieve.operators import sampling
from tonesieve.operators.classes import (
    sort_classes_by_frequency,
    count_all_classes,
    count_classes,
)
from tonesieve.operators.features import with_vectors
from tonesieve.operators.labels import label_comments, label_as_string
from tonesieve.operators.metrics import HEADLINE_METRICS, summarise_metrics
from tonesieve.operators.report import build_report_lines, write_reports
from tonesieve.operators.sampling import TEST, TRAIN, UNUSED
from tonesieve.schema import TARGET
from tonesieve.sources.storage import resolve_output_folder
from tonesieve.sources.tables import create_small_dataframe
from tonesieve.specs import DEFAULT_FEATURE_WIDTH, LR_TARGET, MODELS, ModelSpec

_EVALUATION_SCHEMA = (
    "model string, title string, train_rows bigint, test_rows bigint, num_features int, reg_param double, "
    "classes array<string>, confusion array<array<bigint>>"
)
_VARIANT_SCHEMA = (
    "variant string, train_rows bigint, test_rows bigint, test_toxic bigint, "
    "true_positives bigint, false_positives bigint"
)


def evaluate_all(
    comments: DataFrame,
    stop_words: Sequence[str],
    output_folder: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label, balance and shuffle annotated comments, tune and evaluate all six models, and write the report.

    ``output_folder`` is validated first, so that a path conflict fails before training starts. The
    result has one row per model, with its confusion matrix and metrics.
    """
    return evaluate_labelled(
        label_comments(comments), stop_words, output_folder, seed
    ).drop("num_features", "reg_param")


def evaluate_labelled(
    labelled: DataFrame,
    stop_words: Sequence[str],
    output_folder: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like ``evaluate_all``, but for already labelled comments. Each row also includes the best hyperparameters."""
    spark = labelled.sparkSession
    output_folder = resolve_output_folder(spark, output_folder, "report")
    balanced_df = sampling.shuffle(sampling.downsample_non_toxic(labelled, seed), seed)
    with stored_folds(balanced_df, stop_words, seed) as examples:

        def evaluate_classifier(classifier: Classifier) -> tuple:
            return _build_evaluation_row(
                classifier, holdout_cells(classifier, examples, seed).collect()
            )

        rows = run_concurrently(
            spark, evaluate_classifier, tune(MODELS, examples, seed)
        )
    # Coalesce the six rows into one partition so that grouping them needs no shuffle.
    results_df = create_small_dataframe(spark, rows, _EVALUATION_SCHEMA).coalesce(1)
    confusion_df = (
        results_df.select("model", posexplode("confusion").alias("label", "row"))
        .select("model", "label", posexplode("row").alias("prediction", "n_pairs"))
        .filter(col("n_pairs") > 0)
    )
    write_reports(build_report_lines(confusion_df), output_folder)
    return results_df.join(
        summarise_metrics(confusion_df, ["model"]).select("model", *HEADLINE_METRICS),
        "model",
        "left",
    )


def tune_and_predict(
    spec: ModelSpec,
    labelled: DataFrame,
    stop_words: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance labelled comments, tune one model on its training split and predict on its test split.

    Every comment is returned with its ``label``, its ``subset`` ('train', 'test' or 'unused') and the best
    hyperparameters. Only test rows have a ``prediction`` and ``probability``.
    """
    subset = when(
        sampling.is_kept(seed), sampling.assign_random_subset(spec.name, seed)
    ).otherwise(UNUSED)
    split_df = labelled.withColumn("subset", subset)
    with stored_folds(
        split_df.filter(col("subset") == TRAIN), stop_words, seed
    ) as examples:
        [classifier] = tune([spec], examples, seed)
    is_test = col("subset") == TEST
    hyperparams = classifier.setting
    # Blank the text of non-test rows, so that one scan returns all rows but tokenises only the test rows.
    masked_df = split_df.withColumn(
        "comment_text", when(is_test, col("comment_text")).otherwise("")
    )
    return classifier.predict(
        with_vectors(masked_df, stop_words, [hyperparams.num_features])
    ).select(
        "id",
        label_as_string(spec.kind).alias("label"),
        "subset",
        *(
            when(is_test, col("predicted")[field]).alias(field)
            for field in ("prediction", "probability")
        ),
        *(
            lit(value).alias(name)
            for name, value in asdict(hyperparams).items()
            if value is not None
        ),
    )


def fit_default_models(
    specs: Sequence[ModelSpec], labelled: DataFrame, stop_words: Sequence[str]
) -> list[Classifier]:
    """Fit production models on all labelled rows, using their default hyperparameters."""
    spark = labelled.sparkSession
    with materialise_examples(
        labelled, stop_words, [DEFAULT_FEATURE_WIDTH]
    ) as examples:
        class_counts = count_all_classes(examples)

        def fit_default(spec: ModelSpec) -> Classifier:
            return fit(spec, spec.default_setting, examples, class_counts[spec.kind])

        return run_concurrently(
            spark,
            fit_default,
            specs,
            choose_fit_parallelism(spark, class_counts[TARGET].total()),
        )


def compare_balancing(labelled: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Train the toxicity regression with and without class balancing; evaluate both on the same unbalanced holdout."""
    spark = labelled.sparkSession
    split_df = sampling.with_stable_split(labelled).withColumn(
        "held_out", sampling.in_stable_holdout()
    )
    variant_filters = {"all": ~col("held_out"), "balanced": col("subset") == TRAIN}
    is_toxic = col("target") == 1
    is_flagged = col("predicted.prediction") == "1"
    with materialise_examples(
        split_df.drop("id", "fold"), stop_words, [DEFAULT_FEATURE_WIDTH]
    ) as examples:

        def train_and_evaluate(variant: str) -> tuple:
            train_df = examples.filter(variant_filters[variant])
            classifier = fit(
                LR_TARGET,
                LR_TARGET.default_setting,
                train_df,
                count_classes(train_df, TARGET),
            )
            counts_df = classifier.predict(examples.filter("held_out")).agg(
                count("*"),
                count_if(is_toxic),
                count_if(is_flagged & is_toxic),
                count_if(is_flagged & ~is_toxic),
            )
            return variant, classifier.n_rows, *counts_df.first()

        rows = run_concurrently(
            spark,
            train_and_evaluate,
            variant_filters,
            choose_fit_parallelism(spark, examples.count()),
        )
    return create_small_dataframe(spark, rows, _VARIANT_SCHEMA)


def _build_evaluation_row(
    classifier: Classifier, confusion_cells: Sequence[Row]
) -> tuple:
    """Build a model's evaluation row. Classes are ordered by training frequency, with unseen classes last."""
    pair_counts = {
        (cell.label, cell.prediction): cell.n_pairs for cell in confusion_cells
    }
    observed_classes = {
        name for pair in pair_counts for name in pair if name is not None
    }
    classes = sort_classes_by_frequency(
        {name: classifier.class_sizes.get(name, 0) for name in observed_classes}
    )
    confusion_matrix = [
        [pair_counts.get((actual, predicted), 0) for predicted in classes]
        for actual in classes
    ]
    spec = classifier.spec
    row_counts = (classifier.n_rows, sum(pair_counts.values()))
    return (
        spec.name,
        spec.title,
        *row_counts,
        *astuple(classifier.setting),
        list(classes),
        confusion_matrix,
    )
