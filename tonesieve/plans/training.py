"""Jobs that tune, train, evaluate and inspect the six models."""

from contextlib import AbstractContextManager

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from tonesieve import specs
from tonesieve.models import inspection, label_review, promotion, runs, store, tuning
from tonesieve.models.examples import materialise_examples, stored_folds
from tonesieve.models.restartable import ResumableTrainingRun
from tonesieve.models.scoring import predict_labels
from tonesieve.operators.features import with_terms
from tonesieve.operators.labels import label_comments
from tonesieve.operators.sampling import downsample_non_toxic
from tonesieve.plans.ingest import merge_labelled_deliveries
from tonesieve.plans.inputs import (
    read_delivered_comments,
    read_labelled_archive,
    read_incoming_comments,
)
from tonesieve.schema import LABEL_COLUMNS, TOPIC, TYPE
from tonesieve.sources.deliveries import read_csv_by_line
from tonesieve.sources.storage import (
    new_shared_path,
    resolve_output_folder,
    scratch_folder,
)
from tonesieve.sources.tables import (
    materialise,
    read_stop_words,
    scratch_table,
    write_table,
)
from tonesieve.specs import DEFAULT_FEATURE_WIDTH, ModelSpec, Setting

MODELS_PER_ATTEMPT = 3

# Keep the number of weights per class small enough to inspect manually.
INTERPRETABLE_SETTING = Setting(num_features=100, reg_param=0.1)


def train_and_report(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered files: label, balance, tune and evaluate six models, and report.

    Returns one row per model, with its row counts, confusion matrix and metrics.
    ``python -m tonesieve INPUT OUTPUT`` does the same for CSV files in storage.
    """
    comments_df = read_delivered_comments(spark, tables_dir)
    return runs.evaluate_all(comments_df, read_stop_words(spark, tables_dir), output)


def train_from_single_csv(
    spark: SparkSession,
    csv_location: str,
    output: str | None = None,
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Run the full pipeline on one large CSV; the parallel line-based read truncates multi-line comments.

    Returns the ``train_and_report`` result with the labelled and toxic row counts and the best
    hyperparameters. ``stop_words`` defaults to Spark's English list.
    """
    output = resolve_output_folder(spark, output, "report")
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    with scratch_table(
        label_comments(read_csv_by_line(spark, csv_location)), "labelled"
    ) as labelled_df:
        n_toxic = count_if(col("target") == 1)
        counts = labelled_df.agg(
            count("*").alias("labelled_rows"), n_toxic.alias("toxic_rows")
        ).first()
        results_df = runs.evaluate_labelled(labelled_df, stop_words, output)
    count_columns = [
        lit(n).cast("long").alias(name) for name, n in counts.asDict().items()
    ]
    return results_df.select(
        "model", "title", *count_columns, *results_df.drop("model", "title").columns
    )


def lr_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the logistic regression that predicts whether a comment is toxic."""
    return _tune_on_archive(spark, tables_dir, specs.LR_TARGET)


def lr_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the multinomial regression that predicts a comment's toxicity type."""
    return _tune_on_archive(spark, tables_dir, specs.LR_TYPE)


def lr_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the multinomial regression that predicts a comment's identity topic."""
    return _tune_on_archive(spark, tables_dir, specs.LR_TOPIC)


def rf_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the random forest that predicts whether a comment is toxic."""
    return _tune_on_archive(spark, tables_dir, specs.RF_TARGET)


def rf_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the random forest that predicts a comment's toxicity type."""
    return _tune_on_archive(spark, tables_dir, specs.RF_TYPE)


def rf_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the random forest that predicts a comment's identity topic."""
    return _tune_on_archive(spark, tables_dir, specs.RF_TOPIC)


def cv_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate the six models' 27 hyperparameter settings on the full archive and flag the best per model."""
    labelled_df = read_labelled_archive(spark, tables_dir)
    with stored_folds(labelled_df, read_stop_words(spark, tables_dir)) as examples_df:
        return tuning.grid_scores(specs.MODELS, examples_df)


def resume_model_training(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    models_per_attempt: int = MODELS_PER_ATTEMPT,
) -> DataFrame:
    """Train the six models in attempts that each resume from the state persisted in ``output``.

    Each attempt fits at most ``models_per_attempt`` models. Rerunning the job with the same ``output``
    resumes an interrupted run; a completed run refits nothing.
    """
    if models_per_attempt < 1:
        raise ValueError("An attempt has to fit at least one model.")
    run = ResumableTrainingRun(spark, output or new_shared_path(spark, "training-run"))
    labelled_df = read_labelled_archive(spark, tables_dir)
    stop_words = read_stop_words(spark, tables_dir)
    while run.pending():
        run.attempt(labelled_df, stop_words, models_per_attempt)
    return run.results()


def train_save_and_score(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Train the three regressions on the archive, save and reload them, and score incoming comments.

    ``output/models`` is a model store that every scoring job can read; ``output/predictions`` holds the result.
    """
    output = resolve_output_folder(spark, output, "scored-comments")
    labelled_df = read_labelled_archive(spark, tables_dir)
    stop_words = read_stop_words(spark, tables_dir)
    store.save_models(
        spark,
        runs.fit_default_models(specs.REGRESSIONS, labelled_df, stop_words),
        f"{output}/models",
    )
    regressions = store.load_regressions(spark, f"{output}/models", specs.REGRESSIONS)
    scored_df = predict_labels(
        read_incoming_comments(spark, tables_dir), stop_words, regressions
    )
    predictions_df = scored_df.select(
        "id", "received_at", "probability", *LABEL_COLUMNS
    )
    return write_table(predictions_df, f"{output}/predictions")


def retrain_and_promote(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the six models on the current labels and promote those that outperform the production models.

    Writes a new model store to ``output`` and leaves the existing store unchanged. Returns the weighted F1
    on the stable test set for the production, candidate and published versions of each model.
    """
    output = resolve_output_folder(spark, output, "models")
    with scratch_folder(spark, "current-labels") as scratch_dir:
        labelled_df = merge_labelled_deliveries(
            spark, tables_dir, f"{scratch_dir}/table", batches=1
        )
        return promotion.retrain(
            labelled_df, read_stop_words(spark, tables_dir), tables_dir, output
        )


def out_of_fold_errors(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Compute out-of-fold regression scores for the archived comments to find possible label errors.

    The ``disputed`` rows, whose label the model confidently contradicts, are also written to ``output``.
    """
    output = resolve_output_folder(spark, output, "disputed-labels")
    scored_df = label_review.score_out_of_fold(
        read_labelled_archive(spark, tables_dir), read_stop_words(spark, tables_dir)
    )
    materialised_df = materialise(scored_df, "out-of-fold")
    materialised_df.filter("disputed").write.parquet(output)
    return materialised_df


def balancing_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how downsampling the non-toxic class by half affects true and false positives."""
    labelled_df = _read_archive_for_model(spark, tables_dir, specs.LR_TARGET)
    return runs.compare_balancing(labelled_df, read_stop_words(spark, tables_dir))


def lr_converged_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the binary toxicity regression to convergence and list its weights; bucket -1 is the intercept."""
    spec = specs.LR_TARGET
    with _materialise_model_examples(
        spark, tables_dir, spec, DEFAULT_FEATURE_WIDTH
    ) as examples_df:
        weights_df = inspection.converged_weights(
            spec, spec.default_setting, examples_df
        )
    return weights_df.select("bucket", "weight", exp("weight").alias("odds_ratio"))


def multinomial_converged_weights(
    spark: SparkSession, tables_dir: str, setting: Setting = INTERPRETABLE_SETTING
) -> DataFrame:
    """Fit the toxicity type regression to convergence and list per-class weights; bucket -1 is the intercept."""
    with _materialise_model_examples(
        spark, tables_dir, specs.LR_TYPE, setting.num_features
    ) as examples_df:
        weights_df = inspection.converged_weights(specs.LR_TYPE, setting, examples_df)
    return weights_df.withColumnRenamed("label", TYPE.column).withColumn(
        "factor", exp("weight")
    )


def lr_training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the binary toxicity regression's objective history over its ten iterations to check convergence."""
    with _materialise_model_examples(
        spark, tables_dir, specs.LR_TARGET, DEFAULT_FEATURE_WIDTH
    ) as examples_df:
        return inspection.training_curves(examples_df, DEFAULT_FEATURE_WIDTH)


def rf_export_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the binary toxicity forest and list its nodes with the number of comments that reach each."""
    with _materialise_model_examples(
        spark, tables_dir, specs.RF_TARGET, DEFAULT_FEATURE_WIDTH
    ) as examples_df:
        return inspection.toxicity_trees(examples_df, DEFAULT_FEATURE_WIDTH)


def rf_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank buckets by feature importance for each of the three tuned forests, with their most frequent terms."""
    stop_words = read_stop_words(spark, tables_dir)
    balanced_df = downsample_non_toxic(read_labelled_archive(spark, tables_dir))
    with stored_folds(balanced_df, stop_words) as examples_df:
        forests = tuning.tune(specs.FORESTS, examples_df)
    return inspection.important_buckets(forests, with_terms(balanced_df, stop_words))


def _read_archive_for_model(
    spark: SparkSession, tables_dir: str, spec: ModelSpec
) -> DataFrame:
    """Read the labelled archive, dropping labels the model doesn't use so their score columns are pruned."""
    unused_labels = [kind.column for kind in (TYPE, TOPIC) if kind is not spec.kind]
    return read_labelled_archive(spark, tables_dir).drop(*unused_labels)


def _tune_on_archive(
    spark: SparkSession, tables_dir: str, spec: ModelSpec
) -> DataFrame:
    labelled_df = _read_archive_for_model(spark, tables_dir, spec)
    return runs.tune_and_predict(spec, labelled_df, read_stop_words(spark, tables_dir))


def _materialise_model_examples(
    spark: SparkSession, tables_dir: str, spec: ModelSpec, width: int
) -> AbstractContextManager[DataFrame]:
    return materialise_examples(
        _read_archive_for_model(spark, tables_dir, spec),
        read_stop_words(spark, tables_dir),
        [width],
    )
