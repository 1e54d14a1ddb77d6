"""Detect likely label errors using high-confidence out-of-fold predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tonesieve.functions.draws import portable_hash_bucket
from tonesieve.functions.numbers import sigmoid
from tonesieve.models.concurrency import run_concurrently, choose_fit_parallelism
from tonesieve.models.examples import materialise_examples
from tonesieve.models.fitting import FittedRegression, fit_to_convergence
from tonesieve.models.scoring import TOXIC_CLASS_INDEX
from tonesieve.operators.classes import count_classes
from tonesieve.operators.features import with_vectors
from tonesieve.operators.sampling import NUM_FOLDS
from tonesieve.schema import TARGET
from tonesieve.specs import DEFAULT_FEATURE_WIDTH, LR_TARGET

# Probability thresholds: a toxic label is disputed below the first, and a non-toxic label above the second.
SURELY_HARMLESS, SURELY_TOXIC = 0.1, 0.9


def score_out_of_fold(labelled: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each comment with its portable hash-based ``fold``, toxicity ``probability`` and ``disputed`` flag.

    The probability comes from a regression fitted to convergence on the other folds, and is null if those
    folds do not contain both classes.
    """
    spark, fold = labelled.sparkSession, col("fold")
    folds_df = labelled.select(
        "id",
        "target",
        "comment_text",
        portable_hash_bucket("id", "fold", NUM_FOLDS).alias("fold"),
    )
    with materialise_examples(
        folds_df.drop("id"), stop_words, [DEFAULT_FEATURE_WIDTH]
    ) as examples:

        def fit_fold_margin(holdout_fold: int) -> Column:
            train_df = examples.filter(fold != holdout_fold)
            classifier = fit_to_convergence(
                LR_TARGET,
                LR_TARGET.default_setting,
                train_df,
                count_classes(train_df, TARGET),
            )
            margin = (
                classifier.stored.margin(TOXIC_CLASS_INDEX)
                if isinstance(classifier, FittedRegression)
                else None
            )
            return when(fold == holdout_fold, margin).cast("double")

        margins = run_concurrently(
            spark,
            fit_fold_margin,
            range(NUM_FOLDS),
            choose_fit_parallelism(spark, examples.count()),
        )
    vectorised_df = with_vectors(
        folds_df.withColumn("text", col("comment_text")),
        stop_words,
        [DEFAULT_FEATURE_WIDTH],
    )
    scored_df = vectorised_df.withColumnRenamed("text", "comment_text").select(
        *folds_df.columns, sigmoid(coalesce(*margins)).alias("probability")
    )
    probability = col("probability")
    is_disputed = when(col("target") == 1, probability < SURELY_HARMLESS).otherwise(
        probability > SURELY_TOXIC
    )
    return scored_df.withColumn("disputed", coalesce(is_disputed, lit(False)))
