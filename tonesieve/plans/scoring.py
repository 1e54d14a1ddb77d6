"""Jobs that score comments with the production models and monitor those models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonesieve.models import bias, inspection, monitoring, scoring, store
from tonesieve.models.stored import StoredModel
from tonesieve.operators.drift import compute_daily_drift
from tonesieve.operators.features import with_terms
from tonesieve.operators.labels import label_comments
from tonesieve.operators.metrics import HEADLINE_METRICS
from tonesieve.plans.inputs import (
    read_archive_terms,
    read_delivered_comments,
    read_incoming_comments,
)
from tonesieve.sources.tables import read_stop_words, read_table
from tonesieve.specs import (
    FORESTS,
    LR_TARGET,
    LR_TOPIC,
    LR_TYPE,
    REGRESSION,
    REGRESSIONS,
)


def linear_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each incoming comment for toxicity, returning the log odds, probability and 0/1 prediction."""
    return _score_incoming_comments(spark, tables_dir).select(
        "id", "received_at", "margin", "probability", "prediction"
    )


def multinomial_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each incoming comment's type and topic with the stored regressions, one row per model."""
    return _predict_incoming_comments(
        spark,
        tables_dir,
        store.load_regressions(spark, tables_dir, [LR_TYPE, LR_TOPIC]),
    )


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each incoming comment's labels with every stored random forest, one row per model."""
    return _predict_incoming_comments(
        spark, tables_dir, store.load_forests(spark, tables_dir)
    )


def family_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate the regression and random forest predictions on incoming comments for each label."""
    regressions = store.load_regressions(spark, tables_dir, REGRESSIONS)
    forests = store.load_forests(spark, tables_dir, FORESTS)
    stop_words = read_stop_words(spark, tables_dir)
    return monitoring.count_agreement(
        read_incoming_comments(spark, tables_dir), stop_words, regressions, forests
    )


def influential_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the terms in incoming comments that contribute most to each class of the stored regressions."""
    comments_df = scoring.filter_non_null_text(
        read_incoming_comments(spark, tables_dir)
    )
    return inspection.strongest_terms(
        with_terms(comments_df, read_stop_words(spark, tables_dir)),
        store.list_models(spark, tables_dir, REGRESSION),
        read_table(spark, tables_dir, "linear_weights"),
    )


def article_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a moderation queue per article with the ten incoming comments most likely to be toxic."""
    return scoring.build_review_queues(_score_incoming_comments(spark, tables_dir))


def stored_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate every production model on newly delivered annotations to identify which need retraining.

    Comments are deduplicated to their latest annotation. A model whose ``accuracy`` has fallen to
    ``majority_share`` is no better than the majority-class baseline.
    """
    models = store.load_models(spark, tables_dir)
    delivered_df = label_comments(
        read_delivered_comments(spark, tables_dir), "delivered_at", "file_id"
    )
    labelled_df = monitoring.latest_annotations(delivered_df)
    metrics_df = monitoring.judge_models(
        labelled_df, read_stop_words(spark, tables_dir), models
    )
    return metrics_df.select(
        "model", "n_pairs", *HEADLINE_METRICS, "macro_f1", "majority_share"
    )


def identity_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the stored binary toxicity regression's error rates for each identity subgroup.

    Returns one row for each of the 24 identities that the archive mentions. Use the 'rated' row (comments with
    identity annotations) as the baseline; the 'all' row also includes unrated comments. Comments with an
    unparseable target are excluded.
    """
    return bias.compute_error_rates(_score_archive_with_groups(spark, tables_dir))


def identity_bias_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute threshold-independent bias AUCs per identity for the stored binary toxicity regression.

    A low ``bpsn_auc`` means that non-toxic comments mentioning the identity rank above toxic ones that don't.
    """
    return bias.compute_bias_aucs(_score_archive_with_groups(spark, tables_dir))


def feed_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure daily drift in the term distribution of incoming comments relative to the archive."""
    feed_df = with_terms(
        scoring.filter_non_null_text(read_incoming_comments(spark, tables_dir)),
        read_stop_words(spark, tables_dir),
    )
    return compute_daily_drift(feed_df, read_archive_terms(spark, tables_dir))


def _score_archive_with_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    [model] = store.load_regressions(spark, tables_dir, [LR_TARGET])
    comments_df = read_table(spark, tables_dir, "raw_comments")
    return bias.score_with_groups(
        comments_df, read_stop_words(spark, tables_dir), model
    )


def _score_incoming_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    [model] = store.load_regressions(spark, tables_dir, [LR_TARGET])
    return scoring.score_toxicity(
        read_incoming_comments(spark, tables_dir),
        read_stop_words(spark, tables_dir),
        model,
    )


def _predict_incoming_comments(
    spark: SparkSession, tables_dir: str, models: Sequence[StoredModel]
) -> DataFrame:
    stop_words = read_stop_words(spark, tables_dir)
    predictions_df = scoring.predict_per_model(
        read_incoming_comments(spark, tables_dir), stop_words, models
    )
    return predictions_df.select(
        "id", "received_at", "model", "prediction", "probability"
    )
