"""Score comments with stored models.

Each task scores rows independently with its own copy of the model. This needs no shuffle or row key, so it
works for both batch and streaming input, and duplicate or edited comments are each scored on their own text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct

from tonesieve.functions.numbers import sigmoid
from tonesieve.models.stored import PREDICTION_TYPE, StoredModel, StoredRegression
from tonesieve.operators.features import with_vectors
from tonesieve.operators.grouping import top_n_per_group
from tonesieve.schema import TOPIC, TYPE

TOXIC_CLASS_INDEX = 1
REVIEW_QUEUE_SIZE = 10


def filter_non_null_text(comments: DataFrame) -> DataFrame:
    """Drop comments with null text, which cannot be scored."""
    return comments.filter(col("comment_text").isNotNull())


def vectorise_for_models(
    comments: DataFrame, stop_words: Sequence[str], models: Sequence[StoredModel]
) -> DataFrame:
    """Replace each non-null text with the models' feature vectors, hashing once per distinct width."""
    return with_vectors(
        filter_non_null_text(comments),
        stop_words,
        (model.num_features for model in models),
    )


def with_toxicity_scores(
    vectorised_df: DataFrame, model: StoredRegression
) -> DataFrame:
    """Add the toxicity ``margin`` (log odds), ``probability`` and 0/1 ``prediction`` columns."""
    margin = col("margin")
    return vectorised_df.withColumn(
        "margin", model.margin(TOXIC_CLASS_INDEX)
    ).withColumns(
        {"probability": sigmoid(margin), "prediction": (margin > 0).cast("int")}
    )


def score_toxicity(
    comments: DataFrame, stop_words: Sequence[str], model: StoredRegression
) -> DataFrame:
    """Vectorise raw comments and score them with ``with_toxicity_scores``."""
    return with_toxicity_scores(
        vectorise_for_models(comments, stop_words, [model]), model
    )


def predict_labels(
    comments: DataFrame,
    stop_words: Sequence[str],
    regressions: Sequence[StoredRegression],
) -> DataFrame:
    """Predict ``target`` (with its ``probability``), type and topic, using the three regressions in that order."""
    target_model, type_model, topic_model = regressions
    scored_df = with_toxicity_scores(
        vectorise_for_models(comments, stop_words, regressions), target_model
    )
    return scored_df.withColumnRenamed("prediction", "target").withColumns(
        {
            TYPE.column: type_model.predict()["prediction"],
            TOPIC.column: topic_model.predict()["prediction"],
        }
    )


def predict_per_model(
    comments: DataFrame, stop_words: Sequence[str], models: Sequence[StoredModel]
) -> DataFrame:
    """Return one row per comment and ``model``, with its ``label_kind``, ``prediction`` and ``probability``."""
    predictions = [
        struct(lit(model.name), lit(model.label_kind), model.predict())
        for model in models
    ]
    prediction_schema = (
        f"struct<model: string, label_kind: string, best: {PREDICTION_TYPE}>"
    )
    return (
        vectorise_for_models(comments, stop_words, models)
        .select("*", inline(array(*predictions).cast(f"array<{prediction_schema}>")))
        .select("*", "best.*")
        .drop("best")
    )


def build_review_queues(scored_df: DataFrame, n: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """Return the top ``n`` flagged comments per article by margin, using each comment's latest version."""
    latest_df = (
        scored_df.filter(col("article_id").isNotNull())
        .groupBy("article_id", "id")
        .agg(F.max(struct("received_at", "margin"))["margin"].alias("margin"))
    )
    flagged_df = latest_df.filter(col("margin") > 0)
    queues_df = top_n_per_group(
        flagged_df, ["article_id"], [desc("margin"), col("id")], n, "queue_rank"
    )
    # Count separately from the ranking, because a window count would send all of an article's rows to one task.
    counts_df = flagged_df.groupBy("article_id").agg(count("*").alias("n_flagged"))
    return queues_df.join(counts_df, "article_id").select(
        "article_id",
        "queue_rank",
        "id",
        sigmoid(col("margin")).alias("probability"),
        "n_flagged",
    )
