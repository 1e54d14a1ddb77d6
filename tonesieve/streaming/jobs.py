"""Streaming jobs that each watch a folder of Parquet files and maintain one output table.

No job sets a watermark, because late-arriving rows must never be dropped.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, struct, unhex, window
from pyspark.sql.streaming import DataStreamWriter

from tonesieve.models.scoring import predict_labels, score_toxicity
from tonesieve.models.stored import StoredRegression
from tonesieve.operators.labels import label_comments
from tonesieve.operators.metrics import (
    HEADLINE_METRICS,
    RUN_MODEL_KEYS,
    summarise_metrics,
    filter_valid_pairs,
)
from tonesieve.schema import LABELLED_COLUMNS, LABELLED_SCHEMA, TOPIC, TYPE
from tonesieve.sources.deliveries import (
    split_files_by_size,
    parse_records,
    split_records,
)
from tonesieve.sources.tables import scratch_table
from tonesieve.streaming.base import AppendOnlyJob, UpsertJob

# A comment is late if it is received more than this long after it was created.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

# Keep unbounded state in RocksDB on the executors' disks, and checkpoint only its changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LabelFilesJob(AppendOnlyJob):
    """Parses, cleans and labels delivered CSV files, appending each file's rows exactly once."""

    feed = "comment_files"
    schema = f"file_id bigint, {LABELLED_SCHEMA}"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        labelled = label_comments(
            parse_records(split_files_by_size(stream_df, split_records)), "file_id"
        )
        return self._append(labelled.select("file_id", *LABELLED_COLUMNS))


class ScoreCommentsJob(AppendOnlyJob):
    """Appends the three predicted labels for each comment version, dropping duplicate deliveries.

    Duplicates can arrive at any time, so the state keeps every version, using a digest in place of its text.
    """

    feed = "incoming_comments"
    schema = (
        "id bigint, received_at timestamp, target int, probability double, "
        "toxicity_type string, toxicity_topic string"
    )
    default_settings = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Sequence[str],
        models: Sequence[StoredRegression],
    ):
        super().__init__(spark, output)
        self._stop_words = stop_words
        self._models = models

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        dedup_keys = ["id", "received_at", "digest"]
        hashed = stream_df.withColumn("digest", unhex(sha2("comment_text", 256)))
        scored = predict_labels(hashed, self._stop_words, self._models).select(
            *dedup_keys, "target", "probability", TYPE.column, TOPIC.column
        )
        return self._append(
            _deduplicate_within_arrow_batches(scored)
            .dropDuplicates(dedup_keys)
            .drop("digest")
        )


class LatestScoresJob(UpsertJob):
    """Maintains one row per comment, with its latest version's score and whether any version was flagged.

    The output table is the only state. Rows are merged with ``max``, so replaying a batch is idempotent.
    """

    feed = "incoming_comments"
    schema = (
        "id bigint, received_at timestamp, margin double, probability double, prediction int, "
        "ever_flagged boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Sequence[str],
        model: StoredRegression,
    ):
        super().__init__(spark, output, ["id"])
        self._stop_words = stop_words
        self._model = model

    def result(self) -> DataFrame:
        return super().result().drop("margin")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_flagged = (col("prediction") == 1).alias("ever_flagged")
        scored = score_toxicity(stream_df, self._stop_words, self._model).select(
            "id", "received_at", "margin", "probability", "prediction", is_flagged
        )
        return scored.writeStream.foreachBatch(lambda batch, _: self._store(batch))

    def _store(self, scored: DataFrame) -> None:
        with scratch_table(
            self._changes(scored.withColumn("is_stored", lit(False))), "scores"
        ) as batch:
            existing = self.table.read_matching(batch).withColumn(
                "is_stored", lit(True)
            )
            self.table.upsert(self._changes(existing.unionByName(batch)))

    @staticmethod
    def _changes(scores: DataFrame) -> DataFrame:
        """Merge scores into one row per id, omitting ids whose existing (``is_stored``) row is unchanged."""
        version_struct = struct(
            "received_at", "margin", "probability", "prediction", "is_stored"
        )
        flag_struct = struct("ever_flagged", "is_stored")
        return (
            scores.groupBy("id")
            .agg(
                F.max(version_struct).alias("latest"), F.max(flag_struct).alias("flag")
            )
            .filter("NOT (latest.is_stored AND flag.is_stored)")
            .select("id", "latest.*", "flag.ever_flagged")
        )


class HourlyFlagRateJob(UpsertJob):
    """Maintains the comment flag rate per publication and UTC hour of creation.

    The state is three counters per publication and hour. Each batch upserts the new totals of the affected
    windows, so late rows update earlier windows and replaying a batch is idempotent.
    """

    feed = "incoming_comments"
    schema = (
        "publication_id bigint, hour_start timestamp, n_rows bigint, n_flagged bigint, flag_rate double, "
        "n_late bigint"
    )
    default_settings = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stop_words: Sequence[str],
        model: StoredRegression,
    ):
        super().__init__(spark, output, ["publication_id", "hour_start"])
        self._stop_words = stop_words
        self._model = model

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_comments = stream_df.dropna(subset=["publication_id", "created_date"])
        agg_exprs = {
            "n_rows": count("*"),
            "n_flagged": F.sum("prediction"),
            "flag_rate": F.sum("prediction") / count("*"),
            "n_late": count_if(
                col("received_at") > col("created_date") + lit(LATE_ARRIVAL_THRESHOLD)
            ),
        }
        totals = (
            score_toxicity(valid_comments, self._stop_words, self._model)
            .groupBy("publication_id", window("created_date", "1 hour"))
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .select(
                "publication_id", col("window.start").alias("hour_start"), *agg_exprs
            )
        )
        return totals.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.table.upsert(batch)
        )


class RunningMetricsJob(UpsertJob):
    """Maintains each model's cumulative metrics over all holdout predictions.

    The state is one counter per cell of each model's confusion matrix, so it does not grow with the log.
    Each batch recomputes the metrics from all cells and overwrites the output table.
    """

    feed = "holdout_pairs"
    schema = (
        "run_id bigint, model string, n_pairs bigint, last_scored_at timestamp, "
        "accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, RUN_MODEL_KEYS)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        confusion_counts = (
            filter_valid_pairs(stream_df)
            .groupBy(*RUN_MODEL_KEYS, "label", "prediction")
            .agg(count("*").alias("n_pairs"), F.max("scored_at").alias("scored_at"))
        )
        return confusion_counts.writeStream.outputMode("complete").foreachBatch(
            lambda batch, _: self._store(batch)
        )

    def _store(self, confusion_counts: DataFrame) -> None:
        last_scored_at = F.max("scored_at").over(Window.partitionBy(*RUN_MODEL_KEYS))
        summary = summarise_metrics(
            confusion_counts.withColumn("last_scored_at", last_scored_at),
            [*RUN_MODEL_KEYS, "last_scored_at"],
        )
        self.table.replace(
            summary.select(
                *RUN_MODEL_KEYS, "n_pairs", "last_scored_at", *HEADLINE_METRICS
            )
        )


def _deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch to reduce shuffle skew.

    Unlike in batch mode, a streaming ``dropDuplicates`` does no map-side deduplication, so all copies of
    a heavily duplicated comment would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
