"""Backfill the streaming jobs from all available data in an input table.

Each job can be stopped and restarted with the same ``output``. It resumes from its checkpoint and ingests
all unprocessed files. Pass ``source`` to read other files instead of the default input table.
"""

from pyspark.sql import DataFrame, SparkSession

from tonesieve.models.store import load_regressions
from tonesieve.sources import storage
from tonesieve.sources.storage import new_shared_path
from tonesieve.sources.tables import read_stop_words, table_path
from tonesieve.specs import LR_TARGET, REGRESSIONS
from tonesieve.streaming.base import StreamJob
from tonesieve.streaming.jobs import (
    HourlyFlagRateJob,
    LabelFilesJob,
    LatestScoresJob,
    RunningMetricsJob,
    ScoreCommentsJob,
)

# Minimum micro-batches for a backlog with enough files, so that an interruption does not lose all progress.
MIN_BATCHES = 3


def stream_label_files(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream the delivered CSV files into a labelled table, tagging each row with its source ``file_id``."""
    job = LabelFilesJob(spark, output or new_shared_path(spark, "labelled-stream"))
    return backfill(job, source or table_path(tables_dir, job.feed))


def stream_score_comments(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream incoming comments through the three stored regression models, scoring each version once."""
    output = output or new_shared_path(spark, "scored-stream")
    models = load_regressions(spark, tables_dir, REGRESSIONS)
    job = ScoreCommentsJob(spark, output, read_stop_words(spark, tables_dir), models)
    return backfill(job, source or table_path(tables_dir, job.feed))


def stream_latest_scores(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream incoming comments into a table with the latest toxicity score for each comment."""
    output = output or new_shared_path(spark, "latest-scores")
    [model] = load_regressions(spark, tables_dir, [LR_TARGET])
    job = LatestScoresJob(spark, output, read_stop_words(spark, tables_dir), model)
    return backfill(job, source or table_path(tables_dir, job.feed))


def stream_hourly_flag_rate(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream incoming comments into a table of toxicity flag rates per publication and hour."""
    output = output or new_shared_path(spark, "hourly-flag-rate")
    [model] = load_regressions(spark, tables_dir, [LR_TARGET])
    job = HourlyFlagRateJob(spark, output, read_stop_words(spark, tables_dir), model)
    return backfill(job, source or table_path(tables_dir, job.feed))


def stream_running_metrics(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Stream the logged holdout predictions to compute each model's accuracy and weighted metrics."""
    job = RunningMetricsJob(spark, output or new_shared_path(spark, "running-metrics"))
    return backfill(job, source or table_path(tables_dir, job.feed))


def backfill(job: StreamJob, source: str) -> DataFrame:
    """Run a job on the unprocessed data in a file, folder or glob, read in place, and return its result."""
    job.batch_bytes = max(
        min(job.batch_bytes, storage.size_in_bytes(job.spark, source) // MIN_BATCHES), 1
    )
    # Spark's streaming file source rejects a single file path, but accepts a glob matching only that file.
    job.catch_up(
        f"{source[:-1]}[{source[-1]}]" if storage.is_file(job.spark, source) else source
    )
    return job.result()
