"""Parquet I/O with explicit schemas, and conversion of small DataFrames to and from Python rows."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tonesieve.schema import COMMENT_SCHEMA
from tonesieve.sources.storage import new_shared_path, scratch_folder

SCHEMAS = {
    "raw_comments": COMMENT_SCHEMA,
    "comment_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    "incoming_comments": (
        "id bigint, comment_text string, publication_id bigint, article_id bigint, "
        "created_date timestamp, received_at timestamp"
    ),
    "holdout_pairs": (
        "comment_id bigint, run_id bigint, model string, publication_id bigint, "
        "label double, prediction double, probability double, scored_at timestamp"
    ),
    "fold_pairs": (
        "comment_id bigint, run_id bigint, model string, num_features int, reg_param double, "
        "fold int, label double, prediction double"
    ),
    "stop_words": "word string",
    "stored_models": (
        "model string, family string, label_kind string, num_features int, "
        "classes array<string>, intercepts array<double>"
    ),
    "linear_weights": "model string, class_index int, bucket int, weight double",
    "forest_nodes": (
        "model string, tree int, node int, bucket int, threshold double, "
        "left_node int, right_node int, class_shares array<double>"
    ),
}

# Capped because the stop words are serialised into every task as a set.
MAX_STOP_WORDS = 50_000


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in ``folder``. It can be a single file or a folder of files."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Collect the ``stop_words`` table into a list of words."""
    rows = collect_bounded(
        read_table(spark, folder, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return [row.word for row in rows]


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(rows.columns) if partition_by else stored


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder so they can be reused without recomputation, even after executor loss."""
    return write_table(rows, new_shared_path(rows.sparkSession, purpose))


@contextmanager
def scratch_table(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Write rows like ``materialise``, but to a temporary table that is deleted on exit."""
    with scratch_folder(rows.sparkSession, purpose) as temp_folder:
        yield write_table(rows, f"{temp_folder}/rows", partition_by)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], struct_type.names),
        struct_type,
    )
