"""Deterministic jobs that balance, shuffle and split the labelled archive."""

from pyspark.sql import DataFrame, SparkSession

from tonesieve.operators import classes, sampling
from tonesieve.plans.inputs import read_labelled_archive
from tonesieve.sources.storage import resolve_output_folder
from tonesieve.sources.tables import write_table
from tonesieve.specs import MODELS


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce class imbalance by keeping all toxic comments and randomly downsampling the rest by half."""
    return sampling.downsample_non_toxic(read_labelled_archive(spark, tables_dir))


def random_shuffle(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled comments sorted by a random ``sort_key`` to mix classes and time periods."""
    shuffled_df = sampling.sort_randomly(read_labelled_archive(spark, tables_dir))
    return write_table(shuffled_df, resolve_output_folder(spark, output, "shuffled"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign an independent 80/20 split for each of the six models, in a column named after the model."""
    subset_columns = (
        sampling.assign_random_subset(spec.name).alias(spec.name) for spec in MODELS
    )
    return read_labelled_archive(spark, tables_dir).select(
        "id", "target", *subset_columns
    )


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Randomly assign the labelled comments to three cross-validation folds."""
    return read_labelled_archive(spark, tables_dir).select(
        "id", "target", sampling.random_fold().alias("fold")
    )


def stable_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample, split and assign folds by MD5 of the id, for stability across engines and as data is added."""
    split_df = sampling.with_stable_split(read_labelled_archive(spark, tables_dir))
    return split_df.select("id", "target", "subset", "fold")


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per class before and after the stable split to find classes missing from training or a fold."""
    return classes.compute_class_balance(
        sampling.with_stable_split(read_labelled_archive(spark, tables_dir))
    )


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the classes by training set frequency, and encode the training and test rows."""
    encoded_df, _ = classes.encode_split(
        sampling.with_stable_split(read_labelled_archive(spark, tables_dir))
    )
    return encoded_df.select("id", "subset", *classes.INDEX_COLUMNS, "has_unseen")
