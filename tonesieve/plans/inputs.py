"""Input readers shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from tonesieve.operators.cleaning import filter_usable
from tonesieve.operators.features import with_terms
from tonesieve.operators.labels import label_comments
from tonesieve.sources import deliveries
from tonesieve.sources.tables import read_stop_words, read_table


def read_usable_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived comments that have non-null text, a non-null target and a valid id."""
    return filter_usable(read_table(spark, tables_dir, "raw_comments"))


def read_labelled_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the usable archived comments and derive their target, type and topic labels."""
    return label_comments(read_table(spark, tables_dir, "raw_comments"))


def read_archive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the usable archived comments and add ``tokens`` and ``terms``."""
    return with_terms(
        read_usable_archive(spark, tables_dir), read_stop_words(spark, tables_dir)
    )


def read_labelled_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the labelled archived comments and add ``tokens`` and ``terms``."""
    return with_terms(
        read_labelled_archive(spark, tables_dir), read_stop_words(spark, tables_dir)
    )


def read_delivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the unparsed records of the delivered CSV files, including headers."""
    return deliveries.split_and_rebalance_files(
        read_table(spark, tables_dir, "comment_files"), deliveries.split_records
    )


def read_delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the physical lines of the delivered CSV files."""
    return deliveries.split_and_rebalance_files(
        read_table(spark, tables_dir, "comment_files"), deliveries.split_lines
    )


def read_delivered_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the annotated comments in the delivered CSV files, keeping the file metadata columns."""
    return deliveries.parse_records(read_delivered_records(spark, tables_dir))


def read_incoming_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all received versions of the unannotated comments."""
    return read_table(spark, tables_dir, "incoming_comments")
