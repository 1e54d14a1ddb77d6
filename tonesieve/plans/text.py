"""Jobs that extract and profile tokens, terms and hashed features from the archived comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from tonesieve.functions import text, vectors
from tonesieve.operators import classes, features, vocabulary
from tonesieve.operators.sampling import with_stable_split
from tonesieve.plans.inputs import (
    read_archive_terms,
    read_labelled_archive,
    read_labelled_terms,
    read_usable_archive,
)
from tonesieve.sources.storage import resolve_output_folder
from tonesieve.sources.tables import read_stop_words, write_table
from tonesieve.specs import DEFAULT_FEATURE_WIDTH, FEATURE_WIDTHS


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each usable comment into lowercase ``tokens`` on ASCII whitespace."""
    comments_df = read_usable_archive(spark, tables_dir)
    return comments_df.select("id", text.tokens(col("comment_text")).alias("tokens"))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per token with its position and a stop word flag, for word-level analysis."""
    comments_df = read_usable_archive(spark, tables_dir)
    tokens_df = comments_df.select(
        "id", posexplode(text.tokens(col("comment_text"))).alias("pos", "token")
    )
    stop_words = read_stop_words(spark, tables_dir)
    return tokens_df.withColumn(
        "is_stop_word", text.is_stop_word(col("token"), stop_words)
    )


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each comment's ``terms`` (the tokens used for features) and the number of stop words removed."""
    n_removed = size("tokens") - size("terms")
    return read_archive_terms(spark, tables_dir).select(
        "id", "terms", n_removed.alias("n_removed")
    )


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each comment's sparse term counts in 10, 100 and 1000 hash buckets, one row per width."""
    vectors_df = features.unpivot_vectors(
        _vectorise_archive(spark, tables_dir), FEATURE_WIDTHS
    )
    return vectors_df.select("id", "num_features", "buckets", "counts")


def feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each hashed feature's sparsity, mean and standard deviation, as used to scale regression input."""
    return features.compute_bucket_statistics(
        _vectorise_archive(spark, tables_dir), FEATURE_WIDTHS
    )


def build_feature_table(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table: stable split, folds, class indices and 1000-bucket term counts.

    ``output/features`` is partitioned by ``subset``, so training and test rows can be read separately.
    ``output/classes`` maps each index to its class name.
    """
    output = resolve_output_folder(spark, output, "feature-table")
    split_df = with_stable_split(read_labelled_archive(spark, tables_dir))
    encoded_df, class_names = classes.encode_split(split_df)
    classes.build_class_index_table(spark, class_names).coalesce(1).write.parquet(
        f"{output}/classes"
    )
    vector_column = features.vector_column_name(DEFAULT_FEATURE_WIDTH)
    features_df = features.with_vectors(
        encoded_df, read_stop_words(spark, tables_dir), [DEFAULT_FEATURE_WIDTH]
    ).select(
        "id",
        "subset",
        "fold",
        *classes.INDEX_COLUMNS,
        vectors.buckets(vector_column).alias("buckets"),
        vectors.counts(vector_column).alias("counts"),
    )
    return write_table(features_df, f"{output}/features", partition_by=["subset"])


def vocabulary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every term, overall and in toxic comments, to profile the feature vocabulary."""
    return vocabulary.count_terms_and_rows(read_labelled_terms(spark, tables_dir))


def top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms for each class of each label."""
    labelled_df = read_labelled_terms(spark, tables_dir)
    return vocabulary.distinctive_terms(
        labelled_df, classes.count_all_classes(labelled_df)
    )


def hash_collision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct term count and most frequent term for each hash bucket at each width."""
    return vocabulary.bucket_collisions(
        read_archive_terms(spark, tables_dir), FEATURE_WIDTHS
    )


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct term count, overall and per class, to help choose the number of hash buckets."""
    return vocabulary.estimate_vocabulary_sizes(read_labelled_terms(spark, tables_dir))


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy-hitter terms that dominate their hash buckets, without counting the whole vocabulary."""
    return vocabulary.estimate_frequent_terms(read_labelled_terms(spark, tables_dir))


def _vectorise_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    comments_df = read_usable_archive(spark, tables_dir).select("id", "comment_text")
    return features.with_vectors(
        comments_df, read_stop_words(spark, tables_dir), FEATURE_WIDTHS
    )
