"""Class balancing, shuffling, train/test splits and fold assignment, all based on hashes of the comment id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tonesieve.functions.draws import DEFAULT_SEED, portable_hash_bucket, uniform

TRAIN, TEST, UNUSED = "train", "test", "unused"

NON_TOXIC_SAMPLE_PERCENT = 50
TRAIN_PERCENT = 80
NUM_FOLDS = 3


def is_kept(seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate matching all toxic comments and a random 50% of non-toxic comments."""
    return (col("target") == 1) | (
        uniform("id", "balance", seed) < NON_TOXIC_SAMPLE_PERCENT / 100
    )


def assign_random_subset(model_name: str, seed: int = DEFAULT_SEED) -> Column:
    """Assign 'train' or 'test' in an 80/20 split that is independent for each model name."""
    return when(
        uniform("id", f"split {model_name}", seed) < TRAIN_PERCENT / 100, TRAIN
    ).otherwise(TEST)


def random_fold(seed: int = DEFAULT_SEED) -> Column:
    """Return the zero-based cross-validation fold in which a comment is held out."""
    return (uniform("id", "fold", seed) * NUM_FOLDS).cast("int")


def downsample_non_toxic(labelled_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all toxic comments and a random 50% of non-toxic comments, in a single scan."""
    return labelled_df.filter(is_kept(seed))


def shuffle(labelled_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repartition rows by a random key and sort by it within each partition.

    This is sufficient for training and avoids the sampling pass of a global sort. Adaptive query
    execution splits partitions that are skewed by duplicates of one comment.
    """
    keyed_df = labelled_df.withColumn("sort_key", uniform("id", "shuffle", seed))
    return (
        keyed_df.hint("rebalance", "sort_key")
        .sortWithinPartitions("sort_key")
        .drop("sort_key")
    )


def sort_randomly(labelled_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a uniformly distributed ``sort_key`` and sort globally by it.

    Ties are broken by source partition id, so duplicates of one comment can be spread across adjacent
    range partitions to limit skew.
    """
    keyed_df = labelled_df.withColumn("sort_key", uniform("id", "shuffle", seed))
    return (
        keyed_df.withColumn("origin", spark_partition_id())
        .orderBy("sort_key", "origin")
        .drop("origin")
    )


def in_stable_holdout() -> Column:
    """Return a predicate matching comments in the test set of the portable hash split, before downsampling."""
    return portable_hash_bucket("id", "split", 100) >= TRAIN_PERCENT


def with_stable_split(labelled_df: DataFrame) -> DataFrame:
    """Add ``subset``, and ``fold`` for training rows, using MD5 hash buckets reproducible in any engine."""
    is_unused = (col("target") == 0) & (
        portable_hash_bucket("id", "balance", 100) >= NON_TOXIC_SAMPLE_PERCENT
    )
    subset = when(is_unused, UNUSED).when(in_stable_holdout(), TEST).otherwise(TRAIN)
    fold = when(col("subset") == TRAIN, portable_hash_bucket("id", "fold", NUM_FOLDS))
    return labelled_df.withColumn("subset", subset).withColumn("fold", fold)
