"""Prepare training examples: labelled comments with their text replaced by term vectors."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tonesieve.functions.draws import DEFAULT_SEED
from tonesieve.models.dealing import repartition_by_index
from tonesieve.operators.classes import encode_label
from tonesieve.operators.features import vector_column_name, with_vectors
from tonesieve.operators.labels import label_as_string
from tonesieve.operators.sampling import (
    NUM_FOLDS,
    TEST,
    TRAIN,
    random_fold,
    assign_random_subset,
)
from tonesieve.sources.session import default_settings
from tonesieve.sources.tables import scratch_table, create_small_dataframe
from tonesieve.specs import FOREST, FEATURE_WIDTHS, ModelSpec

# A solver makes a dozen passes or more, so scheduling overhead dominates for tasks smaller than this.
MIN_ROWS_PER_TASK = 8_000

# Average rows per forest task; in practice no task exceeds this by 25%. MLlib caches 4 kB per row at
# 1000 buckets. Duplicate rows are salted into groups of at most DUPLICATES_PER_SALT.
FOREST_ROWS_PER_TASK = 16_000
DUPLICATES_PER_SALT = 16

# Maximum number of skewed hashes to broadcast. Above this limit, all rows are grouped instead.
MAX_BROADCAST_HASHES = 500_000


def materialise_examples(
    labelled: DataFrame, stop_words: Sequence[str], widths: Iterable[int]
) -> AbstractContextManager[DataFrame]:
    """Vectorise labelled comments into a temporary table in shared storage, scoped to a ``with`` block.

    Each fit then reads only one label column and one vector column, and losing an executor does not
    require parsing, labelling or hashing again.
    """
    return scratch_table(with_vectors(labelled, stop_words, widths), "examples")


@contextmanager
def stored_folds(
    labelled: DataFrame, stop_words: Sequence[str], seed: int = DEFAULT_SEED
) -> Iterator[DataFrame]:
    """Materialise examples for a grid search, with all feature widths and partitioned by fold.

    Partition pruning then lets training skip the held-out fold and validation skip the training folds.
    """
    examples = with_vectors(labelled, stop_words, FEATURE_WIDTHS).withColumn(
        _fold_column_name(seed), random_fold(seed)
    )
    # Allow more concurrent file writers than folds, so that tasks can write without sorting.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(NUM_FOLDS + 1)}
    with (
        default_settings(labelled.sparkSession, writer_conf),
        scratch_table(
            examples, "examples", [_fold_column_name(seed)]
        ) as materialised_df,
    ):
        yield materialised_df


def get_fold(examples: DataFrame, seed: int = DEFAULT_SEED) -> Column:
    """Return the stored fold column for this seed if present, otherwise a random fold assignment."""
    return (
        col(_fold_column_name(seed))
        if _fold_column_name(seed) in examples.columns
        else random_fold(seed)
    )


def train_rows(
    spec: ModelSpec, examples: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the model's 80% training split."""
    return examples.filter(assign_random_subset(spec.name, seed) == TRAIN)


def get_holdout_rows(
    spec: ModelSpec, examples: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the model's 20% test split."""
    return examples.filter(assign_random_subset(spec.name, seed) == TEST)


def coalesce_small_partitions(examples: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions without a shuffle, given the approximate total row count ``n_rows``."""
    return examples.coalesce(max(math.ceil(n_rows / MIN_ROWS_PER_TASK), 1))


def find_skewed_hashes(rows: DataFrame, column: str) -> list[Row]:
    """Return the hashes of values that occur more than ``DUPLICATES_PER_SALT`` times.

    The result is capped at ``MAX_BROADCAST_HASHES + 1``, so callers can tell when it is too large to broadcast.
    """
    hash_counts = rows.groupBy(xxhash64(column).alias("digest")).count()
    return (
        hash_counts.filter(col("count") > DUPLICATES_PER_SALT)
        .select("digest")
        .take(MAX_BROADCAST_HASHES + 1)
    )


def repartition_deterministically(
    rows: DataFrame, n_rows: int, common: Sequence[Row] | None = None
) -> DataFrame:
    """Repartition ``n_rows`` rows into bounded partitions whose contents and order depend only on the data.

    A random forest samples per partition, so this makes it reproducible on any cluster. Duplicate rows are
    counted and salted, since hash partitioning alone would send them all to one task. Duplicates that fit
    in a single salt group end up together anyway, so they are not aggregated first.

    Pass ``common`` to save a scan: the ``find_skewed_hashes`` result for the last column of any superset of ``rows``.
    """
    n_partitions = math.ceil(n_rows / FOREST_ROWS_PER_TASK)
    salted_hash = xxhash64(*rows.columns, "first_copy")
    salt_offsets = explode(sequence(lit(0), col("count") - 1, lit(DUPLICATES_PER_SALT)))
    duplicate_indices = explode(
        sequence(
            lit(1), least(col("count") - col("first_copy"), lit(DUPLICATES_PER_SALT))
        )
    )

    def group_and_salt(df: DataFrame) -> DataFrame:
        return df.groupBy(rows.columns).count().withColumn("first_copy", salt_offsets)

    def salt_skewed_rows() -> DataFrame:
        skewed_hashes = (
            find_skewed_hashes(rows, rows.columns[-1]) if common is None else common
        )
        if len(skewed_hashes) > MAX_BROADCAST_HASHES:
            return group_and_salt(rows)
        unsalted_df = rows.withColumns(
            {"count": lit(1).cast("long"), "first_copy": lit(0).cast("long")}
        )
        if not skewed_hashes:
            return unsalted_df
        hashes_df = broadcast(
            create_small_dataframe(rows.sparkSession, skewed_hashes, "digest bigint")
        )
        join_condition = xxhash64(rows.columns[-1]) == col("digest")
        return unsalted_df.join(hashes_df, join_condition, "left_anti").unionByName(
            group_and_salt(rows.join(hashes_df, join_condition, "left_semi"))
        )

    if n_partitions > 1:
        partitioned_df = repartition_by_index(
            salt_skewed_rows(),
            pmod(F.hash(salted_hash), lit(n_partitions)),
            n_partitions,
        )
    else:
        # A single partition gets the same rows in the same order without a shuffle.
        partitioned_df = group_and_salt(rows.coalesce(1))
    return (
        partitioned_df.sortWithinPartitions(salted_hash)
        .withColumn("copy", duplicate_indices)
        .select(rows.columns)
    )


def solver_input(
    examples: DataFrame,
    spec: ModelSpec,
    classes: Sequence[str],
    width: int,
    n_rows: int,
    common: Sequence[Row] | None = None,
) -> DataFrame:
    """Return the numeric ``label`` and ``features`` columns, partitioned for the model's MLlib solver."""
    # Declaring the classes in the metadata saves MLlib a pass over the data to count them.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    label = encode_label(label_as_string(spec.kind), classes).alias(
        "label", metadata=label_metadata
    )
    input_df = examples.select(label, col(vector_column_name(width)).alias("features"))
    return (
        repartition_deterministically(input_df, n_rows, common)
        if spec.family == FOREST
        else coalesce_small_partitions(input_df, n_rows)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a forest's input within a ``with`` block. MLlib scans it three times before caching its own copy."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _fold_column_name(seed: int) -> str:
    return f"fold_of_seed_{seed}"
