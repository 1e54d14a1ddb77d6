"""Tests for the read, shuffle and caching costs of training."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)
from tonesieve.models import dealing, fitting
from tonesieve.models import examples as example_tables
from tonesieve.operators.classes import count_classes
from tonesieve.operators.features import with_vectors
from tonesieve.operators.sampling import random_fold
from tonesieve.plans import training
from tonesieve.plans.inputs import read_labelled_archive
from tonesieve.specs import LR_TARGET, LR_TOPIC, RF_TARGET, RF_TYPE, Setting


def make_synthetic_vectors(spark, n_rows: int):
    """Build feature vectors for synthetic comments of 30 numeric tokens each."""
    tokens = transform(
        sequence(lit(1), lit(30)),
        lambda position: xxhash64("id", position).cast("string"),
    )
    return with_vectors(
        spark.range(0, n_rows, 1, 2).select(
            array_join(tokens, " ").alias("comment_text")
        ),
        [],
        [1000],
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run `action` and return the shuffle bytes written by its Spark jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def test_stored_folds_are_reused_only_for_matching_seed(spark, learnable_tables):
    with example_tables.stored_folds(
        read_labelled_archive(spark, learnable_tables), [], seed=-5
    ) as folds_df:
        for seed in (-5, 6):
            assert (
                folds_df.filter(
                    example_tables.get_fold(folds_df, seed) == random_fold(seed)
                ).count()
                == folds_df.count()
            )


def test_forest_input_shuffle_bytes_per_row_are_bounded(spark):
    vectors_df = make_synthetic_vectors(spark, 40_000)

    def run_repartition():
        example_tables.repartition_deterministically(vectors_df, 40_000).write.format(
            "noop"
        ).mode("append").save()

    assert 30 < measure_shuffle_bytes(spark, run_repartition) / 40_000 < 100


@pytest.mark.parametrize(
    "max_hashes", [0, 1000], ids=["all rows grouped", "common rows grouped"]
)
def test_packed_repartition_matches_plain_shuffle(examples, monkeypatch, max_hashes):
    monkeypatch.setattr(example_tables, "MAX_BROADCAST_HASHES", max_hashes)
    monkeypatch.setattr(dealing, "GATHERED_BYTES", 1000)
    copy_index = explode(sequence(lit(0), pmod(F.hash("id"), lit(40))))
    df = examples.select("target", "features_100", copy_index).drop("col")
    partition_key = xxhash64(*df.columns, "first")
    chunks_df = (
        df.groupBy(df.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, count - 1, 16)) AS first")
    )
    sorted_df = chunks_df.repartition(5, partition_key).sortWithinPartitions(
        partition_key
    )
    expected_df = sorted_df.selectExpr(
        "*", "explode(sequence(1, least(count - first, 16)))"
    ).select(df.columns)
    actual_df = example_tables.repartition_deterministically(
        df, 5 * example_tables.FOREST_ROWS_PER_TASK
    )
    assert (
        actual_df.select("*", spark_partition_id()).collect()
        == expected_df.select("*", spark_partition_id()).collect()
    )


def test_forest_input_is_computed_only_once(spark, examples, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    input_dfs = []

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    def spy_on_solver_input(*args):
        df = example_tables.solver_input(*args)
        input_dfs.append(df.mapInArrow(count_rows, df.schema))
        return input_dfs[-1]

    monkeypatch.setattr(fitting, "solver_input", spy_on_solver_input)
    forest = fitting.fit(
        RF_TYPE, Setting(10), examples, count_classes(examples, RF_TYPE.kind)
    )
    assert (
        row_counter.value == forest.n_rows and not input_dfs[0].storageLevel.useMemory
    )
