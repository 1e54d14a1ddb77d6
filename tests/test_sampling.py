"""Tests that random samples are unbiased, mutually independent and unaffected by partitioning or row order."""

from collections import Counter
from itertools import combinations
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, session_setting, to_sorted_tuples
from tonesieve.operators import sampling
from tonesieve.operators.classes import INDEX_COLUMNS
from tonesieve.operators.labels import label_comments
from tonesieve.plans import splitting
from tonesieve.plans.inputs import read_labelled_archive
from tonesieve.schema import LABEL_COLUMNS
from tonesieve.specs import MODELS


def collect_unique_id_rows(df):
    """Collect rows whose id occurs exactly once into pandas. Only these rows are sampled independently."""
    return (
        df.drop("comment_text").toArrow().to_pandas().drop_duplicates("id", keep=False)
    )


def assert_proportion_close(outcomes, probability: float) -> None:
    """Assert that the proportion of true outcomes is within four standard errors of `probability`."""
    assert abs(outcomes.mean() - probability) <= 4 * sqrt(
        probability * (1 - probability) / len(outcomes)
    )


def test_balancing_returns_subset_with_all_toxic_rows(spark, awkward_tables):
    labelled_df = read_labelled_archive(spark, awkward_tables)
    balanced_df = splitting.balance_classes(spark, awkward_tables)
    assert_same_rows(balanced_df.where("target = 1"), labelled_df.where("target = 1"))
    assert Counter(to_sorted_tuples(balanced_df)) < Counter(
        to_sorted_tuples(labelled_df)
    )


def test_balancing_samples_half_of_non_toxic_rows_per_class(spark, large_tables):
    non_toxic_pdf = collect_unique_id_rows(
        read_labelled_archive(spark, large_tables)
    ).query("target == 0")
    is_sampled = non_toxic_pdf.id.isin(
        collect_unique_id_rows(splitting.balance_classes(spark, large_tables)).id
    )
    for column in LABEL_COLUMNS:
        for _, class_outcomes in is_sampled.groupby(non_toxic_pdf[column]):
            assert_proportion_close(class_outcomes, 0.5)


def test_each_model_has_an_independent_split(spark, large_tables):
    model_names = [spec.name for spec in MODELS]
    for _, pdf in collect_unique_id_rows(
        splitting.train_test_split(spark, large_tables)
    ).groupby("target"):
        for name in model_names:
            assert_proportion_close(pdf[name] == "test", 0.2)
            assert_proportion_close(pdf[name] == "train", 0.8)
        for first, second in combinations(model_names, 2):
            assert_proportion_close(
                (pdf[first] == "test") & (pdf[second] == "test"), 0.04
            )


def test_folds_are_equally_likely(spark, large_tables):
    for _, pdf in collect_unique_id_rows(
        splitting.kfold_assign(spark, large_tables)
    ).groupby("target"):
        assert set(pdf.fold) == {0, 1, 2}
        for fold in range(3):
            assert_proportion_close(pdf.fold == fold, 1 / 3)


@pytest.mark.parametrize("job", [splitting.train_test_split, splitting.kfold_assign])
def test_all_rows_are_assigned_and_duplicate_ids_share_a_split(
    spark, awkward_tables, job
):
    assigned_df = job(spark, awkward_tables).dropna()
    labelled_df = read_labelled_archive(spark, awkward_tables)
    assert_same_rows(
        assigned_df.select("id", "target"), labelled_df.select("id", "target")
    )
    assert (
        assigned_df.drop("target").distinct().count()
        == labelled_df.select("id").distinct().count()
    )


def test_random_shuffle_is_uniform_and_written_in_key_order(
    spark, large_tables, tmp_path
):
    shuffled_df = splitting.random_shuffle(spark, large_tables, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    keys = [
        key
        for path in part_files
        for key in pq.read_table(path)["sort_key"].to_pylist()
    ]
    assert (
        len(part_files) > 1 and keys == sorted(keys) and 0 <= keys[0] and keys[-1] < 1
    )
    pdf = collect_unique_id_rows(shuffled_df).sort_values("id")
    for subset in (
        pdf[: len(pdf) // 2],
        pdf[len(pdf) // 2 :],
        pdf.query("target == 1"),
    ):
        for decile in range(10):
            assert_proportion_close((subset.sort_key * 10).astype(int) == decile, 0.1)


def test_random_shuffle_preserves_all_rows(spark, awkward_tables):
    shuffled_df = splitting.random_shuffle(spark, awkward_tables).drop("sort_key")
    assert_same_rows(shuffled_df, read_labelled_archive(spark, awkward_tables))


def test_random_shuffle_spreads_skewed_id_across_partitions(spark):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS id"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = Counter(
            to_sorted_tuples(
                sampling.sort_randomly(skewed_df).select(spark_partition_id())
            )
        )
    assert max(partition_sizes.values()) < 24_000 / 4


@pytest.mark.parametrize(
    "draw", [sampling.is_kept, sampling.random_fold], ids=lambda draw: draw.__name__
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, sample_tables, draw):
    labelled_df = read_labelled_archive(spark, sample_tables)
    repartitioned_df = labelled_df.repartition(7).sortWithinPartitions("comment_text")
    baseline = to_sorted_tuples(labelled_df.select("id", draw(seed=1)))
    assert to_sorted_tuples(repartitioned_df.select("id", draw(seed=1))) == baseline
    assert to_sorted_tuples(labelled_df.select("id", draw(seed=2))) != baseline


def test_label_indices_match_string_indexer_fitted_on_training_set(
    spark, learnable_tables
):
    split_df = sampling.with_stable_split(
        read_labelled_archive(spark, learnable_tables)
    )
    indexer = StringIndexer(
        inputCols=LABEL_COLUMNS, outputCols=INDEX_COLUMNS, handleInvalid="keep"
    )
    expected_df = indexer.fit(split_df.where("subset = 'train'")).transform(
        split_df.where("subset != 'unused'")
    )
    encoded_df = splitting.index_labels(spark, learnable_tables)
    assert_same_rows(
        encoded_df.select("id", *INDEX_COLUMNS),
        expected_df.select("id", *INDEX_COLUMNS),
    )
