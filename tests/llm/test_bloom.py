"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql.functions import col, count_if

from tests.support import assert_same_rows
from tonesieve.llm import bloom
from tonesieve.sources.tables import create_small_dataframe


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 50).select(col("id").cast("int"))
    filtered_df = bloom.apply_bloom_filter(
        spark.range(200_000), keys_df, "id", 4000 // bloom.KEYS_PER_BLOCK
    )
    n_matches, n_false_positives = filtered_df.agg(
        count_if(col("id") % 50 == 0), count_if(col("id") % 50 > 0)
    ).first()
    assert n_matches == 4000 and n_false_positives < 1000


@pytest.mark.parametrize(
    "n_keys", [0, 30, 150, 300], ids=["empty", "roomy", "crowded", "too full to build"]
)
def test_join_is_exact_at_any_load_factor(
    spark, without_broadcasts, monkeypatch, n_keys
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    ids = [None, -(2**63), 4, 4, *range(1000)]
    labels = [(key, 1) for key in [None, -(2**63), 4, *range(0, 600, 2)][:n_keys]]
    input_df = create_small_dataframe(
        spark, [(key, "mine") for key in ids], "id long, words string"
    )
    joined_df = bloom.join_with_bloom_filter(
        input_df, create_small_dataframe(spark, labels, "id long, label int"), "id"
    )
    assert_same_rows(
        joined_df,
        [
            (key, "mine", 1)
            for key in ids[1:]
            for label_key, _ in labels
            if key == label_key
        ],
    )
