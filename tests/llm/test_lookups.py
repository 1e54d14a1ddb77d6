"""Test that lookups against a table too large to broadcast salt hot keys without losing rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct, when

from tests.support import session_setting
from tonesieve.llm import runtime
from tonesieve.sources.tables import materialise


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_SALT", 100)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        yield


def test_salting_spreads_hot_key_across_partitions(spark, shuffled_joins):
    skewed_df = spark.range(0, 6000, 1, 20).select(
        when(col("id") % 3 > 0, col("id")).otherwise(-1).alias("value")
    )
    lookup_df = materialise(
        skewed_df.filter("value != 1").groupBy(col("value").alias("key")).count(),
        "counts",
    )
    result_df = runtime.with_lookup_fields(
        skewed_df,
        col("value"),
        lookup_df,
        lambda row: struct(row["count"].alias("n")),
        "count",
    )
    assert result_df.columns == ["value", "n"]
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.n for row in rows) == {2000: 2000, 1: 3999, None: 1}
    assert max(Counter(row.task for row in rows if row.value == -1).values()) <= 400
