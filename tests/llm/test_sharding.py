"""Tests that shards are distributed evenly across partitions and grouped without a second shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tonesieve.llm.runtime import repartition_by_shard, map_groups


@pytest.mark.parametrize(("n_shards", "per_task"), [(1, 1), (5, 1), (13, 1), (27, 3)])
def test_whole_shards_are_evenly_distributed_across_partitions(
    spark, capsys, n_shards, per_task
):
    df = spark.range(10 * n_shards).select(
        (col("id") % n_shards).cast("int").alias("shard")
    )
    sizes_df = map_groups(
        [repartition_by_shard(df, "shard", n_shards)],
        ["shard"],
        lambda shard: [[len(shard)]],
        "size long",
    )
    shard_counts = Counter(sizes_df.withColumn("task", spark_partition_id()).collect())
    assert shard_counts == {
        (10, partition_id): per_task for partition_id in range(n_shards // per_task)
    }
    sizes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
