"""Bounded sampling of large tables for model training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from tonesieve.operators.grouping import top_n_per_group
from tonesieve.sources.tables import collect_bounded

MAX_STRATA = 256
_HASH_RANGE = 1 << 53


def sample_distinct(
    df: DataFrame, stratum: Column, item: Column, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` distinct items per stratum as ``stratum``, ``item`` and ``rank``, excluding nulls.

    Items with the smallest hashes are selected, so the sample is independent of partitioning and duplicates.
    A first pass estimates each stratum's cardinality, so the second shuffles little more than it returns.
    """
    uniform_hash = pmod(xxhash64(lit(seed), "item"), lit(_HASH_RANGE)) / _HASH_RANGE
    hashed_df = (
        df.select(stratum.alias("stratum"), item.alias("item"))
        .dropna()
        .withColumn("draw", uniform_hash)
    )
    sizes = hashed_df.groupBy("stratum").agg(approx_count_distinct("draw"))
    fractions = [
        (name, (1.5 * n + 50) / size)
        for name, size in collect_bounded(sizes, MAX_STRATA, "classes")
    ]
    cutoff = coalesce(
        *(when(col("stratum") == name, fraction) for name, fraction in fractions),
        lit(0.0)
    )
    candidates = hashed_df.filter(col("draw") < cutoff).distinct()
    return top_n_per_group(candidates, ["stratum"], [col("draw")], n, "rank").drop(
        "draw"
    )


def collect_most_frequent(stored_df: DataFrame, count: Column, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest positive ``count`` from a materialised table.

    The count threshold comes from a histogram, so only whole buckets are kept. Sorting with a limit would
    send ``limit`` rows from every partition to a single task.
    """
    bucket = floor(8 * log2(count))
    histogram = stored_df.groupBy(bucket.alias("level")).count()
    cumulative_df = histogram.withColumn(
        "so_far", F.sum("count").over(Window.orderBy(desc("level")))
    )
    [min_bucket] = (
        cumulative_df.filter(col("so_far") <= limit).agg(F.min("level")).first()
    )
    return stored_df.filter(bucket >= lit(min_bucket)).toArrow()
