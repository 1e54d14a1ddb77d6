"""Skew-safe grouping helpers shared by several reports. None sends a large group to a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
)

# Cumulative sums are range-partitioned into bands of about this many rows, each summed by one task.
ROWS_PER_BAND = 1_000_000
MAX_BANDS = 20_000


def fill_missing_groups(
    aggregates: DataFrame, grid: DataFrame, zero: Sequence[str]
) -> DataFrame:
    """Left join a small fixed ``grid`` of keys to ``aggregates``, filling nulls in the ``zero`` columns with 0.

    ``aggregates`` holds at most one row per row of the grid, which bounds the broadcast size.
    """
    return grid.join(broadcast(aggregates), grid.columns, "left").fillna(0, list(zero))


def collect_sorted(item: Column, order_by: Column) -> Column:
    """Aggregate the items of a group into an array sorted by ``order_by``. Only for groups of a fixed size."""
    return sort_array(
        collect_list(struct(order_by.alias("order"), item.alias("item")))
    )["item"]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a skewed group shuffles only ``n`` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_descending_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    totals: Mapping[str, str],
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Add cumulative sums over the rows of a group whose ``order_col`` is at least the current row's.

    ``totals`` maps each new column to the column it sums. Rows are split into bands at the quantiles of
    ``order_col``; a row's total is the cumulative sum within its band plus the sum of all higher bands. ``df`` is
    scanned several times and should hold each ``order_col`` value once per group.
    """
    banded = _with_band(df, order_col, rows_per_band)
    offset_window = Window.partitionBy(*keys).orderBy(desc("band"))
    band_window = Window.partitionBy(*keys, "band").orderBy(desc(order_col))
    band_sums = banded.groupBy(*keys, "band").agg(
        *(F.sum(source).alias(name) for name, source in totals.items())
    )
    offsets = band_sums.withColumns(
        {name: F.sum(name).over(offset_window) - col(name) for name in totals}
    )
    return (
        banded.join(offsets, [*keys, "band"])
        .withColumns(
            {
                name: col(name) + F.sum(source).over(band_window)
                for name, source in totals.items()
            }
        )
        .drop("band")
    )


def _with_band(df: DataFrame, order_col: str, rows_per_band: int) -> DataFrame:
    """Add ``band``, which is non-decreasing in ``order_col``. Band boundaries affect only task size."""
    n_bands = min(math.ceil(df.count() / rows_per_band), MAX_BANDS)
    probabilities = [band / n_bands for band in range(1, n_bands)]
    quantiles = (
        df.approxQuantile(order_col, probabilities, 0.5 / n_bands)
        if probabilities
        else []
    )
    boundaries = sorted(set(filter(math.isfinite, quantiles)))
    if not boundaries:
        return df.withColumn("band", lit(0.0))
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_col, outputCol="band"
    ).transform(df)
