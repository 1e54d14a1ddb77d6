"""Capped proportional allocation, and integer apportionment by the Sainte-Lague method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)


def allocate_capped_shares(
    df: DataFrame, total: Column, weight: Column, cap: Column
) -> DataFrame:
    """Add ``target``, each row's weighted share of ``total``, redistributing any excess over a cap to the other rows.

    Rows reach their caps in order of cap-to-weight ratio. Assuming that all preceding rows are capped gives
    a lower bound on the allocation per unit weight, which is exact for the first uncapped row.
    """
    cap_ratio_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last())
    preceding_cap_sum = coalesce(
        F.sum(cap).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum(weight).over(Window.partitionBy()) - coalesce(
        F.sum(weight).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    levels_df = df.withColumn(
        "level", when(weight > 0, (total - preceding_cap_sum) / remaining_weight)
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels_df.withColumn(
        "target", least(cap.cast("double"), weight * level)
    ).drop("level")


def allocate_sainte_lague(
    df: DataFrame,
    group_cols: Sequence[str],
    votes_col: str,
    size_col: str,
    tie_breaker: Column,
) -> DataFrame:
    """Add ``seats``, assigning each group's ``size_col`` seats to the top quotients of ``votes_col`` by 1, 3, 5, ...

    Each row is a party, and ties go to the one that ``tie_breaker`` sorts first. With p parties, the lowest
    winning quotient lies between those of an exact proportional split of size - p/2 and size + p/2 seats. Most
    seats are therefore guaranteed, and only a few quotients per party need ranking, regardless of the seat count.
    """
    group_window = Window.partitionBy(*group_cols)
    vote_share = coalesce(
        try_divide(col(votes_col), F.sum(votes_col).over(group_window)), lit(0.0)
    )
    rounding_margin = count("*").over(group_window) / 2
    bounds_df = df.withColumns(
        {
            "certain": greatest(
                floor(vote_share * (col(size_col) - rounding_margin)), lit(0)
            ),
            "possible": ceil(vote_share * (col(size_col) + rounding_margin)),
        }
    ).withColumn("open", col(size_col) - F.sum("certain").over(group_window))
    candidates_df = bounds_df.withColumn(
        "seat", explode(sequence("certain", "possible"))
    )
    quotient_window = group_window.orderBy(
        (col(votes_col) / (2 * col("seat") + 1)).desc(), tie_breaker, "seat"
    )
    is_allocated = (row_number().over(quotient_window) <= col("open")) & (
        col(votes_col) > 0
    )
    seats = F.max("certain") + count_if("won")
    return (
        candidates_df.withColumn("won", is_allocated)
        .groupBy(df.columns)
        .agg(seats.alias("seats"))
    )
