"""Evaluate binary toxicity models using predicted probabilities instead of predictions at a 0.5 threshold."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from tonesieve.functions.numbers import is_number, ratio_or_zero, sum_where
from tonesieve.operators.grouping import ROWS_PER_BAND, with_descending_cumulative_sums
from tonesieve.sources.tables import materialise
from tonesieve.specs import LR_TARGET, RF_TARGET

CUTOFF_PERCENTS = tuple(range(5, 100, 5))
CALIBRATION_EDGE_PERCENTS = tuple(range(10, 100, 10))


def filter_scored_pairs(predictions_df: DataFrame) -> DataFrame:
    """Keep predictions of the binary toxicity models with a 0 or 1 ``label`` and a numeric ``probability``."""
    return predictions_df.filter(
        col("model").isin(LR_TARGET.name, RF_TARGET.name)
        & col("label").isin(0.0, 1.0)
        & is_number(col("probability"))
    )


def sweep_cutoffs(
    scored_df: DataFrame,
    keys: Sequence[str],
    cutoff_percents: Sequence[int] = CUTOFF_PERCENTS,
) -> DataFrame:
    """Compute confusion counts, precision and recall at each cutoff, predicting toxic for rows above it.

    Rows are pre-aggregated by the highest cutoff they exceed, so the prediction log is scanned once and
    only the aggregated counts are exploded by cutoff.
    """
    histogram_df = scored_df.groupBy(
        *keys, "label", _highest_cutoff_exceeded(cutoff_percents, -1).alias("exceeds")
    ).count()
    is_flagged = col("exceeds") >= col("cutoff_percent")
    is_toxic = col("label") == 1
    counts_df = (
        histogram_df.withColumn("cutoff_percent", explode(lit(list(cutoff_percents))))
        .groupBy(*keys, "cutoff_percent")
        .agg(
            sum_where("count", is_flagged & is_toxic).alias("true_positives"),
            sum_where("count", is_flagged & ~is_toxic).alias("false_positives"),
            sum_where("count", ~is_flagged & is_toxic).alias("false_negatives"),
            sum_where("count", ~is_flagged & ~is_toxic).alias("true_negatives"),
        )
    )
    true_positives = col("true_positives")
    return counts_df.select(
        "*",
        ratio_or_zero(true_positives, true_positives + col("false_positives")).alias(
            "toxic_precision"
        ),
        ratio_or_zero(true_positives, true_positives + col("false_negatives")).alias(
            "toxic_recall"
        ),
    )


def compute_calibration(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean predicted probability and observed toxic rate in ten equal-width probability bins.

    Each bin excludes its lower edge, ``above_percent``, and includes its upper edge. The first also includes 0.
    """
    probability_bin = _highest_cutoff_exceeded(CALIBRATION_EDGE_PERCENTS, 0).alias(
        "above_percent"
    )
    return scored_df.groupBy(*keys, probability_bin).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("toxic_share"),
    )


def compute_ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str], rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each group.

    Both are derived from cumulative class counts at or above each distinct probability. The cumulative
    sums are computed per probability band to avoid sorting all of a model's rows in a single task.
    """
    counts_df = scored_df.groupBy(*keys, "probability").agg(
        count_if(col("label") == 1).alias("toxic"),
        count_if(col("label") == 0).alias("other"),
    )
    sum_columns = {"toxic_so_far": "toxic", "other_so_far": "other"}
    cumulative_df = with_descending_cumulative_sums(
        materialise(counts_df, "levels"),
        keys,
        "probability",
        sum_columns,
        rows_per_band,
    )
    positives = col("toxic")
    negatives = col("other")
    cumulative_positives = col("toxic_so_far")
    concordant_pairs = F.sum(negatives * (cumulative_positives - positives / 2))
    precision_sum = F.sum(
        positives
        * (cumulative_positives / (cumulative_positives + col("other_so_far")))
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(positives).alias("n_toxic"),
        F.sum(negatives).alias("n_other"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area"),
        try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
    )


def _highest_cutoff_exceeded(cutoff_percents: Iterable[int], default: int) -> Column:
    """Return the highest cutoff percentage that ``probability`` strictly exceeds, or ``default`` if none."""
    when_clauses = (
        f"WHEN probability > {cutoff / 100}D THEN {cutoff}"
        for cutoff in sorted(cutoff_percents, reverse=True)
    )
    return expr(f"CASE {' '.join(when_clauses)} ELSE {default} END")
