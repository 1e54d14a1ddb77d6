"""Comment validation, score parsing and score profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tonesieve.functions.numbers import to_number, to_score
from tonesieve.functions.rules import is_usable, rejection_reason
from tonesieve.operators.grouping import fill_missing_groups
from tonesieve.schema import SCORE_COLUMNS
from tonesieve.sources.tables import create_small_dataframe

# Nulls are filled with a zero score, as a string.
NULL_FILL_VALUE = "0.0"

QUANTILE_PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_usable(comments: DataFrame) -> DataFrame:
    """Return the rows with a text, a target and an id that starts with a digit."""
    return comments.filter(is_usable())


def filter_rejected(comments: DataFrame) -> DataFrame:
    """Return exactly the rows that ``filter_usable`` drops, each with its rejection ``reason``."""
    return comments.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def fill_nulls(comments: DataFrame) -> DataFrame:
    """Fill nulls in every string column with a zero score."""
    return comments.fillna(NULL_FILL_VALUE)


def with_numeric_scores(
    comments: DataFrame, score_cols: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Cast score columns from string to double. Nulls become 0 and non-numeric strings become null."""
    return comments.withColumns({name: to_score(name) for name in score_cols})


def profile_scores(comments: DataFrame) -> DataFrame:
    """Count the null, non-numeric, NaN, out-of-range, zero and positive values in each score column."""
    text, score = col("text"), col("score")
    values = comments.unpivot([], list(SCORE_COLUMNS), "column_name", "text")
    conditions = {
        "n_null": text.isNull(),
        "n_not_number": text.isNotNull() & score.isNull(),
        "n_nan": isnan(score),
        "n_out_of_range": ~isnan(score) & ~score.between(0, 1),
        "n_zero": score == 0,
        "n_positive": (score > 0) & (score <= 1),
    }
    profile = (
        values.withColumn("score", to_number(text))
        .groupBy("column_name")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            avg(when(score.between(0, 1), score)).alias("mean_score"),
        )
    )
    columns = create_small_dataframe(
        comments.sparkSession, zip(SCORE_COLUMNS), "column_name string"
    )
    return fill_missing_groups(profile, columns, zero=list(conditions))


def estimate_score_quantiles(
    numeric_scores: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of each numeric score column's values in (0, 1], using mergeable sketches."""
    values = numeric_scores.unpivot([], list(SCORE_COLUMNS), "column_name", "score")
    probabilities = [percent / 100 for percent in percents]
    quantiles = (
        values.filter((col("score") > 0) & (col("score") <= 1))
        .groupBy("column_name")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("score", probabilities, QUANTILE_ACCURACY).alias(
                "scores"
            ),
        )
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "scores")).alias(
        "percent", "score"
    )
    return quantiles.select("*", by_percent).select(
        "column_name", "percent", "n_values", "score"
    )
