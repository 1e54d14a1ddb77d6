"""Rules for validating comments and deriving class labels from their scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tonesieve.schema import NOT_APPLICABLE

# A comment is labelled toxic unless the fraction of annotators who rated it toxic is below this threshold.
TOXIC_THRESHOLD = 0.5


def has_valid_id() -> Column:
    """Check whether ``id`` starts with an ASCII digit. Uses a range to allow Parquet predicate pushdown."""
    return (col("id") >= "0") & (col("id") < chr(ord("9") + 1))


def is_usable() -> Column:
    """Check whether a row has non-null text, a non-null target and a valid id."""
    return col("comment_text").isNotNull() & col("target").isNotNull() & has_valid_id()


def rejection_reason() -> Column:
    """Return the first validation check that a row fails, or null for a valid row."""
    return (
        when(col("comment_text").isNull(), "null_text")
        .when(col("target").isNull(), "null_target")
        .when(col("id").isNull() | ~has_valid_id(), "bad_id")
    )


def toxic_class(score: Column) -> Column:
    """Return 0 for a score below the threshold and 1 otherwise, including for null and NaN."""
    return coalesce(score >= TOXIC_THRESHOLD, lit(True)).cast("int")


def top_score(score_cols: Sequence[str]) -> Column:
    """Return the greatest of 0 and the numeric score columns. Nulls are skipped and NaN ranks highest."""
    return expr(f"greatest(0D, {', '.join(score_cols)})")


def argmax_label(max_col: str, score_cols: Sequence[str]) -> Column:
    """Return the name of the score column that equals ``max_col``, or ``NotApplicable`` if none does.

    Ties resolve to the name that sorts last in code point order.
    """
    branches = " ".join(
        f"WHEN {name} THEN '{name}'" for name in sorted(score_cols, reverse=True)
    )
    return expr(f"CASE {max_col} {branches} ELSE '{NOT_APPLICABLE}' END")


def count_tied(max_col: str, score_cols: Sequence[str]) -> Column:
    """Count the scores equal to ``max_col``, including the implicit 0 score for ``NotApplicable``."""
    return expr(
        " + ".join(
            f"int({candidate} <=> {max_col})" for candidate in (*score_cols, "0D")
        )
    )
