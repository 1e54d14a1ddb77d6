"""Numeric string parsing and arithmetic helpers that never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, isnan, lit, try_divide, when

# Decimal notation or NaN, with optional surrounding ASCII whitespace. A plain cast is more permissive.
_NUMBER_PATTERN = r"\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\s*+\z"


def is_numeric_string(text: Column) -> Column:
    """Check whether a string is numeric. This is the library's single definition of a valid number."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return when(is_numeric_string(text), text).try_cast("double")


def to_score(col_name: str) -> Column:
    """Parse a string column as a score, mapping null to 0 and non-numeric values to null."""
    score_sql = f"IF(`{col_name}` IS NULL, 0D, try_cast(IF(`{col_name}` RLIKE r'{_NUMBER_PATTERN}', `{col_name}`, NULL) AS DOUBLE))"
    # nanvl(x, x) is a no-op, but repeating the expression makes Spark codegen extract it into its own method.
    # With all scores inlined, the stage's generated method would be too large for the JVM to compile.
    return expr(f"nanvl({score_sql}, {score_sql})")


def is_number(value: Column) -> Column:
    """Check whether a double is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(col_name: str, condition: Column) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-margin))
