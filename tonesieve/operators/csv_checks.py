"""Record validation, type inference and schema drift detection for delivered CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    lit,
    ltrim,
    posexplode,
    size,
    struct,
    when,
)

from tonesieve.functions.numbers import is_numeric_string
from tonesieve.functions.rules import is_usable
from tonesieve.operators.grouping import fill_missing_groups
from tonesieve.schema import COMMENT_COLUMNS
from tonesieve.sources.deliveries import HEADER_RECORD_NO, expand_fields, with_fields
from tonesieve.sources.tables import materialise, create_small_dataframe

# Type compatibility bit flags, in order of preference. The string bit is never set, as any value is a valid string.
_INT = 1
_BIGINT = 2
_DOUBLE = 4
_TIMESTAMP = 8
_STRING = 16
_TYPE_NAMES = {
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _TIMESTAMP: "timestamp",
    _STRING: "string",
}

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?(?:[+-]\d\d(?::?\d\d)?)?\z"
)

_BYTE_ORDER_MARK = "\ufeff"


def validate_records(records: DataFrame) -> DataFrame:
    """Flag each data record from ``split_records`` as ``malformed``, ``multi_line`` or ``usable``.

    Headers and empty files keep a row with no flags set. Only malformed records keep their raw text.
    """
    is_data = col("record_no") > HEADER_RECORD_NO
    is_malformed = is_data & (size("fields") != len(COMMENT_COLUMNS))
    return expand_fields(
        with_fields(records).withColumn("malformed", is_malformed)
    ).select(
        "file_id",
        "record_no",
        "malformed",
        (is_data & col("comment_text").contains("\n")).alias("multi_line"),
        (is_data & is_usable()).alias("usable"),
        when(col("malformed"), col("record")).alias("record"),
    )


def count_validation_flags(validated: DataFrame) -> DataFrame:
    """Count the data records in each file, in total and per validation flag."""
    return validated.groupBy("file_id").agg(
        count_if(col("record_no") > HEADER_RECORD_NO).alias("n_records"),
        *(
            count_if(flag).alias(f"n_{flag}")
            for flag in ("malformed", "multi_line", "usable")
        ),
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column, regardless of record order.

    ``records`` have a ``record_no`` and ``fields``, from ``with_fields`` or from ``read_csv_records``. A column
    takes its most frequent header name, or its declared name if there is no header at all.
    """
    counts = _explode_typed_values(records).groupBy("ordinal", "header", "fits").count()
    header_rank = when(col("header").isNotNull(), struct(-col("count"), "header"))
    columns = counts.groupBy("ordinal").agg(
        F.min(header_rank)["header"].alias("header"),
        F.sum(when(col("fits").isNotNull(), col("count"))).alias("n_values"),
        bit_and("fits").alias("fits"),
    )
    ordinals = create_small_dataframe(
        records.sparkSession, zip(range(1, len(COMMENT_COLUMNS) + 1)), "ordinal int"
    )
    return fill_missing_groups(columns, ordinals, zero=["n_values"]).select(
        _column_name().alias("column_name"),
        "ordinal",
        "n_values",
        _type_name(_narrowest_type("fits")).alias("inferred_type"),
    )


def find_schema_drift(records: DataFrame) -> DataFrame:
    """Find each ``file`` and column with values incompatible with that column's most common type across files.

    ``records`` come from ``read_csv_records``. Values are counted by type mask during the scan, so the files
    need not be read again once the most common types are known. Ties go to the narrower type.
    """
    first = F.min(struct("record_no", "value")).alias("first")
    counts = (
        _explode_typed_values(records)
        .groupBy("file", "ordinal", "header", "fits")
        .agg(count("*").alias("n"), first)
    )
    mask_stats = collect_list(
        when(col("fits").isNotNull(), struct("first", "fits", "n"))
    ).alias("kinds")
    columns = (
        counts.groupBy("file", "ordinal")
        .agg(F.max("header").alias("header"), bit_and("fits").alias("fits"), mask_stats)
        .filter(col("fits").isNotNull())
        .select(
            "file",
            _column_name().alias("column_name"),
            _narrowest_type("fits").alias("own"),
            "kinds",
        )
    )
    columns = materialise(columns, "column-types")
    type_counts = columns.groupBy("column_name", "own").count()
    usual_types = type_counts.groupBy("column_name").agg(
        F.min(struct(-col("count"), "own"))["own"].alias("usual")
    )
    mismatches = F.filter(
        "kinds", lambda entry: (entry["fits"] + _STRING).bitwiseAND(col("usual")) == 0
    )

    def sum_counts(entries: Column) -> Column:
        return aggregate(entries["n"], lit(0).cast("long"), lambda acc, n: acc + n)

    return (
        columns.join(usual_types, "column_name")
        .filter(size(mismatches) > 0)
        .select(
            "file",
            "column_name",
            sum_counts(col("kinds")).alias("n_values"),
            _type_name(col("own")).alias("inferred_type"),
            _type_name(col("usual")).alias("usual_type"),
            sum_counts(mismatches).alias("n_misfits"),
            array_min(mismatches)["first"]["value"].alias("first_misfit"),
        )
    )


def _explode_typed_values(records: DataFrame) -> DataFrame:
    """Return one row per ``value`` of a declared column, with its ``header`` name or its type mask, ``fits``."""
    is_header = col("record_no") == HEADER_RECORD_NO
    declared_fields = posexplode(F.slice("fields", 1, len(COMMENT_COLUMNS))).alias(
        "position", "value"
    )
    values = records.select("*", declared_fields).filter(col("value").isNotNull())
    return values.withColumns(
        {
            "ordinal": col("position") + 1,
            "header": when(is_header, ltrim("value", lit(_BYTE_ORDER_MARK))),
            "fits": when(~is_header, _compatible_type_mask(col("value"))),
        }
    )


def _column_name() -> Column:
    return coalesce("header", element_at(lit(list(COMMENT_COLUMNS)), col("ordinal")))


def _narrowest_type(mask_col: str) -> Column:
    return coalesce(
        *(when(col(mask_col).bitwiseAND(bit) != 0, bit) for bit in _TYPE_NAMES),
        lit(_STRING),
    )


def _type_name(type_bit: Column) -> Column:
    return coalesce(*(when(type_bit == bit, name) for bit, name in _TYPE_NAMES.items()))


def _compatible_type_mask(value: Column) -> Column:
    # Comparing a decimal with the bounds avoids the exception that a failed cast raises per value.
    decimal_value = value.try_cast("decimal(20,0)")
    integer_mask = (
        when(decimal_value.between(-(2**31), 2**31 - 1), _INT | _BIGINT | _DOUBLE)
        .when(decimal_value.between(-(2**63), 2**63 - 1), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        when(value.rlike(_INTEGER_PATTERN), integer_mask)
        .when(is_numeric_string(value), _DOUBLE)
        .when(
            value.rlike(_TIMESTAMP_PATTERN) & value.try_cast("timestamp").isNotNull(),
            _TIMESTAMP,
        )
        .otherwise(0)
    )
