"""Read annotated comments from CSV files, or from a table that stores one whole CSV file per row.

Files stored in rows are first split into records and then parsed, so that the records of an oversized
file can be repartitioned between the two steps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    split,
)

from tonesieve.functions import csv_text
from tonesieve.functions.rules import has_valid_id
from tonesieve.schema import COMMENT_COLUMNS, COMMENT_SCHEMA

HEADER_RECORD_NO = 0

# Spark config key that enables ``read_csv_by_line``. Opt-in only, because it truncates multiline comments.
CSV_BY_LINE_CONF_KEY = "spark.tonesieve.csv.byLine"

# Size above which a file stored in a row is oversized: parsing it would take one task several seconds.
OUTSIZED_FILE_BYTES = 16 * 2**20

# Number of 128 MB input splits in the largest possible column value (2 GB).
_SPLITS_PER_LARGEST_FILE = 16


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, keeping quoted commas, doubled quotes and line breaks intact.

    A record can span lines, so Spark reads each file in a single task. For more parallelism, provide
    many files or use ``read_csv_by_line``.
    """
    return expand_fields(_scan_records(spark, path, skip_headers=True)).select(
        *COMMENT_COLUMNS
    )


def read_csv_as_configured(spark: SparkSession, path: str) -> DataFrame:
    """Read with ``read_csv_by_line`` if ``CSV_BY_LINE_CONF_KEY`` is true, otherwise with ``read_csv``."""
    conf_value = spark.conf.get(CSV_BY_LINE_CONF_KEY, "false").lower()
    if conf_value not in ("true", "false"):
        raise ValueError(
            f"{CSV_BY_LINE_CONF_KEY} must be true or false, not '{conf_value}'."
        )
    return (
        read_csv_by_line(spark, path) if conf_value == "true" else read_csv(spark, path)
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV files like ``read_csv``, returning ``file``, ``record_no`` and ``fields`` for each record.

    The header is record 0. Other record numbers increase within a file, but may not start at 1.
    """
    first_records = (
        _scan_records(spark, path, skip_headers=False)
        .groupBy("file")
        .agg(min_by("fields", "record_no"))
    )
    headers = first_records.toDF("file", "fields").withColumn(
        "record_no", lit(HEADER_RECORD_NO)
    )
    return _scan_records(spark, path, skip_headers=True).unionByName(headers)


def read_csv_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one record per physical line, with backslash escapes, so that files are splittable.

    As a trade-off, a multiline comment is truncated at its first line break and loses its scores. Its
    continuation lines are dropped because they have no valid id.
    """
    return (
        spark.read.option("header", True)
        .schema(COMMENT_SCHEMA)
        .csv(path)
        .filter(has_valid_id())
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, indexed by ``record_no``.

    The header is record 0. A file with no records produces one row in which both columns are null.
    """
    exploded_records = posexplode_outer(csv_text.records("content")).alias(
        "record_no", "record"
    )
    return files.select("*", exploded_records).drop("content")


def with_fields(records: DataFrame) -> DataFrame:
    """Add a variable-length ``fields`` array with the parsed values of each ``record``."""
    return records.withColumn("fields", _evaluate_once(csv_text.fields("record")))


def expand_fields(records: DataFrame) -> DataFrame:
    """Expand ``fields`` into the 45 schema columns. Missing fields are null and extra ones are dropped."""
    column_exprs = (
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(COMMENT_COLUMNS)
    )
    return records.selectExpr("*", *column_exprs).drop("fields")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the output of ``split_records`` into the schema columns, skipping headers."""
    data_records = records.filter(col("record_no") > HEADER_RECORD_NO)
    return expand_fields(with_fields(data_records)).drop("record_no", "record")


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per physical ``line``."""
    return files.withColumn("line", explode(split("content", r"[\r\n]+"))).drop(
        "content"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` with the same semantics as ``read_csv_by_line``."""
    # Filter out headers and most continuation lines by their first character to avoid parsing them.
    candidates = lines.filter(col("line").rlike('^"?[0-9]'))
    parsed = candidates.withColumn(
        "record", _evaluate_once(from_csv("line", COMMENT_SCHEMA))
    )
    return parsed.select("*", "record.*").drop("line", "record").filter(has_valid_id())


def split_files_by_size(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``split_fn`` to a table or stream of files, repartitioning only the rows from oversized files."""
    is_oversized = coalesce(octet_length("content") > OUTSIZED_FILE_BYTES, lit(False))
    return split_fn(files.filter(~is_oversized)).union(
        _repartition_round_robin(split_fn(files.filter(is_oversized)))
    )


def split_and_rebalance_files(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``split_fn`` to a scan of files and balance the resulting rows across all cores.

    The strategy is chosen without reading data. A table with few input splits is small, so it is fully
    repartitioned. With very many splits, no single file can cause a straggler, so the shuffle is skipped.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_splits = files.select().rdd.getNumPartitions()
    if num_splits <= num_cores / 2:
        return _repartition_round_robin(split_fn(files))
    return (
        split_fn(files)
        if num_splits >= num_cores * _SPLITS_PER_LARGEST_FILE
        else split_files_by_size(files, split_fn)
    )


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    """Distribute records or lines evenly across all cores, regardless of their source file."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _scan_records(spark: SparkSession, path: str, skip_headers: bool) -> DataFrame:
    # Auto-detecting line endings would also normalise those inside comments. With lineSep set to LF,
    # the CR of a CRLF stays on an unquoted last field. Only the raw record shows whether that field was
    # quoted, and the reader exposes it in the corrupt-record column when a schema column is missing.
    options = {
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "record",
    }
    reader = spark.read.options(header=skip_headers, **options)
    parsed = reader.schema(f"{COMMENT_SCHEMA}, surplus string, record string").csv(path)
    records = parsed.select(
        col("_metadata.file_path").alias("file"),
        (monotonically_increasing_id() + 1).alias("record_no"),
        array(*COMMENT_COLUMNS, "surplus").alias("fields"),
        "record",
    )
    fields = _evaluate_once(csv_text.mended("fields", "record"))
    is_empty_line = get("fields", 0).eqNullSafe("\r") & ~coalesce(
        "record", lit("")
    ).rlike('[",]')
    return records.filter(~is_empty_line).select(
        "file", "record_no", fields.alias("fields")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Catalyst does not inline it into every downstream filter."""
    return explode(array(expr))
