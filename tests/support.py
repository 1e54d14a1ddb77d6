"""Helpers for building input tables and comparing results."""

import csv
import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonesieve.schema import COMMENT_COLUMNS
from tonesieve.sources.tables import SCHEMAS, table_path

HEADER = ",".join(COMMENT_COLUMNS)


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2025-04-01 00:00 UTC."""
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_comment(
    id="1", target="0.0", comment_text="plain words", **extra_columns
) -> dict:
    """Build an annotated comment row. Unspecified columns are null."""
    return {"id": id, "target": target, "comment_text": comment_text, **extra_columns}


def csv_content(comments: Iterable[Mapping], line_end: str = "\n") -> str:
    """Serialise comments as well-formed CSV with a header."""
    lines = [HEADER]
    for row in comments:
        buffer = io.StringIO()
        csv.writer(buffer).writerow([row.get(name) for name in COMMENT_COLUMNS])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return "".join(line + line_end for line in lines)


def make_comment_file(file_id: int, content: str, minutes: float = 0) -> dict:
    """Build a ``comment_files`` row."""
    return {
        "file_id": file_id,
        "file_name": "comments.csv",
        "delivered_at": timestamp_at(minutes),
        "content": content,
    }


def write_csv_files(directory: Path, contents: Iterable[str]) -> str:
    """Write each string to a separate CSV file, byte for byte, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for index, content in enumerate(contents):
        (directory / f"{index}.csv").write_bytes(content.encode())
    return str(directory)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory: Path, **tables: Sequence[Mapping]) -> str:
    """Write the named tables as Parquet and return the directory path as a string, as jobs expect."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(str(directory), name))
    return str(directory)


def parquet_row_counts(directory: Path, pattern: str = "**/*.parquet") -> list[int]:
    """Return the row count of each Parquet file under a directory, in ascending order."""
    return sorted(pq.read_metadata(file).num_rows for file in directory.glob(pattern))


def read_rows(tables_dir: str, name: str) -> list[dict]:
    """Read the named table as a list of dicts, without Spark."""
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for name in (*SCHEMAS, "documents"):
            path = Path(table_path(tables_dir, name))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(statement).to_arrow_table()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def weighted_f1(pairs: Iterable[tuple]) -> float:
    """Compute the weighted F1 score of (label, prediction) pairs directly from its definition."""
    pairs = list(pairs)
    label_counts = Counter(label for label, _ in pairs)
    prediction_counts = Counter(prediction for _, prediction in pairs)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return sum(
        n * 2 * true_positives[label] / (n + prediction_counts[label])
        for label, n in label_counts.items()
    ) / len(pairs)


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*values) for values in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        both_nan = math.isnan(value) and math.isnan(expected)
        return both_nan or math.isclose(value, expected, rel_tol=1e-10, abs_tol=1e-12)
    return type(value) is type(expected) and value == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values, then rounded doubles, so full precision only breaks ties between near-equal rows."""
    exact = [
        repr(v.timestamp() if isinstance(v, datetime) else v)
        for v in row
        if not isinstance(v, float)
    ]
    rounded = [
        f"{value + 0.0:.8f}" if isinstance(value, float) else "" for value in row
    ]
    return (
        exact,
        rounded,
        [value for value in row if isinstance(value, float) and not math.isnan(value)],
    )
