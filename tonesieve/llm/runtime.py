"""Spark runtime helpers for intermediate tables, joins and running Python kernels on executors."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonesieve.llm.arrays import slice_batch
from tonesieve.sources.session import default_settings
from tonesieve.sources.storage import (
    new_shared_path,
    scratch_folder,
    unique_name,
    write_bytes,
)
from tonesieve.sources.tables import write_table

# Approximate bytes of text per kernel call, which bounds the size of intermediate arrays.
SLICE_BYTES = 2 << 20
# Arrow batch size, unless set on the session. Lower than Spark's 64 MB default because both the JVM and
# Python hold several off-heap copies of each batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Narrow tables (a few numbers per row) are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_ROWS = 500_000
# Approximate number of rows per salt bucket for a skewed join key.
ROWS_PER_SALT = 50_000

Store = Callable[[DataFrame], DataFrame]
Kernel = Callable[[pa.RecordBatch], Sequence]

# Shuffle files are not needed once the result is written. By default Spark keeps them until garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_registered_app_ids: set[str] = set()


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and returns a scan of it.

    This truncates lineage, and the data survives executor loss. The tables are deleted when the context exits.
    """
    with scratch_folder(spark, purpose) as scratch_dir:

        def store(df: DataFrame) -> DataFrame:
            with default_settings(spark, _RELEASE_SHUFFLES):
                return write_table(df, f"{scratch_dir}/{unique_name('table')}")

        yield store


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it is within the row limit."""
    return broadcast(stored_df) if fits_broadcast(stored_df.count()) else stored_df


def repartition_by_shard(df: DataFrame, shard: str, n_shards: int) -> DataFrame:
    """Repartition by an integer shard id column, spreading equally sized shards evenly across tasks.

    Hash partitioning on so few values would be skewed, giving some tasks several shards and others none.
    """
    shards_per_task = max(
        n_shards // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1
    )
    return df.repartitionById(math.ceil(n_shards / shards_per_task), shard)


def content_key(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return unique_name("column").replace("-", "_")


def isolate_passthrough_columns(
    df: DataFrame, *required_columns: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give all but the required columns temporary names to avoid collisions with new columns.

    Also returns a function that selects the original columns from a result, plus any extra columns passed to it.
    """
    prefix = temp_column_name()
    names = [
        name if name in required_columns else f"{prefix}_{index}"
        for index, name in enumerate(df.columns)
    ]
    original_columns = [
        col(name).alias(original) for name, original in zip(names, df.columns)
    ]
    return df.toDF(*names), lambda result, *extra_columns: result.select(
        *original_columns, *extra_columns
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any with the same names."""
    name = temp_column_name()
    extended_df = df.withColumn(name, struct_col)
    fields = extended_df.schema[name].dataType.names
    return extended_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def with_lookup_fields(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
    count_col: str | None = None,
) -> DataFrame:
    """Left join on ``key`` to a lookup table with a unique ``key`` column, and add fields derived from the match.

    ``build_fields`` maps the matched row, or null if unmatched, to a struct of output fields. Column names in
    ``df`` cannot collide with those used by the join.

    ``count_col`` names a column of the materialised lookup table that holds each key's row count in ``df``. If
    set, hot keys are salted: their lookup rows are replicated and assigned round-robin to partitions of ``df``.
    """
    key_col = temp_column_name()
    salt_col = temp_column_name()
    match_col = temp_column_name()
    # Project the join key first, so that text needed only to compute it is pruned before any shuffle.
    keyed_df = df.withColumn(key_col, key)
    join_condition = col(key_col) == col(match_col)["key"]
    if (
        count_col
        and not (hot_keys := lookup_df.where(col(count_col) > ROWS_PER_SALT)).isEmpty()
    ):
        n_salts = ceil(col(count_col) / ROWS_PER_SALT)
        salt_counts = hot_keys.select(
            struct(
                content_key(col("key")).alias("key"), n_salts.alias("n_salts")
            ).alias(salt_col)
        )
        keyed_df = keyed_df.join(
            broadcast_if_small(salt_counts),
            content_key(col(key_col)) == col(salt_col)["key"],
            "left",
        )
        keyed_df = keyed_df.withColumn(
            salt_col, coalesce(spark_partition_id() % col(salt_col)["n_salts"], lit(0))
        )
        lookup_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )
        join_condition &= col(salt_col) == col(match_col)[salt_col]
    joined_df = keyed_df.join(
        lookup_df.select(struct("*").alias(match_col)), join_condition, "left"
    )
    return with_struct_fields(joined_df, build_fields(col(match_col))).drop(
        key_col, salt_col, match_col
    )


def make_kernel_udf(
    spark: SparkSession, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable:
    """Wrap a kernel in an Arrow UDF that takes named columns and returns a struct column.

    The kernel receives a batch of those columns, limited to about ``slice_bytes`` of ``text`` if that column
    is present, and returns the columns of ``schema`` for the same rows.
    """
    arrow_schema = _prepare_executors(spark, schema)

    def compute(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, inputs):
            for chunk in (
                slice_batch(batch, "text", slice_bytes)
                if "text" in batch.schema.names
                else [batch]
            ):
                yield _as_batch(kernel(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not inline it into a later filter and run it twice.
    kernel_udf = arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    return lambda **inputs: kernel_udf(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )


def map_partitions(
    df: DataFrame, kernel: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply a kernel that takes the batches of a partition and yields columns of ``schema``."""
    arrow_schema = _prepare_executors(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (_as_batch(out, arrow_schema) for out in kernel(batches)),
        schema,
    )


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply a kernel to batches with about ``slice_bytes`` of ``text``. It may return any number of rows."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from map(kernel, slice_batch(batch, "text", slice_bytes))

    return map_partitions(df, apply_kernel, schema)


def map_groups(
    tables: Sequence[DataFrame], keys: Sequence[str], kernel: Callable, schema: str
) -> DataFrame:
    """Apply a kernel to each group of one table, or each cogroup of two. Groups must be small."""
    arrow_schema = _prepare_executors(tables[0].sparkSession, schema)

    def apply_kernel(*groups: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_as_batch(kernel(*groups), arrow_schema)])

    first, *others = (table.groupBy(*keys) for table in tables)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda left, right: apply_kernel(left, right), schema
        )
    return first.applyInArrow(lambda group: apply_kernel(group), schema)


def _as_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_executors(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship this package to executors, set the default batch size and convert ``schema`` from DDL to Arrow."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId not in _registered_app_ids:
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("tonesieve"), "tonesieve")
        sc.addPyFile(
            write_bytes(
                spark, f"{new_shared_path(spark, 'package')}.zip", zip_buffer.getvalue()
            )
        )
        _registered_app_ids.add(sc.applicationId)
    return to_arrow_schema(StructType.fromDDL(schema))


def _add_sources(archive: zipfile.ZipFile, source_dir, archive_path: str) -> None:
    for item in source_dir.iterdir():
        if item.is_dir():
            _add_sources(archive, item, f"{archive_path}/{item.name}")
        elif item.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{item.name}", item.read_bytes())
