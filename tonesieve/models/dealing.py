"""Repartition rows by an explicit partition index, shuffling them as compressed Arrow batches.

Term vectors are several times larger when shuffled row by row than in compressed columnar form. The
functions that run on executors are closures, so executors do not need to import this package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Bytes of input that a task buffers before compressing them.
GATHERED_BYTES = 16 * 2**20

_CODEC = "zstd"


def repartition_by_index(df: DataFrame, task: Column, n_partitions: int) -> DataFrame:
    """Repartition into ``n_partitions``, using ``task`` as the partition index. Row order is not guaranteed."""
    schema = to_arrow_schema(df.schema)
    flush_threshold = GATHERED_BYTES
    codec = _CODEC

    def compress_by_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(batches).sort_by("task")
        partition_ids, offsets, counts = np.unique(
            sorted_batch["task"].to_numpy(), return_index=True, return_counts=True
        )
        data = sorted_batch.drop_columns("task").cast(schema)
        buffers = [
            data.slice(offset, count).serialize()
            for offset, count in zip(offsets, counts)
        ]
        payloads = [pa.compress(buf, codec, asbytes=True) for buf in buffers]
        return pa.record_batch(
            {
                "task": partition_ids,
                "n_bytes": [buf.size for buf in buffers],
                "pack": payloads,
            }
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches, n_bytes = [], 0
        for batch in batches:
            pending_batches.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= flush_threshold:
                yield compress_by_partition(pending_batches)
                pending_batches, n_bytes = [], 0
        if pending_batches:
            yield compress_by_partition(pending_batches)

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = (
                pa.decompress(row["pack"], row["n_bytes"], codec)
                for row in batch.to_pylist()
            )
            yield pa.concat_batches(
                [pa.ipc.read_record_batch(buf, schema) for buf in buffers]
            )

    compressed_df = df.select("*", task.cast("int").alias("task")).mapInArrow(
        compress_batches, "task int, n_bytes bigint, pack binary"
    )
    return compressed_df.repartitionById(n_partitions, "task").mapInArrow(
        decompress_batches, df.schema
    )
