"""Base classes for streaming jobs, each with a source folder, a checkpoint and an output table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonesieve.sources.layered_table import LayeredTable
from tonesieve.sources.session import default_settings
from tonesieve.sources.storage import exists
from tonesieve.sources.tables import SCHEMAS, create_small_dataframe

# Cap the input per core in each micro-batch, so that a backlog is processed incrementally.
MAX_BATCH_BYTES_PER_CORE = 128 * 2**20

# By default the file source would ignore a file that is a week older than the newest one.
_MAX_FILE_AGE = "36500d"

# Starting a query temporarily changes the session config, so only one query may start at a time.
_start_lock = Lock()


class StreamJob(ABC):
    """Streams Parquet files into ``output/table``, checkpointing to ``output/checkpoint``.

    A stopped or failed job resumes without losing or duplicating rows when it is restarted with the same
    source and output folders.
    """

    # Name of the input table whose schema the source files use, and the schema of the output table.
    feed: ClassVar[str]
    schema: ClassVar[str]

    # Default Spark config for the query. Values already set on the session take precedence.
    default_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table_path = f"{output}/table"
        self.checkpoint_path = f"{output}/checkpoint"
        self.batch_bytes = (
            MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def start(self, source_path: str, interval: str | None = None) -> StreamingQuery:
        """Process the available files and stop, or keep running on a trigger ``interval`` such as '1 minute'."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        writer = self._writer(reader.schema(SCHEMAS[self.feed]).parquet(source_path))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query copies the session config when it starts.
        with _start_lock, default_settings(self.spark, self.default_settings):
            return (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source_path: str) -> None:
        """Process the files that arrived since the last run, blocking until the query finishes."""
        self.start(source_path).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer configured with the job's sink."""


class AppendOnlyJob(StreamJob):
    """A job that only appends rows. Spark's file sink logs every batch, so each is written exactly once."""

    def result(self) -> DataFrame:
        if not exists(self.spark, self.table_path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.table_path)

    def _append(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.table_path)


class UpsertJob(StreamJob):
    """A job that upserts rows into a ``LayeredTable``, committing each batch atomically.

    An interrupted batch is replayed on restart, so batch writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, output: str, key: Sequence[str]):
        super().__init__(spark, output)
        self.table = LayeredTable(
            spark, self.table_path, self.schema, key, unique_keys=True
        )

    def catch_up(self, source_path: str) -> None:
        super().catch_up(source_path)
        self.table.tidy()

    def result(self) -> DataFrame:
        return self.table.read()
