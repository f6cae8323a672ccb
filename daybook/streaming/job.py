"""Base class for streaming jobs: sources, checkpointing and the two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.session import SMALL_PARTITION_SETTINGS, temporary_defaults
from daybook.sources.files import HadoopPath
from daybook.sources.schemas import SCHEMAS
from daybook.sources.scratch import create_scratch_folder, scratch_scope
from daybook.sources.warehouse import Warehouse, table_path
from daybook.streaming.keyed_table import KeyedTable
from daybook.streaming.monthly_table import MonthlyTable

# Input size limit per source for each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3
# By default, Spark skips files whose timestamp is more than a week older than the newest file's.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that reads from `data_dir` and writes its tables and checkpoint to `folder`.

    Reusing an earlier job's folder resumes from its checkpoint. If no folder is given, a temporary
    one is used. `files_per_batch` limits each micro-batch by file count instead of by size.
    """

    name: str
    source_table: str
    # Spark's micro-batch ID, set only on instances that the stream creates to merge a batch.
    batch_id: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder or create_scratch_folder(spark, self.name)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def merge(self, batch: DataFrame) -> None:
        """Apply a micro-batch, with at most one write to each table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def arrivals(self) -> DataFrame:
        """Return the input stream whose micro-batches are passed to `merge`."""
        return self.read_stream(self.source_table)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like "1 minute", or `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.arrivals().writeStream.foreachBatch(self._merge_in_stream_session)
        with temporary_defaults(self.spark, SMALL_PARTITION_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def drain(self) -> None:
        """Process all available input, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the stored result."""
        self.drain()
        return self.result()

    def warehouse(self) -> Warehouse:
        """Open the source tables in their current state."""
        return Warehouse.open(self.spark, self.data_dir)

    def read_stream(self, table: str) -> DataFrame:
        """Validate a source table's schema and read its files as a stream."""
        self.warehouse().check(table)
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        path = table_path(self.data_dir, table)
        # Spark can only stream a single file through a glob pattern that matches it.
        is_folder = HadoopPath(self.spark, path).is_folder()
        return reader.parquet(path if is_folder else f"{path[:-1]}[{path[-1]}]")

    def table(self, name: str, schema: str, day: str | Column) -> MonthlyTable:
        """Return one of the job's tables, partitioned by the month of `day`."""
        return MonthlyTable(
            self.spark, f"{self.folder}/{name}", schema, day, self.batch_id
        )

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return one of the job's tables, hash-partitioned by `keys`."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, self.batch_id
        )

    def _merge_in_stream_session(self, batch: DataFrame, batch_id: int) -> None:
        job = type(self)(batch.sparkSession, self.data_dir, self.folder)
        job.batch_id = batch_id
        with scratch_scope():
            job.merge(batch)
