"""Shared support for streaming tables: idempotent batch writes, compaction and retractions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.operators.expansion import union_tables
from daybook.sources.versioned import Partition, VersionedTable

# A partition is compacted once it exceeds this many appends.
MAX_APPENDS = 48


class BatchLog:
    """A partitioned table that records the last committed `batch` ID and skips replays of it."""

    def __init__(
        self, spark: SparkSession, folder: str, split_by: str, batch: int | None
    ) -> None:
        self._versions = VersionedTable(spark, folder, partition_by=[split_by])
        self._batch = batch

    def exists(self) -> bool:
        return self._versions.exists()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return self._versions.read(partitions)

    def append(self, df: DataFrame) -> None:
        self.replace_partitions(df, [])

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        if self._batch is None:
            self._versions.replace_partitions(df, partitions)
        elif self._versions.properties().get("batch") != self._batch:
            self._versions.replace_partitions(df, partitions, batch=self._batch)

    def compact(self, rewrite: Callable[[DataFrame], DataFrame]) -> None:
        if partitions := self._versions.fragmented_partitions(MAX_APPENDS):
            self._versions.replace_partitions(
                rewrite(self.read(partitions)), partitions
            )


def with_sign(df: DataFrame, columns: Sequence[str], sign: int) -> DataFrame:
    return df.select(*columns, lit(sign).cast("long").alias("sign"))


def net(*dfs: DataFrame) -> DataFrame:
    """Sum `sign` per distinct row across the inputs and drop rows that net to zero."""
    combined = union_tables(dfs)
    summed = combined.groupBy(combined.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return summed.filter(col("sign") != 0)
