"""A merge-on-read streaming table that supports key lookups and updates without a full rewrite."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from daybook.operators.skew import join_lookup
from daybook.sources.scratch import materialize
from daybook.sources.versioned import create_empty_df
from daybook.streaming.batch_log import BatchLog, net, with_sign

# Number of hash buckets. It determines the file layout, so it cannot change for an existing table.
NUM_BUCKETS = 16


class KeyedTable:
    """A table of distinct rows with a declared schema, hash-partitioned by `keys`.

    Each batch appends only its changes, with sign 1 for inserts and -1 for retractions. These are
    netted on read, and permanently when a bucket is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        batch: int | None,
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._log = BatchLog(spark, folder, "bucket", batch)

    def read(self) -> DataFrame:
        return net(self._changes()).drop("sign")

    def with_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`."""
        return self.matching(df.select(self._keys).distinct(), lit(True))

    def matching(self, lookup_df: DataFrame, condition: Column) -> DataFrame:
        """Return the stored rows that join to `lookup_df` by key and satisfy `condition`.

        `lookup_df` must have one row per key. Only those keys' buckets are scanned, and they are
        not shuffled if `lookup_df` is small enough to broadcast.
        """
        if not self._log.exists():
            return self.read()
        lookup_df = materialize(lookup_df, "keys")
        buckets = [
            bucket
            for (bucket,) in lookup_df.select(self._bucket()).distinct().collect()
        ]
        matches = join_lookup(self._changes(buckets), lookup_df, self._keys).filter(
            condition
        )
        return materialize(
            net(matches.select(*self._schema.names, "sign")).drop("sign"), "held"
        )

    def swap(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows `old_df` with `new_df` by appending the delta in one write."""
        columns = self._schema.names
        changes = with_sign(new_df, columns, 1)
        # The first write, which is often an entire backlog, has nothing to retract.
        if self._log.exists():
            changes = net(changes, with_sign(old_df, columns, -1))
        self._log.append(self._laid_out(changes))
        self._log.compact(lambda changes: self._laid_out(net(changes.drop("bucket"))))

    def _changes(self, buckets: Collection[int] | None = None) -> DataFrame:
        if not self._log.exists():
            return with_sign(
                create_empty_df(self._spark, self._schema), self._schema.names, 1
            )
        return self._log.read(buckets).drop("bucket")

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(NUM_BUCKETS)).alias("bucket")

    def _laid_out(self, changes: DataFrame) -> DataFrame:
        bucketed = changes.select("*", self._bucket()).hint("rebalance", "bucket")
        return bucketed.sortWithinPartitions("bucket", *self._keys)
