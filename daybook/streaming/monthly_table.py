"""A month-partitioned streaming table that supports appends and partition-level rewrites."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from pyspark.sql.types import StructType

from daybook.functions.dates import explode_date_range, month_key
from daybook.sources.scratch import materialize
from daybook.sources.versioned import create_empty_df
from daybook.streaming.batch_log import BatchLog, net, with_sign

# Maps each selected day's `unix_date` to its month key. None selects all days.
Days = dict[int | None, int] | None


class MonthlyTable:
    """A table with a declared schema, partitioned by the month of `day`. Empty until written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        day: str | Column,
        batch: int | None = None,
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._day = col(day) if isinstance(day, str) else day
        self._log = BatchLog(spark, folder, "month", batch)

    def is_new(self) -> bool:
        return not self._log.exists()

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of all rows or the given yyyyMM months, unaffected by later writes."""
        if self.is_new():
            return create_empty_df(self._spark, self._schema)
        return self._log.read(months).drop("month")

    def touched_days(self, df: DataFrame, window_days: int = 0) -> Days:
        """Return the days in `df` plus or minus `window_days`, or None (all) for a new table."""
        if self.is_new():
            return None
        days = df.select(self._day.alias("day")).distinct()
        if window_days:
            days = days.select(
                explode_date_range(
                    days.day - window_days, days.day + window_days
                ).alias("day")
            )
        return dict(days.select(unix_date("day"), month_key("day")).collect())

    def on_days(self, days: Days) -> DataFrame:
        """Return the stored rows for the given days, scanning only their month partitions."""
        if days is None:
            return self.read()
        dates = [date_from_unix_date(lit(day)) for day in days if day is not None]
        return self.read(set(days.values())).filter(
            self._day.isin(dates) | self._day.isNull()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows atomically."""
        self._log.append(self._laid_out(df))
        self._log.compact(self._laid_out)

    def swap(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Atomically replace the stored rows `old_df` with `new_df`. Neither may have duplicates.

        Only the month partitions in which the two differ are rewritten.
        """
        if self.is_new():
            self.append(new_df)
            return
        columns = self._schema.names
        changes = materialize(
            net(with_sign(new_df, columns, 1), with_sign(old_df, columns, -1)),
            "changes",
        )
        months = [
            month
            for (month,) in changes.select(month_key(self._day)).distinct().collect()
        ]
        if months:
            merged = net(with_sign(self.read(months), columns, 1), changes)
            self._log.replace_partitions(self._laid_out(merged), months)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance by month for evenly sized files, and sort by day to enable data skipping."""
        with_month = df.select(*self._schema.names, month_key(self._day).alias("month"))
        return with_month.hint("rebalance", "month").sortWithinPartitions(
            "month", self._day
        )
