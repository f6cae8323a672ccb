"""Daily series and distributions over aggregated rows, with group sizes bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lag, lead, lit, when

from daybook.functions.dates import explode_date_range
from daybook.report_calendar import DayRange


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_range: DayRange, measures: Sequence[str]
) -> DataFrame:
    """Return one row per key and `calendar_date` in `date_range`, zero-filling missing days.

    `df` must have at most one row per key and day, all within `date_range`. Each row is exploded
    to fill the preceding gap, and a key's last row also fills the rest of the range, so the input
    is scanned once and no join is needed.
    """
    day = col("calendar_date")
    window = Window.partitionBy(*keys).orderBy("calendar_date")
    gap_start = coalesce(date_add(lag(day).over(window), 1), lit(date_range.first))
    gap_end = when(lead(day).over(window).isNull(), lit(date_range.last)).otherwise(day)
    gaps = df.withColumns({"_from": gap_start, "_to": gap_end})
    is_original_row = col("_day") == day
    return gaps.withColumn("_day", explode_date_range("_from", "_to")).select(
        col("_day").alias("calendar_date"),
        *keys,
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def fill_missing_months(df: DataFrame, months: range) -> DataFrame:
    """Add a row of zero measures for each `month` number in `months` that is missing from `df`."""
    month_numbers = df.sparkSession.range(months.start, months.stop, numPartitions=1)
    month_spine = month_numbers.select(col("id").cast("int").alias("month"))
    return df.join(month_spine, "month", "full").fillna(0)


def running_sum(
    value: str | Column, keys: Sequence[str], *order_by: str | Column
) -> Column:
    """Return the cumulative sum of `value` within each group, including the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window)


def group_sum(value: str | Column, keys: Sequence[str]) -> Column:
    """Return the sum of `value` over all rows in the current row's group."""
    return F.sum(value).over(Window.partitionBy(*keys))


def lag_days(value: str | Column, keys: Sequence[str], days: int) -> Column:
    """Lag `value` by `days` in a daily series without gaps; null before the series starts."""
    return lag(value, days).over(Window.partitionBy(*keys).orderBy("calendar_date"))


def get_active_days(df: DataFrame, keys: Sequence[str], day: Column) -> DataFrame:
    """Return each distinct `day` per key with its `previous_day`, which is null for the first.

    Rows are deduplicated before the window, so even a skewed key sorts only one row per day.
    """
    distinct_days = df.select(*keys, day.alias("day")).distinct()
    previous_day = lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    return distinct_days.withColumn("previous_day", previous_day)
