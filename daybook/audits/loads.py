"""Audits of source load timing: late-arriving data and ingestion gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    floor,
    hour,
    isnotnull,
    lead,
    lit,
    pmod,
    unix_date,
    when,
)

from daybook.functions.dates import date_from_key, day_of
from daybook.operators.expansion import union_tables
from daybook.operators.series import group_sum, running_sum
from daybook.sources.schemas import LOADED_TABLES
from daybook.sources.warehouse import Source, Warehouse

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows by event-to-load lag in days, with the cumulative share loaded at each lag.

    This shows how long a day's metrics keep changing after they are first reported.
    """
    event_days = {
        "web_sessions": col("date_aest"),
        "signups": day_of("signup_date"),
        "subscription_transactions": date_from_key(col("dim_date_key")),
    }
    warehouse = Warehouse.open(spark, source).check(*event_days)
    lags = union_tables(
        warehouse.table(name).select(
            lit(name).alias("table_name"),
            datediff(day_of("loaded_at"), day).alias("lag_days"),
        )
        for name, day in event_days.items()
    )
    counts = lags.groupBy("table_name", "lag_days").agg(count("*").alias("row_count"))
    dated_count = when(isnotnull("lag_days"), col("row_count"))
    cumulative = running_sum(dated_count, ["table_name"], asc_nulls_first("lag_days"))
    return counts.withColumn(
        "arrived_share", cumulative / group_sum(dated_count, ["table_name"])
    )


def load_gaps(spark: SparkSession, source: Source, least_hours: int = 6) -> DataFrame:
    """Find ingestion gaps: consecutive hours after a load in which a table received no rows.

    If a table has stopped loading, its gap extends through the latest load hour of any table.
    `expected_rows` estimates the missing rows from the previous week's average load rate. A high
    value distinguishes an outage, which makes the reports undercount, from a low-traffic period.
    """
    warehouse = Warehouse.open(spark, source).check(*LOADED_TABLES)
    load_hour = unix_date(day_of("loaded_at")) * HOURS_PER_DAY + hour("loaded_at")
    loads = union_tables(
        warehouse.table(name).select(
            lit(name).alias("table_name"), load_hour.alias("hour")
        )
        for name in LOADED_TABLES
    )
    table_window = Window.partitionBy("table_name").orderBy("hour")
    gap_start = col("hour") + 1
    global_end_hour = F.max("hour").over(Window.partitionBy()) + 1
    gap_hours = coalesce(lead("hour").over(table_window), global_end_hour) - gap_start
    trailing_week_count = F.sum("count").over(
        table_window.rangeBetween(1 - HOURS_PER_WEEK, 0)
    )
    first_day = date_from_unix_date(floor(gap_start / HOURS_PER_DAY).cast("int"))
    return (
        loads.groupBy("table_name", "hour")
        .count()
        .select(
            "table_name",
            first_day.alias("first_day"),
            pmod(gap_start, HOURS_PER_DAY).alias("first_hour"),
            gap_hours.alias("silent_hours"),
            (gap_hours * trailing_week_count / HOURS_PER_WEEK).alias("expected_rows"),
        )
        .filter(col("silent_hours") >= least_hours)
    )
