"""Exact distinct visitor counts, which are non-additive and cannot come from the daily report.

Sessions are first deduplicated to one row per visitor and day, so even a high-volume bot adds only
one row per day to a window partition. The distinct count for a date range is then the number of
rows that are a visitor's first active day in that range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
)

from daybook.functions.dates import month_of
from daybook.functions.measures import sum_if
from daybook.operators.expansion import union_tables
from daybook.operators.series import get_active_days
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.warehouse import Source, Warehouse

ROLLING_WINDOW_DAYS = (1, 7, 28)


def filter_valid_visits(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null visitor ID and date."""
    return sessions.filter(isnotnull("fullvisitorid") & isnotnull("date_aest"))


def rolling_visitors(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count distinct visitors over trailing 1-, 7- and 28-day windows for each report date."""
    date_range = ReportCalendar(run_day).current
    max_window = max(ROLLING_WINDOW_DAYS)
    day = col("date_aest")
    gap = col("gap")
    age = col("age")
    visits = filter_valid_visits(Warehouse.open(spark, source).web_sessions)
    visits_in_range = visits.filter(date_range.reaching_back(max_window - 1).holds(day))
    gap_counts = (
        get_active_days(visits_in_range, ["fullvisitorid"], day)
        .groupBy(
            "day", least(datediff("day", "previous_day"), lit(max_window)).alias("gap")
        )
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(max_window - 1))))
    )
    date_spine = spark.range(date_range.length).select(
        lit(date_range.first).alias("day"), col("id").cast("int").alias("age")
    )
    # Count a visit if the window ending `age` days later includes it but not the previous visit.
    counts = [
        sum_if((age < days) & (age + gap >= days), "count").alias(f"visitors_{days}d")
        for days in ROLLING_WINDOW_DAYS
    ]
    return (
        union_tables([gap_counts, date_spine])
        .groupBy(date_add("day", age).alias("calendar_date"))
        .agg(*counts)
        .filter(date_range.holds(col("calendar_date")))
        .withColumn("stickiness", try_divide("visitors_1d", f"visitors_{max_window}d"))
    )


def new_and_returning_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly visitors who are new, retained from the prior month or back after a gap."""
    visits = filter_valid_visits(Warehouse.open(spark, source).web_sessions)
    is_retained = add_months("previous_day", 1) == col("day")
    return (
        get_active_days(visits, ["fullvisitorid"], month_of("date_aest"))
        .groupBy(col("day").alias("calendar_month"))
        .agg(
            count("*").alias("visitors"),
            count_if(isnull("previous_day")).alias("new_visitors"),
            count_if(is_retained).alias("retained_visitors"),
            count_if(~is_retained).alias("returned_visitors"),
        )
    )
