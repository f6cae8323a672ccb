"""Monthly views of the new subscriptions in the daily report."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, grouping_id, lit, when

from daybook.functions.dates import month_of
from daybook.functions.measures import sums
from daybook.operators.ranking import top_n_per_group
from daybook.plans.daily_subscriptions import build_start_events
from daybook.plans.layout import CURRENT_YEAR, START_MEASURES
from daybook.plans.subscriptions import annual_counts, customer_counts
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.warehouse import Source, Warehouse

SEGMENT_COLUMNS = ("channel", "geonetwork_country", "initial_plan")
CUBE_DIMENSIONS = (*SEGMENT_COLUMNS, "coupon_type_first_invoice")


def yoy_top_movers(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY, top: int = 10
) -> DataFrame:
    """Return each month's top segments by year-over-year gain and loss in new subscriptions."""
    calendar = ReportCalendar(run_day)
    is_current = col("period") == CURRENT_YEAR
    difference = col("difference")
    movers = (
        build_start_events(Warehouse.open(spark, source), calendar)
        .filter(calendar.comparable.holds(col("calendar_date")))
        .groupBy(month_of("calendar_date").alias("calendar_month"), *SEGMENT_COLUMNS)
        .agg(
            count_if(is_current).alias("starts"),
            count_if(~is_current).alias("starts_ly"),
        )
        .withColumn("difference", col("starts") - col("starts_ly"))
        .filter(difference != 0)
        .withColumn("direction", when(difference > 0, "gain").otherwise("loss"))
    )
    keys = ["calendar_month", "direction"]
    order_by = [
        F.abs(difference).desc(),
        *(asc_nulls_last(name) for name in SEGMENT_COLUMNS),
    ]
    return top_n_per_group(movers, keys, order_by, top, "mover_rank").select(
        *keys, "mover_rank", *SEGMENT_COLUMNS, "starts", "starts_ly", "difference"
    )


def starts_cube(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Build a cube of monthly new subscriptions by channel, country, plan and coupon type.

    `rolled_up` is the grouping id, which distinguishes subtotals from null dimension values. It has
    one bit per rolled-up dimension, with channel as the most significant. Rows are pre-aggregated
    at the finest grain before being expanded into the 16 grouping sets.
    """
    base_counts = (
        build_start_events(Warehouse.open(spark, source), ReportCalendar(run_day))
        .filter(col("period") == CURRENT_YEAR)
        .groupBy(month_of("calendar_date").alias("calendar_month"), *CUBE_DIMENSIONS)
        .agg(*customer_counts(lit(True), START_MEASURES))
        .withColumns(annual_counts(START_MEASURES))
    )
    grouping_sets = [
        ("calendar_month", *dimensions)
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        base_counts.groupingSets(grouping_sets, "calendar_month", *CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums(START_MEASURES))
        .select("calendar_month", "rolled_up", *CUBE_DIMENSIONS, *START_MEASURES)
        .withColumn("annual_share", col("total_subs_annual") / col("total_subs"))
    )
