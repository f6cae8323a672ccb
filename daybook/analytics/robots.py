"""Detect heavy-hitter visitors (likely bots) and measure their impact on the daily report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from daybook.functions.dates import month_of
from daybook.functions.measures import sum_if, sums
from daybook.plans.daily_traffic import session_facts, with_attributions
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import SESSION_TABLES
from daybook.sources.warehouse import Source, Warehouse

# Hash buckets per potential heavy hitter. At most one in this many buckets reaches the second pass.
COUNTERS_PER_HEAVY_VISITOR = 16


def approx_heavy_visitors(
    spark: SparkSession, source: Source, one_in: int = 1_000
) -> DataFrame:
    """Find visitors, mostly bots, that account for at least `1 / one_in` of all session rows.

    The first pass counts rows in a fixed number of buckets by visitor hash. A heavy hitter's bucket
    must also meet the threshold, so the second pass counts only visitors in those buckets. There
    are no false negatives, the counts are exact, and most visitors are never shuffled.
    """
    visits = Warehouse.open(spark, source).web_sessions.where(
        isnotnull("fullvisitorid")
    )
    bucket = pmod(xxhash64("fullvisitorid"), lit(one_in * COUNTERS_PER_HEAVY_VISITOR))
    bucket_counts = (
        visits.groupBy(bucket.alias("counter")).count().toArrow().to_pandas()
    )
    total_rows = int(bucket_counts["count"].sum())
    heavy_buckets = bucket_counts.loc[
        bucket_counts["count"] * one_in >= total_rows, "counter"
    ].tolist()
    return (
        visits.where(bucket.isin(heavy_buckets))
        .groupBy("fullvisitorid")
        .agg(count("*").alias("row_estimate"))
        .where(col("row_estimate") * one_in >= total_rows)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def robot_session_share(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    one_in: int = 1_000,
) -> DataFrame:
    """Compute the share of the daily report's sessions from heavy hitters per month and channel."""
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES)
    # There are at most `one_in` heavy hitters, so their ids are safe to broadcast.
    robots = broadcast(approx_heavy_visitors(spark, warehouse, one_in))
    is_robot = isnotnull("row_estimate")
    return (
        session_facts(warehouse, ReportCalendar(run_day))
        .join(robots, "fullvisitorid", "left")
        .transform(with_attributions, warehouse, ["channel"])
        .groupBy(month_of("day").alias("calendar_month"), "channel")
        .agg(*sums(["sessions"]), sum_if(is_robot, "sessions").alias("robot_sessions"))
        .withColumn("robot_share", try_divide("robot_sessions", "sessions"))
    )
