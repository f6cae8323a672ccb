"""The daily report: traffic and subscriptions by day and segment, with prior-year comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from daybook.functions.measures import sum_if
from daybook.operators.expansion import fan_out, union_measures
from daybook.plans.daily_subscriptions import build_subscription_rows
from daybook.plans.daily_traffic import (
    DayFilter,
    build_traffic_facts,
    build_traffic_rows,
)
from daybook.plans.layout import (
    BASE_MEASURES,
    DAILY_MEASURES,
    HEADLINE_MEASURES,
    LAST_YEAR,
    LAST_YEAR_SUFFIX,
    REPORT_KEYS,
    measures_by_period,
    period_roles,
)
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.warehouse import Source, Warehouse

REPORT_VIEW = "daily_report"

HEADLINE_KEYS = (
    "period",
    "calendar_date",
    "channel",
    "geonetwork_country",
    "has_paying_subscription",
)


def report_rows(
    warehouse: Warehouse,
    calendar: ReportCalendar,
    traffic_day_filter: DayFilter = isnotnull,
) -> DataFrame:
    """Build the 42-column report, one row per key. `traffic_day_filter` applies only to traffic."""
    warehouse.check()
    traffic = build_traffic_rows(warehouse, calendar, traffic_day_filter)
    return union_report_rows(
        traffic, build_subscription_rows(warehouse, calendar), calendar
    )


def union_report_rows(
    traffic: DataFrame, subscriptions: DataFrame, calendar: ReportCalendar
) -> DataFrame:
    """Union traffic and subscription rows into the report schema.

    Traffic rows have no payment status and subscription rows always have one. Their keys never
    overlap, so no further aggregation is needed after the union.
    """
    return union_measures([traffic, subscriptions], BASE_MEASURES).select(
        lit(calendar.last_date).alias("last_date"),
        *REPORT_KEYS,
        *measures_by_period(DAILY_MEASURES, LAST_YEAR),
    )


def build_daily_report(warehouse: Warehouse, run_day: date | None = None) -> DataFrame:
    """Build the report for `run_day`, which defaults to today in UTC+10.

    Also registers the result as the `daily_report` temp view, replacing any existing one.
    """
    report = report_rows(warehouse, ReportCalendar.on(run_day))
    report.createOrReplaceTempView(REPORT_VIEW)
    return report


def merge_period_measures(report: DataFrame) -> DataFrame:
    """Add each prior-year headline measure to its unsuffixed column so it covers both periods."""
    return report.withColumns(
        {name: col(name) + col(name + LAST_YEAR_SUFFIX) for name in HEADLINE_MEASURES}
    )


def build_headline_facts(
    warehouse: Warehouse,
    calendar: ReportCalendar,
    traffic_day_filter: DayFilter = isnotnull,
) -> DataFrame:
    """Build facts with the same headline totals as `merge_period_measures` on the daily report.

    Summaries do not need distinct visitors or the lower channel levels. Omitting them avoids the
    two widest shuffles in the traffic plan.
    """
    warehouse.check()
    day = col("day")
    traffic = fan_out(
        build_traffic_facts(warehouse, calendar, ["channel"], traffic_day_filter),
        period_roles(day, lit(True), calendar.last_year.holds(day)),
    )
    facts = union_measures(
        [traffic, build_subscription_rows(warehouse, calendar)], HEADLINE_MEASURES
    )
    return facts.select(*HEADLINE_KEYS, *HEADLINE_MEASURES)


def aggregate_by_measure(
    facts: DataFrame, keys: Sequence[str | Column], **conditions: Column
) -> DataFrame:
    """Aggregate to one row per key and headline `measure_name`, with a sum per named condition."""
    measure_structs = [
        struct(
            lit(measure).alias("measure_name"),
            *(
                sum_if(condition, measure).alias(name)
                for name, condition in conditions.items()
            ),
        )
        for measure in HEADLINE_MEASURES
    ]
    totals = facts.groupBy(*keys).agg(array(*measure_structs).alias("_measures"))
    return totals.select("*", inline("_measures")).drop("_measures")


def daily_report(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Report daily sessions, visitors, signups, starts, first payments and terminations by segment."""
    return build_daily_report(Warehouse.open(spark, source), run_day)
