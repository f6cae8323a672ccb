"""The draft report, a rework of the daily report that runs alongside it.

It looks back two years and counts distinct sessions and subscriptions. The last-year period is a
copy of every row, dated one year later. The measure blocks are unioned without re-aggregation, so
report keys are not unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from daybook.functions.dates import day_of, add_one_year
from daybook.operators.expansion import fan_out, union_measures
from daybook.plans.draft_subscriptions import FinishedSubscriptions
from daybook.plans.layout import (
    BASE_MEASURES,
    DRAFT_CURRENT,
    DRAFT_LAST,
    DRAFT_MEASURES,
    REPORT_KEYS,
    TRAFFIC_DIMENSIONS,
    measures_by_period,
)
from daybook.plans.sessions import attributions, is_tracked, join_sessions, with_fanout
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    CHANNEL_LABELS,
    NON_TRIVIAL_PAYMENT,
    SESSION_TABLES,
    START,
    TRAFFIC_TABLES,
)
from daybook.sources.warehouse import Source, Warehouse

# Offset in years from the latest start's year to the first year whose starts are counted. The
# default is positive, which excludes all start rows; the negative offset includes them.
STARTS_LEFT_OUT, STARTS_INCLUDED = 2, -2
PAYMENT_YEAR_OFFSET = -2


def aggregate_sessions(warehouse: Warehouse, calendar: ReportCalendar) -> DataFrame:
    """Count distinct sessions and visitors by day and traffic dimensions."""
    warehouse.check(*SESSION_TABLES)
    day = col("date_aest")
    sessions = warehouse.web_sessions.filter(
        is_tracked(calendar) & (day >= calendar.draft.first)
    )
    return (
        join_sessions(sessions, attributions(warehouse), warehouse)
        .groupBy(day.alias("calendar_date"), *TRAFFIC_DIMENSIONS)
        .agg(
            count_distinct("sessionid").alias("sessions"),
            count_distinct("fullvisitorid").alias("visitors"),
        )
    )


def aggregate_signups(
    warehouse: Warehouse, calendar: ReportCalendar, shared_labels: Sequence[str] = ()
) -> DataFrame:
    """Count signups per day, weighted by their join fan-out across both session tables."""
    warehouse.check(*TRAFFIC_TABLES)
    day = day_of("signup_date")
    return (
        with_fanout(
            warehouse.signups.filter(calendar.draft.holds(day)),
            warehouse,
            shared_labels,
        )
        .groupBy(day.alias("calendar_date"))
        .agg(F.sum("fanout").alias("signups"))
    )


def with_last_year_copies(block: DataFrame) -> DataFrame:
    """Emit each row as period "C" and again a year later as "L". Leap-day rows are not merged."""
    day = col("calendar_date")
    roles = [
        (lit(True), {"period": lit(DRAFT_CURRENT), "calendar_date": day}),
        (lit(True), {"period": lit(DRAFT_LAST), "calendar_date": add_one_year(day)}),
    ]
    return fan_out(block, roles).select("period", *block.columns)


def build_draft_rows(
    warehouse: Warehouse, calendar: ReportCalendar, start_year_offset: int
) -> DataFrame:
    """Union the current-period rows of all measure blocks."""
    subscriptions = FinishedSubscriptions(warehouse.check())
    offsets = {START: start_year_offset, NON_TRIVIAL_PAYMENT: PAYMENT_YEAR_OFFSET}
    blocks = [
        subscriptions.new_subscriptions(offsets),
        subscriptions.terminations(calendar.draft),
        aggregate_sessions(warehouse, calendar),
        aggregate_signups(warehouse, calendar, shared_labels=CHANNEL_LABELS),
    ]
    return union_measures(blocks, BASE_MEASURES)


def build_draft_report(
    warehouse: Warehouse,
    run_day: date | None = None,
    start_year_offset: int = STARTS_LEFT_OUT,
) -> DataFrame:
    """Build the 41-column draft report for a run day (default: today at UTC+10)."""
    current = build_draft_rows(warehouse, ReportCalendar.on(run_day), start_year_offset)
    return with_last_year_copies(current).select(
        *REPORT_KEYS, *measures_by_period(DRAFT_MEASURES, DRAFT_LAST)
    )


def draft_report(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Build the draft report with its default settings, which exclude start rows."""
    return build_draft_report(Warehouse.open(spark, source), run_day)


def draft_report_with_starts(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Build the draft report with a two-year start lookback, so it includes new subscriptions."""
    return build_draft_report(Warehouse.open(spark, source), run_day, STARTS_INCLUDED)


def draft_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the draft's subscription rows with country, labels and an `is_latest` flag."""
    return FinishedSubscriptions(Warehouse.open(spark, source)).prepared()


def draft_first_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct subscriptions by report dimensions and date of first payment over $1."""
    subscriptions = FinishedSubscriptions(Warehouse.open(spark, source))
    payments = subscriptions.new_subscriptions(
        {NON_TRIVIAL_PAYMENT: PAYMENT_YEAR_OFFSET}
    )
    return with_last_year_copies(payments)


def draft_starts(
    spark: SparkSession, source: Source, year_offset: int = STARTS_INCLUDED
) -> DataFrame:
    """Count distinct new subscriptions by start date and report dimensions.

    Subscriptions with an unknown channel or country are included.
    """
    subscriptions = FinishedSubscriptions(Warehouse.open(spark, source))
    return with_last_year_copies(subscriptions.new_subscriptions({START: year_offset}))


def draft_sessions(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count distinct sessions and visitors by day, channel and country."""
    sessions = aggregate_sessions(
        Warehouse.open(spark, source), ReportCalendar(run_day)
    )
    return with_last_year_copies(sessions)


def draft_signups(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count signups per day, weighted by the session and channel rows with the same session id."""
    signups = aggregate_signups(Warehouse.open(spark, source), ReportCalendar(run_day))
    return with_last_year_copies(signups)


def draft_terminations(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count terminations by day, dimensions and platform group, including unknown countries."""
    subscriptions = FinishedSubscriptions(Warehouse.open(spark, source))
    return with_last_year_copies(
        subscriptions.terminations(ReportCalendar(run_day).draft)
    )
