"""Dashboards over the daily report's headline measures: growth, scorecards, trends and funnels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, try_divide, year

from daybook.functions.dates import CALENDAR_GRAINS, month_of
from daybook.functions.labels import PAYING
from daybook.functions.measures import growth, sum_if, sums
from daybook.operators.expansion import fan_out
from daybook.operators.series import lag_days, fill_missing_days, running_sum
from daybook.plans.daily import build_headline_facts, aggregate_by_measure
from daybook.plans.layout import CURRENT_YEAR
from daybook.report_calendar import PINNED_RUN_DAY, WEEKDAY_ALIGNED_YEAR, ReportCalendar
from daybook.sources.warehouse import Source, Warehouse

COMPARED_VALUES = ("current_value", "last_year_value")


def _is_current_period() -> Column:
    return col("period") == CURRENT_YEAR


def _compare_with_last_year(facts: DataFrame) -> DataFrame:
    """Aggregate each measure's current and prior-year values by day and channel."""
    keys = ["calendar_date", "channel"]
    return aggregate_by_measure(
        facts,
        keys,
        current_value=_is_current_period(),
        last_year_value=~_is_current_period(),
    )


def _get_completed_day_facts(
    spark: SparkSession, source: Source, calendar: ReportCalendar
) -> DataFrame:
    """Return current-period facts through the last completed day, excluding null dates."""
    facts = build_headline_facts(Warehouse.open(spark, source), calendar)
    return facts.filter(
        _is_current_period() & calendar.current.holds(col("calendar_date"))
    )


def yoy_daily_comparison(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return daily measures per channel with prior-year values and year-over-year growth."""
    calendar = ReportCalendar(run_day)
    facts = build_headline_facts(
        Warehouse.open(spark, source),
        calendar,
        lambda day: day >= calendar.last_year.first,
    )
    comparable_facts = facts.filter(calendar.comparable.holds(col("calendar_date")))
    return _compare_with_last_year(comparable_facts).withColumn(
        "growth", growth(*COMPARED_VALUES)
    )


def period_to_date_scorecard(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Compare the last completed day and its WTD, MTD, QTD and YTD totals with last year.

    Includes every channel in the report, even those with no recent activity.
    """
    calendar = ReportCalendar(run_day)
    last_date = lit(calendar.last_date)
    period_starts = {"day": last_date} | {
        grain: trunc(last_date, grain) for grain in CALENDAR_GRAINS
    }
    periods = [
        (lit(True), {"span_name": lit(name), "span_start": start})
        for name, start in period_starts.items()
    ]
    in_period = col("calendar_date").between(col("span_start"), last_date)
    return (
        fan_out(
            _compare_with_last_year(
                build_headline_facts(Warehouse.open(spark, source), calendar)
            ),
            periods,
        )
        .groupBy("span_name", "span_start", "channel", "measure_name")
        .agg(
            *(
                sum_if(in_period, value_col).alias(value_col)
                for value_col in COMPARED_VALUES
            )
        )
        .withColumn("growth", growth(*COMPARED_VALUES))
    )


def year_end_projection(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Project full-year totals per country, assuming the year-to-date growth rate holds.

    The remainder is scaled from prior-year rows after the last completed day. The report includes
    those only six months ahead, so the projection covers the full year only from July onward.
    """
    calendar = ReportCalendar(run_day)
    facts = build_headline_facts(
        Warehouse.open(spark, source), calendar, lambda day: day >= calendar.new_year(1)
    )
    is_past = col("calendar_date") <= calendar.last_date
    totals = aggregate_by_measure(
        facts.filter(year("calendar_date") == run_day.year),
        ["geonetwork_country"],
        year_to_date=_is_current_period() & is_past,
        year_to_date_ly=~_is_current_period() & is_past,
        remainder_ly=~_is_current_period() & ~is_past,
    )
    projected_remainder = col("remainder_ly") * try_divide(
        "year_to_date", "year_to_date_ly"
    )
    return totals.withColumn(
        "projected_total", col("year_to_date") + projected_remainder
    )


def trailing_measures(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return a gap-filled daily series per channel with 7-, 28- and prior-year 28-day sums."""
    calendar = ReportCalendar(run_day)
    series_keys = ["channel", "measure_name"]
    facts = _get_completed_day_facts(spark, source, calendar)
    daily_totals = aggregate_by_measure(
        facts, ["calendar_date", "channel"], day_value=lit(True)
    )

    def rolling_sum(days: int) -> Column:
        return col("so_far") - coalesce(lag_days("so_far", series_keys, days), lit(0))

    return (
        fill_missing_days(daily_totals, series_keys, calendar.current, ["day_value"])
        .withColumn("so_far", running_sum("day_value", series_keys, "calendar_date"))
        .withColumns({"sum_7d": rolling_sum(7), "sum_28d": rolling_sum(28)})
        .withColumn(
            "sum_28d_year_before",
            lag_days("sum_28d", series_keys, WEEKDAY_ALIGNED_YEAR.days),
        )
        .drop("so_far")
    )


def monthly_funnel(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Build the session, signup, subscription and payment funnel per month, channel and country.

    Stages are not linked by user, so a conversion rate can exceed 1.
    """
    is_paying = col("has_paying_subscription") == PAYING
    rates = {
        "signup_rate": try_divide("signups", "sessions"),
        "start_rate": try_divide("starts", "signups"),
        "paying_rate": try_divide("paying_starts", "starts"),
    }
    return (
        _get_completed_day_facts(spark, source, ReportCalendar(run_day))
        .groupBy(
            month_of("calendar_date").alias("calendar_month"),
            "channel",
            "geonetwork_country",
        )
        .agg(
            *sums(["sessions", "signups"]),
            F.sum("total_subs").alias("starts"),
            sum_if(is_paying, "total_subs").alias("paying_starts"),
        )
        .withColumns(rates)
    )
