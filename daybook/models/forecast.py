"""Top-down forecast of daily sessions per country.

Most countries have too few sessions to model individually, so total sessions are forecast first
and then split by each country's recent share.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date
from functools import reduce
from statistics import mean, median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, datediff, lit, posexplode, when

from daybook.analytics.anomalies import sessions_per_country
from daybook.functions.measures import sum_if
from daybook.report_calendar import (
    ONE_DAY,
    PINNED_RUN_DAY,
    WEEKDAY_ALIGNED_YEAR,
    DayRange,
    ReportCalendar,
)
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Source, Warehouse

# Lookback windows for the baseline traffic level and for each country's share of traffic.
LEVEL_WEEKS = 4
SHARE_WEEKS = 12
# Number of prior years used to estimate the seasonal factor.
SEASON_YEARS = 3
# Sessions added to the numerator and denominator to shrink ratios of small counts towards 1.
DAMPING = 200


def _get_trailing_weeks(last_day: date, weeks: int) -> DayRange:
    return DayRange(last_day, last_day).reaching_back(7 * weeks - 1)


def _compute_weekday_trimmed_means(
    daily_totals: Mapping[date, int], weeks: DayRange
) -> list[float]:
    """Return each weekday's mean, dropping the min and max to exclude outages and promotions."""
    counts = [daily_totals.get(day, 0) for day in weeks.days()]
    by_weekday = [sorted(counts[offset::7]) for offset in range(7)]
    return [
        mean(weekday_counts[1:-1] or weekday_counts) for weekday_counts in by_weekday
    ]


def _forecast_weekday_totals(
    daily_totals: Mapping[date, int], horizon: DayRange
) -> list[float]:
    """Forecast total sessions for each weekday, ordered from the first day of the horizon.

    Scales the recent weekday baseline by the median change over the same weeks in prior years.
    """
    baseline_window = _get_trailing_weeks(horizon.first - ONE_DAY, LEVEL_WEEKS)

    def get_weekly_level(weeks: DayRange, years_back: int) -> float:
        return sum(
            _compute_weekday_trimmed_means(
                daily_totals, weeks.shifted(-years_back * WEEKDAY_ALIGNED_YEAR)
            )
        )

    seasonal_factors = [
        (get_weekly_level(horizon, years_back) + DAMPING)
        / (get_weekly_level(baseline_window, years_back) + DAMPING)
        for years_back in range(1, SEASON_YEARS + 1)
        if get_weekly_level(baseline_window, years_back)
    ]
    return [
        sessions * median(seasonal_factors or [1.0])
        for sessions in _compute_weekday_trimmed_means(daily_totals, baseline_window)
    ]


def _count_seasonal_sessions(sessions_df: DataFrame, season: DayRange) -> DataFrame:
    """Count sessions per day and country in `season` and the same period of prior years.

    Session IDs on other days are set to null, so those days count 0. This avoids shuffling their
    IDs while keeping their countries in the output.
    """
    seasons = [
        season.shifted(-years_back * WEEKDAY_ALIGNED_YEAR)
        for years_back in range(SEASON_YEARS + 1)
    ]
    is_in_season = reduce(
        operator.or_, (period.holds(col("date_aest")) for period in seasons)
    )
    masked_df = sessions_df.withColumn(
        "sessionid", when(is_in_season, col("sessionid"))
    )
    return materialize(sessions_per_country(masked_df), "daily-sessions")


def _aggregate_by_country(
    daily_df: DataFrame, share_window: DayRange, horizon: DayRange
) -> DataFrame:
    """Return `recent` sessions by weekday and `actuals` for countries seen before the horizon."""
    day = col("calendar_date")
    weekday = when(share_window.holds(day), datediff(day, lit(share_window.first)) % 7)
    return (
        daily_df.groupBy("geonetwork_country")
        .agg(
            F.min(day).alias("first_day"),
            array(*(sum_if(weekday == n, "sessions") for n in range(7))).alias(
                "recent"
            ),
            array(
                *(
                    sum_if(day == horizon_day, "sessions")
                    for horizon_day in horizon.days()
                )
            ).alias("actuals"),
        )
        .filter(col("first_day") < horizon.first)
    )


def _country_weekday_share(
    daily_totals: Mapping[date, int], share_window: DayRange, weekday: Column
) -> Column:
    """Return a country's share of a weekday's sessions, smoothed towards its overall share.

    Only high-traffic countries retain a distinct weekday pattern.
    """
    global_totals = [
        sum(daily_totals.get(day, 0) for day in share_window.days()[n::7])
        for n in range(7)
    ]
    country_totals = col("recent")
    overall_share = sum(country_totals[n] for n in range(7)) / max(
        sum(global_totals), 1
    )
    return (
        overall_share
        * (country_totals[weekday] + DAMPING)
        / (overall_share * lit(global_totals)[weekday] + DAMPING)
    )


def session_forecast(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY, weeks: int = 4
) -> DataFrame:
    """Backtest each country's daily session forecast over the `weeks` weeks before `run_day`.

    To forecast from today, set `run_day` that many weeks ahead; `actual` will then be 0.
    """
    horizon = _get_trailing_weeks(ReportCalendar(run_day).last_date, weeks)
    share_window = _get_trailing_weeks(horizon.first - ONE_DAY, SHARE_WEEKS)
    sessions_df = Warehouse.open(spark, source).web_sessions
    daily_df = _count_seasonal_sessions(
        sessions_df, DayRange(share_window.first, horizon.last)
    )
    history_df = daily_df.filter(
        (col("calendar_date") < horizon.first) & (col("sessions") > 0)
    )
    daily_totals = dict(history_df.groupBy("calendar_date").sum("sessions").collect())
    weekday = col("days_ahead") % 7
    forecast = lit(_forecast_weekday_totals(daily_totals, horizon))[
        weekday
    ] * _country_weekday_share(daily_totals, share_window, weekday)
    return (
        _aggregate_by_country(daily_df, share_window, horizon)
        .select("*", posexplode("actuals").alias("days_ahead", "actual"))
        .select(
            "geonetwork_country",
            date_add(lit(horizon.first), "days_ahead").alias("calendar_date"),
            "actual",
            forecast.alias("forecast"),
        )
    )
