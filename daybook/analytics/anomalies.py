"""Detect days on which a country's traffic deviates from its weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, sort_array, sqrt, when

from daybook.operators.series import lag_days, fill_missing_days
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.warehouse import Source, Warehouse


def sessions_per_country(sessions: DataFrame) -> DataFrame:
    """Count distinct sessions per `calendar_date` and country, omitting days with no rows."""
    return sessions.groupBy(
        col("date_aest").alias("calendar_date"), "geonetwork_country"
    ).agg(count_distinct("sessionid").alias("sessions"))


def traffic_anomalies(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    weeks: int = 8,
    threshold: float = 3.0,
) -> DataFrame:
    """Find session spikes and drops per country against the same-weekday median of recent weeks.

    The score is the deviation from that median in Poisson standard deviations. Days with no rows,
    such as during an outage, are scored too.
    """
    date_range = ReportCalendar(run_day).current
    keys = ["geonetwork_country"]
    history_range = date_range.reaching_back(7 * weeks)
    sessions = Warehouse.open(spark, source).web_sessions.filter(
        history_range.holds(col("date_aest"))
    )
    weekly_lags = [lag_days("sessions", keys, 7 * week) for week in range(1, weeks + 1)]
    recent = col("recent")
    expected = col("expected")
    score = col("score")
    return (
        fill_missing_days(
            sessions_per_country(sessions), keys, history_range, ["sessions"]
        )
        .withColumn("recent", sort_array(array(*weekly_lags)))
        .withColumn("expected", (recent[(weeks - 1) // 2] + recent[weeks // 2]) / 2)
        .withColumn("score", (col("sessions") - expected) / sqrt(expected + 1))
        .filter(date_range.holds(col("calendar_date")) & (F.abs(score) >= threshold))
        .withColumn("direction", when(score > 0, "spike").otherwise("drop"))
        .drop("recent")
    )
