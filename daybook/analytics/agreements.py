"""Subscriber base metrics: active billing agreements, churn, retention and survival.

An agreement can span several subscription records. A plan change or reactivation under the same
recurring id adds a record to the agreement, which ends only when its last record terminates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    sequence,
    struct,
    when,
)

from daybook.functions.dates import day_of, month_from_number, month_number
from daybook.functions.labels import BRAINTREE
from daybook.functions.measures import sum_if
from daybook.operators.expansion import fan_out
from daybook.operators.series import fill_missing_days, running_sum
from daybook.plans.subscriptions import deduplicate_records, with_one_channel
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    PLATFORM,
    RECURRING_ID,
    DIMENSION_COLUMNS,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.warehouse import Source, Warehouse

# One of these two columns identifies a record's agreement; the other is null.
AGREEMENT_KEY = ("shared_id", "own_key")


def agreement_records(subscriptions: DataFrame) -> DataFrame:
    """Return rows with a start, adding `AGREEMENT_KEY`. Braintree records are never grouped."""
    is_standalone = isnull(RECURRING_ID) | col(PLATFORM).eqNullSafe(BRAINTREE)
    return subscriptions.filter(isnotnull(START)).withColumns(
        {
            "shared_id": when(~is_standalone, col(RECURRING_ID)),
            "own_key": when(is_standalone, col(SUBSCRIPTION_KEY)),
        }
    )


def aggregate_agreements(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each agreement's first key and dimensions, `start_day`, `end_day` and `aggregates`.

    The first and last records are selected with `min` and `max`, which are unaffected by
    duplicates and allow partial aggregation before the shuffle.
    """
    boundary_records = records.groupBy(*AGREEMENT_KEY).agg(
        F.min(struct(START, SUBSCRIPTION_KEY, *DIMENSION_COLUMNS)).alias("first"),
        F.max(struct(START, SUBSCRIPTION_KEY, TERMINATION)).alias("last"),
        *aggregates,
    )
    start_day = day_of(f"first.{START}")
    end_day = day_of(f"last.{TERMINATION}")
    return boundary_records.select(
        col(f"first.{SUBSCRIPTION_KEY}").alias("agreement_key"),
        *(f"first.{name}" for name in DIMENSION_COLUMNS),
        start_day.alias("start_day"),
        when(end_day < start_day, start_day).otherwise(end_day).alias("end_day"),
        "*",
    ).drop(*AGREEMENT_KEY, "first", "last")


def _build_agreements(warehouse: Warehouse) -> DataFrame:
    return aggregate_agreements(agreement_records(warehouse.subscriptions))


def agreement_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agreement's initial plan, date range, and record and plan change counts."""
    raw_records = agreement_records(Warehouse.open(spark, source).subscriptions)
    records = deduplicate_records(
        raw_records,
        *AGREEMENT_KEY,
        *DIMENSION_COLUMNS,
        START,
        TERMINATION,
        "plan_change",
    )
    counts = count("*").alias("record_count"), count_if("plan_change").alias(
        "plan_changes"
    )
    return aggregate_agreements(records, *counts).drop(
        "dim_channel_key", "dim_geo_network_key"
    )


def active_subscriptions_daily(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count started, ended and end-of-day active agreements per day and plan.

    The active count is a running sum of starts minus ends, which avoids exploding each agreement
    into one row per day.
    """
    date_range = ReportCalendar(run_day).current
    day = col("day")
    delta = col("step")
    events = [
        (lit(True), {"day": col("start_day"), "step": lit(1)}),
        (isnotnull("end_day"), {"day": col("end_day"), "step": lit(-1)}),
    ]
    # Earlier events form the opening base. Later ones are not counted but keep their plan listed.
    clamped_day = least(greatest(day, lit(date_range.first)), lit(date_range.last))
    daily_counts = (
        fan_out(_build_agreements(Warehouse.open(spark, source)), events)
        .groupBy(clamped_day.alias("calendar_date"), "initial_plan")
        .agg(
            count_if(date_range.holds(day) & (delta > 0)).alias("started"),
            count_if(date_range.holds(day) & (delta < 0)).alias("ended"),
            sum_if(day <= date_range.last, "step").alias("change"),
        )
    )
    totals = {
        "net_adds": col("started") - col("ended"),
        "active": running_sum("change", ["initial_plan"], "calendar_date"),
    }
    series = fill_missing_days(
        daily_counts, ["initial_plan"], date_range, ["started", "ended", "change"]
    )
    return series.withColumns(totals).drop("change")


def monthly_churn(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Compute the churn rate of each month's opening base per acquisition channel."""
    warehouse = Warehouse.open(spark, source)
    date_range = ReportCalendar(run_day).current
    first_month = greatest(
        month_number("start_day") + 1, month_number(lit(date_range.first))
    )
    last_month = least("end_month", month_number(lit(date_range.last)))
    interval_counts = (
        with_one_channel(_build_agreements(warehouse), warehouse)
        .withColumns({"first_month": first_month, "end_month": month_number("end_day")})
        .groupBy("channel", "first_month", "end_month")
        .count()
    )
    return (
        interval_counts.filter(col("first_month") <= last_month)
        .withColumn("month", explode(sequence("first_month", last_month)))
        .groupBy(month_from_number("month").alias("calendar_month"), "channel")
        .agg(
            F.sum("count").alias("opening_base"),
            sum_if(col("month") == col("end_month"), "count").alias("churned"),
        )
        .withColumn("churn_rate", col("churned") / col("opening_base"))
    )


def cohort_retention(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Compute month-end retention over time for each monthly cohort of new agreements."""
    last_month = month_number(lit(ReportCalendar(run_day).last_date))
    cohort = col("cohort")
    is_retained = isnull("end_month") | (
        col("end_month") > cohort + col("months_since")
    )
    return (
        _build_agreements(Warehouse.open(spark, source))
        .filter(col("start_day") < run_day)
        .withColumns(
            {"cohort": month_number("start_day"), "end_month": month_number("end_day")}
        )
        .groupBy("cohort", "end_month")
        .count()
        .withColumn("months_since", explode(sequence(lit(0), last_month - cohort)))
        .groupBy(month_from_number(cohort).alias("cohort_month"), "months_since")
        .agg(
            F.sum("count").alias("cohort_size"),
            sum_if(is_retained, "count").alias("retained"),
        )
        .withColumn("retention", col("retained") / col("cohort_size"))
    )


def survival_curve(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per plan, by agreement duration in days.

    Agreements still active on the last completed day are right-censored: they remain at risk up
    to their age on that day.
    """
    last_date = lit(ReportCalendar(run_day).last_date)
    has_ended = isnotnull("end_day") & (col("end_day") <= last_date)
    duration = datediff(least("end_day", last_date), "start_day")
    ended = col("ended")
    censored = col("censored")
    at_risk = running_sum(ended + censored, ["initial_plan"], desc("duration_days"))
    cumulative_window = Window.partitionBy("initial_plan").orderBy("duration_days")
    return (
        _build_agreements(Warehouse.open(spark, source))
        .filter(col("start_day") <= last_date)
        .groupBy("initial_plan", duration.alias("duration_days"))
        .agg(count_if(has_ended).alias("ended"), count_if(~has_ended).alias("censored"))
        .select(
            "initial_plan", "duration_days", at_risk.alias("at_risk"), ended, censored
        )
        .withColumn(
            "survival", product(1 - ended / col("at_risk")).over(cumulative_window)
        )
    )
