"""Trial and coupon conversion rates, and time to first payment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    trunc,
    try_divide,
    when,
)

from daybook.functions.dates import day_of, month_of
from daybook.functions.labels import days_to_pay, is_free_trial, is_new_subscription
from daybook.operators.series import group_sum, running_sum
from daybook.plans.coupons import NO_COUPON_KEY, classify_invoices, invoice_sort_key
from daybook.plans.subscriptions import LABEL_INPUTS, deduplicate_records, with_labels
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    BILLING_TABLES,
    NON_TRIVIAL_PAYMENT,
    START,
    SUBSCRIPTION_KEY,
)
from daybook.sources.warehouse import Source, Warehouse


def trial_conversion_cohorts(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    horizons: Sequence[int] = (14, 45),
) -> DataFrame:
    """Compute the share of each weekly free trial cohort that paid over $1 within each horizon.

    Horizons are in days. A trial is counted only after the full horizon has elapsed, so rates for
    recent cohorts are not biased downward.
    """
    last_date = ReportCalendar(run_day).last_date
    start_day = day_of(START)
    aggregates = []
    for horizon in horizons:
        has_matured = start_day <= last_date - timedelta(days=horizon)
        matured_count = count_if(has_matured)
        paid_count = count_if(has_matured & days_to_pay().between(0, horizon))
        aggregates += [
            matured_count.alias(f"matured_{horizon}"),
            paid_count.alias(f"paid_{horizon}"),
            try_divide(paid_count, matured_count).alias(f"rate_{horizon}"),
        ]
    trials = Warehouse.open(spark, source).subscriptions.filter(
        is_new_subscription() & is_free_trial() & (start_day <= last_date)
    )
    return (
        deduplicate_records(trials, START, NON_TRIVIAL_PAYMENT, "initial_plan")
        .groupBy(trunc(start_day, "week").alias("start_week"), "initial_plan")
        .agg(count("*").alias("trials"), *aggregates)
    )


def coupon_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions by first coupon, with conversion to paid and to full-price billing."""
    warehouse = Warehouse.open(spark, source).check(*BILLING_TABLES)
    coupon_invoice = when(isnotnull("coupon_type"), invoice_sort_key())
    full_price_day = when(col("dim_coupon_key") == NO_COUPON_KEY, col("dim_date_key"))
    billing_summary = (
        classify_invoices(warehouse.transactions, warehouse.coupons, "left")
        .groupBy(SUBSCRIPTION_KEY)
        .agg(
            F.min(coupon_invoice).alias("first"),
            F.max(full_price_day).alias("last_in_full"),
        )
        .filter(isnotnull("first"))
    )
    payment_status = warehouse.subscriptions.groupBy(SUBSCRIPTION_KEY).agg(
        F.max(isnotnull(NON_TRIVIAL_PAYMENT)).alias("has_paid")
    )
    subscription_count = col("subscription_count")
    return (
        billing_summary.join(payment_status, SUBSCRIPTION_KEY)
        .groupBy("first.dim_coupon_key")
        .agg(
            count("*").alias("subscription_count"),
            count_if("has_paid").alias("paying"),
            count_if(col("last_in_full") > col("first.dim_date_key")).alias(
                "billed_in_full"
            ),
        )
        .withColumns(
            {
                f"{name}_rate": col(name) / subscription_count
                for name in ("paying", "billed_in_full")
            }
        )
    )


def days_to_first_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days to the first payment over $1 by start month and first-invoice coupon type.

    Percentiles are exact. They are computed from a histogram of days to payment, which avoids
    collecting each group's values.
    """
    warehouse = Warehouse.open(spark, source).check(*BILLING_TABLES)
    payers = warehouse.subscriptions.filter(
        is_new_subscription() & (days_to_pay() >= 0)
    )
    keys = ["start_month", "coupon_type_first_invoice"]
    wait_days = col("wait")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, wait_days))

    return (
        with_labels(deduplicate_records(payers, *LABEL_INPUTS), warehouse)
        .withColumns({"start_month": month_of(day_of(START)), "wait": days_to_pay()})
        .groupBy(*keys, wait_days)
        .count()
        .withColumn("so_far", running_sum("count", keys, wait_days))
        .withColumn("total", group_sum("count", keys))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("payers"),
            (F.sum(wait_days * col("count")) / F.sum("count")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(wait_days).alias("max_days"),
        )
    )
