"""Payment propensity model for new subscriptions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, struct

from daybook.functions.dates import date_from_key, day_of
from daybook.functions.labels import days_to_pay, is_new_subscription
from daybook.models.classifier import fit_and_score
from daybook.plans.coupons import classify_invoices
from daybook.plans.subscriptions import with_one_channel, with_one_country
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    BILLING_TABLES,
    ON_TRIAL,
    PLATFORM,
    DIMENSION_TABLES,
    START,
    SUBSCRIPTION_KEY,
)
from daybook.sources.warehouse import Source, Warehouse


def _get_best_daily_coupons(warehouse: Warehouse) -> DataFrame:
    """Return the most generous `coupon` per subscription and invoice date."""
    return (
        classify_invoices(warehouse.transactions, warehouse.coupons)
        .groupBy(
            SUBSCRIPTION_KEY, date_from_key(col("dim_date_key")).alias("start_day")
        )
        .agg(F.min(struct("coupon_type", "dim_coupon_key")).alias("coupon"))
    )


def payment_propensity(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    horizon_days: int = 60,
) -> DataFrame:
    """Predict whether each new subscription pays more than $1 within the horizon.

    Returns the probability and actual outcome for subscriptions started in the last twelve months.
    The model is trained on earlier subscriptions and uses only features known on the start day.
    Subscriptions whose horizon has not elapsed are excluded.
    """
    warehouse = Warehouse.open(spark, source).check(*BILLING_TABLES, *DIMENSION_TABLES)
    max_start_day = ReportCalendar(run_day).last_date - timedelta(days=horizon_days)
    starts_df = (
        warehouse.subscriptions.filter(
            is_new_subscription() & (day_of(START) <= max_start_day)
        )
        .distinct()
        .withColumn("start_day", day_of(START))
        .withColumn(
            "paid", coalesce(days_to_pay().between(0, horizon_days), lit(False))
        )
        .join(
            _get_best_daily_coupons(warehouse), [SUBSCRIPTION_KEY, "start_day"], "left"
        )
        .transform(with_one_channel, warehouse)
        .transform(with_one_country, warehouse)
    )
    raw_feature_cols = (
        "channel",
        "country",
        "initial_plan",
        PLATFORM,
        ON_TRIAL,
        "is_first_subscription",
    )
    features = {name: col(name) for name in raw_feature_cols} | {
        "coupon_type": col("coupon.coupon_type"),
        "coupon_key": col("coupon.dim_coupon_key"),
        "offer": struct(ON_TRIAL, "coupon.coupon_type"),
    }
    is_training = col("start_day") < add_months(lit(run_day), -12)
    return fit_and_score(
        starts_df, SUBSCRIPTION_KEY, "paid", "probability", features, is_training
    )
