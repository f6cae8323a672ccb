"""Twelve-month revenue forecast for each existing customer.

The forecast is the customer's annual price times a payment ratio: the fraction of their annual
price that similar customers paid over the preceding year. Using ratios keeps the model valid across
price increases. Segments are nested from coarse to fine, and each segment's ratio is shrunk towards
its parent's, so small or unseen segments fall back to the parent estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.dates import day_of
from daybook.models.classifier import log2_bucket
from daybook.operators.expansion import union_tables
from daybook.operators.skew import join_lookup
from daybook.plans.subscriptions import deduplicate_records
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.revenue.invoices import (
    prorate_cents,
    paid_invoices,
    service_days,
    with_owner,
)
from daybook.sources.schemas import START, SUBSCRIPTION_KEY, TERMINATION
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Source, Warehouse, loaded_since

# Columns that define a customer segment, most predictive first.
SEGMENT_COLUMNS = ("standing", "billing_period", "seniority")
# Total annual price at which a segment's own history and its parent's ratio have equal weight.
PRIOR_CENTS = 100_000
# Default annual price for customers with no payments yet. They fall into separate segments.
NOMINAL_CENTS = 20_000


def _subtract_year(day: date) -> date:
    return day.replace(
        year=day.year - 1, day=min(day.day, 28) if day.month == 2 else day.day
    )


def _get_subscriptions_as_of(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return records started before `as_of`, with `end_day` set only if they had ended by then."""
    end_day = when(day_of(TERMINATION) < as_of, day_of(TERMINATION)).alias("end_day")
    started_df = warehouse.subscriptions.filter(day_of(START) < as_of)
    return deduplicate_records(started_df, day_of(START).alias("start_day"), end_day)


def build_customer_snapshot(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return annual `price` and `SEGMENT_COLUMNS` per customer who subscribed before `as_of`."""
    invoices_df = paid_invoices(warehouse.invoices.filter(~loaded_since(as_of))).filter(
        "amount_cents > 0"
    )
    annual_price = prorate_cents(lit(365)).alias("price")
    invoice = struct("service_end", annual_price, service_days().alias("days"))
    last_invoices_df = invoices_df.groupBy(SUBSCRIPTION_KEY).agg(
        F.max(invoice).alias("bill")
    )
    records_df = _get_subscriptions_as_of(warehouse, as_of).join(
        last_invoices_df, SUBSCRIPTION_KEY, "left"
    )

    is_active = bool_or(isnull("end_day"))
    last_invoice = F.max("bill")
    active_price = F.sum(when(isnull("end_day"), col("bill.price")))
    is_paid_up = datediff(lit(as_of), last_invoice["service_end"]) < 30
    status_start_day = when(is_active, F.min("start_day")).otherwise(F.max("end_day"))
    return (
        with_owner(records_df, warehouse)
        .groupBy("user_id")
        .agg(
            coalesce(active_price, last_invoice["price"], lit(NOMINAL_CENTS)).alias(
                "price"
            ),
            concat_ws("/", is_active, is_paid_up).alias("standing"),
            coalesce(log2_bucket(F.round(last_invoice["days"] / 90)), lit(-1)).alias(
                "billing_period"
            ),
            log2_bucket(datediff(lit(as_of), status_start_day) / 30).alias("seniority"),
        )
    )


def _with_payments(
    customers_df: DataFrame,
    payments_df: DataFrame,
    warehouse: Warehouse,
    start: date,
    end: date,
) -> DataFrame:
    in_period_df = payments_df.filter(
        (col("service_start") >= start) & (col("service_start") < end)
    )
    subscription_totals_df = in_period_df.groupBy(SUBSCRIPTION_KEY).agg(
        F.sum("amount_cents").alias("cents")
    )
    user_totals_df = (
        with_owner(subscription_totals_df, warehouse)
        .groupBy("user_id")
        .agg(F.sum("cents").alias("cents"))
    )
    return customers_df.join(user_totals_df, "user_id", "left").fillna(0, "cents")


def _estimate_payment_ratios(
    training_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Estimate each segment's payment ratio (`share`). There are at most a few hundred segments."""
    by_segment = union_tables(
        [training_df, scoring_df.select(*SEGMENT_COLUMNS)]
    ).groupBy(*SEGMENT_COLUMNS)
    totals_df = by_segment.agg(
        *(F.sum(name).alias(name) for name in ("cents", "price"))
    ).fillna(0)
    payment_ratio: Column = lit(0.5)
    for depth in range(len(SEGMENT_COLUMNS) + 1):
        segment_window = Window.partitionBy(*SEGMENT_COLUMNS[:depth])
        total_paid = F.sum("cents").over(segment_window)
        total_price = F.sum("price").over(segment_window)
        payment_ratio = (total_paid + PRIOR_CENTS * payment_ratio) / (
            total_price + PRIOR_CENTS
        )
    return totals_df.select(*SEGMENT_COLUMNS, payment_ratio.alias("share"))


def customer_value_forecast(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return each customer's forecast as of a year before `run_day`, with actual payments since.

    The forecast ignores loads, starts and terminations on or after the forecast date.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.check("subscription_owners", "subscriptions", "invoices")
    forecast_day = _subtract_year(run_day)
    training_day = _subtract_year(forecast_day)
    payments_df = paid_invoices(warehouse.invoices.filter(~loaded_since(forecast_day)))
    payments_df = payments_df.groupBy(SUBSCRIPTION_KEY, "service_start").sum(
        "amount_cents"
    )
    payments_df = payments_df.toDF(SUBSCRIPTION_KEY, "service_start", "amount_cents")
    payments_df = payments_df.join(
        _get_subscriptions_as_of(warehouse, forecast_day), SUBSCRIPTION_KEY, "left_semi"
    )
    training_df = build_customer_snapshot(warehouse, training_day)
    training_df = _with_payments(
        training_df, payments_df, warehouse, training_day, forecast_day
    )

    scoring_df = materialize(
        build_customer_snapshot(warehouse, forecast_day), "customers"
    )
    scored_df = join_lookup(
        scoring_df,
        materialize(_estimate_payment_ratios(training_df, scoring_df), "shares"),
        SEGMENT_COLUMNS,
    )
    scored_df = _with_payments(
        scored_df, paid_invoices(warehouse.invoices), warehouse, forecast_day, run_day
    )
    return scored_df.select(
        "user_id",
        col("cents").alias("actual_cents"),
        (col("price") * col("share")).alias("forecast_cents"),
    )
