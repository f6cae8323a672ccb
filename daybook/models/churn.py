"""Churn risk model for active agreements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from daybook.analytics.agreements import agreement_records, aggregate_agreements
from daybook.functions.dates import date_from_key, day_of
from daybook.models.classifier import fit_and_score, log2_bucket
from daybook.operators.expansion import fan_out
from daybook.operators.skew import salted_join
from daybook.plans.subscriptions import with_one_channel, with_one_country
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.sources.schemas import (
    NON_TRIVIAL_PAYMENT,
    DIMENSION_TABLES,
    START,
    SUBSCRIPTION_KEY,
)
from daybook.sources.warehouse import Source, Warehouse, loaded_since

# Number of historical snapshots used for training, spaced one horizon apart.
NUM_TRAINING_SNAPSHOTS = 6
DAYS_PER_YEAR = 365


def _get_last_invoice_dates(
    transactions_df: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Return an array per subscription of the latest invoice date known before each snapshot."""
    invoice_day = col("invoice_day")
    last_invoice_days = [
        F.max(when((invoice_day < day) & ~loaded_since(day), invoice_day))
        for day in snapshot_days
    ]
    return (
        transactions_df.withColumn("invoice_day", date_from_key(col("dim_date_key")))
        .groupBy(SUBSCRIPTION_KEY)
        .agg(array(*last_invoice_days).alias("last_invoices"))
    )


def build_subscriber_snapshots(
    warehouse: Warehouse, snapshot_days: Sequence[date]
) -> DataFrame:
    """Return the point-in-time state of the agreements active at the start of each `base_day`.

    All snapshots are computed in a single aggregation, with one state struct per snapshot day.
    """
    records_df = salted_join(
        agreement_records(warehouse.subscriptions),
        _get_last_invoice_dates(warehouse.transactions, snapshot_days),
        SUBSCRIPTION_KEY,
        "left",
        warehouse.hot_keys("subscriptions", SUBSCRIPTION_KEY),
    )
    record = struct(START, SUBSCRIPTION_KEY, "initial_plan", "is_first_subscription")
    states, snapshot_specs = [], []
    for index, day in enumerate(snapshot_days):
        has_started = day_of(START) < day
        state = struct(
            F.max(when(has_started, record)).alias("record"),
            F.max(when(has_started, col("last_invoices")[index])).alias("last_invoice"),
            (count_if(has_started & (day_of(NON_TRIVIAL_PAYMENT) < day)) > 0).alias(
                "has_paid"
            ),
        )
        states.append(state)
        is_active = (col("start_day") < day) & (
            isnull("end_day") | (col("end_day") >= day)
        )
        snapshot_specs.append(
            (is_active, {"base_day": lit(day), "state": col("states")[index]})
        )
    agreements_df = aggregate_agreements(records_df, array(*states).alias("states"))
    return (
        fan_out(agreements_df, snapshot_specs)
        .select("*", "state.*")
        .drop("state", "states")
    )


def churn_risk(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    horizon_days: int = 90,
    base_day: date | None = None,
) -> DataFrame:
    """Return predicted and actual churn within the horizon for agreements active on `base_day`.

    `base_day` defaults to the latest month start whose horizon has elapsed by `run_day`. The model
    is trained on earlier snapshots whose horizons had all elapsed by `base_day`.
    """
    base_day = base_day or (run_day - timedelta(days=horizon_days)).replace(day=1)
    warehouse = Warehouse.open(spark, source)
    warehouse.check("subscriptions", "subscription_transactions", *DIMENSION_TABLES)
    snapshot_days = [
        base_day - timedelta(days=horizon_days * offset)
        for offset in range(NUM_TRAINING_SNAPSHOTS + 1)
    ]
    ends_within_horizon = datediff("end_day", "base_day") < horizon_days
    snapshots_df = (
        build_subscriber_snapshots(warehouse, snapshot_days)
        .withColumn("churned", coalesce(ends_within_horizon, lit(False)))
        .transform(with_one_channel, warehouse)
        .transform(with_one_country, warehouse)
    )
    # Annual plans churn almost only at renewal, so time to renewal is their strongest predictor.
    is_annual = col("record.initial_plan").rlike("(?i)annual")
    record_age = datediff("base_day", day_of(f"record.{START}"))
    days_since_invoice = datediff("base_day", "last_invoice")
    features = {
        "channel": col("channel"),
        "country": col("country"),
        "plan": col("record.initial_plan"),
        "is_first": col("record.is_first_subscription"),
        "has_paid": col("has_paid"),
        "age": log2_bucket(datediff("base_day", "start_day")),
        "record_age": struct(is_annual, log2_bucket(record_age)),
        "anniversary": struct(
            is_annual, pmod(-record_age, DAYS_PER_YEAR) < horizon_days
        ),
        "bill_due": struct(
            is_annual, days_since_invoice > DAYS_PER_YEAR - horizon_days
        ),
    }
    is_training = col("base_day") < base_day
    return fit_and_score(
        snapshots_df, "agreement_key", "churned", "risk", features, is_training
    )
