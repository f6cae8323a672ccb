"""Preparing subscription records: labels, lookups and the latest record of a recurring id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from daybook.functions.dates import day_of
from daybook.functions.labels import first_invoice_offer, is_annual, payment_status
from daybook.functions.ordering import nulls_last_sort_key
from daybook.operators.skew import join_lookup, salted_join
from daybook.plans.coupons import classify_invoices, first_coupons
from daybook.sources.schemas import (
    BILLING_TABLES,
    FIRST_PAYMENT,
    NON_TRIVIAL_PAYMENT,
    ON_TRIAL,
    PLATFORM,
    RECURRING_ID,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.warehouse import Source, Warehouse

# The columns of a record, besides its key, that `with_labels` reads.
LABEL_INPUTS = (START, PLATFORM, ON_TRIAL, FIRST_PAYMENT, NON_TRIVIAL_PAYMENT)


def deduplicate_records(subscriptions: DataFrame, *columns: str | Column) -> DataFrame:
    """The key and the given columns, once per record. Rows that share a key are exact copies."""
    return subscriptions.select(SUBSCRIPTION_KEY, *columns).distinct()


def get_latest_records(
    records: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """The record that started last in each group, along with further aggregates of the group.

    A missing start counts as the latest, and the higher key wins a tie. As a `max`, it is reduced
    before the shuffle, so a group of any size sends one row per task.
    """
    others = [
        name for name in records.columns if name not in (*keys, START, SUBSCRIPTION_KEY)
    ]
    latest = F.max(
        struct(*nulls_last_sort_key(START), SUBSCRIPTION_KEY, *others)
    ).alias("_latest")
    fields = (f"_latest.{name}" for name in (SUBSCRIPTION_KEY, START, *others))
    return (
        records.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", *fields)
        .drop("_latest")
    )


def with_labels(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `coupon_type_first_invoice` and `has_paying_subscription` to subscription records."""
    invoices = classify_invoices(warehouse.transactions, warehouse.coupons)
    first_types = first_coupons(invoices).select(SUBSCRIPTION_KEY, "coupon_type")
    hot = warehouse.hot_keys("subscriptions", SUBSCRIPTION_KEY)
    labels = {
        "coupon_type_first_invoice": first_invoice_offer(col("coupon_type")),
        "has_paying_subscription": payment_status(),
    }
    joined = salted_join(records, first_types, SUBSCRIPTION_KEY, "left", hot)
    return joined.withColumns(labels).drop("coupon_type")


def get_country_lookup(warehouse: Warehouse) -> DataFrame:
    """The location lookup, with the country under the name that it has in the reports."""
    return warehouse.geo_networks.withColumnRenamed("country", "geonetwork_country")


def with_one_channel(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `channel` without losing or multiplying rows: the lowest known label of the key."""
    lookup = warehouse.channels.groupBy("dim_channel_key").agg(
        F.min("channel").alias("channel")
    )
    return join_lookup(records, lookup, "dim_channel_key", "left")


def with_one_country(
    records: DataFrame, warehouse: Warehouse, name: str = "country"
) -> DataFrame:
    """Add the country without losing or multiplying rows: the lowest known label of the key."""
    lookup = warehouse.geo_networks.groupBy("dim_geo_network_key").agg(
        F.min("country").alias(name)
    )
    return join_lookup(records, lookup, "dim_geo_network_key", "left")


def customer_counts(among: Column, measures: Sequence[str]) -> list[Column]:
    """Aggregates for the first three of six subscription measures: first, returning and all.

    A record that does not say whether it is the customer's first counts only in the total.
    """
    is_first = col("is_first_subscription")
    conditions = (among & is_first, among & ~is_first, among)
    return [
        count_if(condition).alias(name) for name, condition in zip(measures, conditions)
    ]


def annual_counts(measures: Sequence[str]) -> dict[str, Column]:
    """The last three of six subscription measures, from the first three.

    The plan is part of every slice, so a slice is annual as a whole or not at all.
    """
    annual = is_annual()
    return {
        name: when(annual, col(any_plan)).otherwise(0)
        for name, any_plan in zip(measures[3:], measures)
    }


def subscription_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Every subscription row with its opening offer, payment status and whether it is annual."""
    warehouse = Warehouse.open(spark, source).check(*BILLING_TABLES)
    return with_labels(warehouse.subscriptions, warehouse).select(
        SUBSCRIPTION_KEY,
        "coupon_type_first_invoice",
        "has_paying_subscription",
        is_annual().alias("is_annual"),
    )


def latest_recurring_record(spark: SparkSession, source: Source) -> DataFrame:
    """For each recurring billing id, the record that says whether the subscription has ended."""
    subscriptions = Warehouse.open(spark, source).subscriptions
    records = deduplicate_records(
        subscriptions.filter(isnotnull(RECURRING_ID)),
        RECURRING_ID,
        PLATFORM,
        START,
        TERMINATION,
    )
    return get_latest_records(
        records, [RECURRING_ID], count("*").alias("record_count")
    ).select(
        RECURRING_ID,
        SUBSCRIPTION_KEY,
        PLATFORM,
        day_of(START).alias("start_day"),
        day_of(TERMINATION).alias("termination_day"),
        "record_count",
    )
