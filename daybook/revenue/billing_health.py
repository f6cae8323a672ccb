"""Billing health metrics: failed payment recovery and invoice reconciliation between systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from daybook.functions.dates import date_from_key, day_of, month_of
from daybook.functions.measures import sum_if
from daybook.operators.expansion import union_tables
from daybook.revenue.invoices import get_latest_versions
from daybook.sources.schemas import SUBSCRIPTION_KEY
from daybook.sources.warehouse import Source, Warehouse


def failed_payment_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize failed and recovered invoices by month of first failure.

    An invoice is recovered if its latest version is paid. Each invoice uses its latest version's
    amount, or 0 if that amount is null or negative.
    """
    failure_day = when(col("status") == "failed", day_of("loaded_at"))
    is_recovered = col("status").eqNullSafe("paid")
    return (
        Warehouse.open(spark, source)
        .invoices.groupBy("invoice_id")
        .agg(
            month_of(F.min(failure_day)).alias("failure_month"),
            max_by(is_recovered, "version_id").alias("is_recovered"),
            greatest(max_by("amount_cents", "version_id"), lit(0)).alias("cents"),
        )
        .filter(isnotnull("failure_month"))
        .groupBy("failure_month")
        .agg(
            count("*").alias("failed_invoices"),
            count_if("is_recovered").alias("recovered_invoices"),
            F.sum("cents").alias("failed_cents"),
            sum_if(col("is_recovered"), "cents").alias("recovered_cents"),
        )
        .withColumn("recovery_rate", try_divide("recovered_cents", "failed_cents"))
    )


def invoice_source_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoices per month found only in the warehouse, only in the billing system, or in both.

    The reports take coupons from the warehouse and revenue from the billing system. The two share
    no invoice id, so invoices are matched on subscription and day. Redeliveries are deduplicated,
    and an invoice without a subscription key or a valid date is never matched.
    """
    warehouse = Warehouse.open(spark, source).check(
        "subscription_transactions", "invoices"
    )
    transactions = warehouse.transactions.drop("loaded_at").distinct()
    source_dfs = [
        transactions.select(
            SUBSCRIPTION_KEY, date_from_key(col("dim_date_key")).alias("day")
        ),
        get_latest_versions(warehouse.invoices).withColumnRenamed(
            "service_start", "day"
        ),
    ]
    has_match_keys = isnotnull(SUBSCRIPTION_KEY) & isnotnull("day")
    matched_count = F.sum(
        when(has_match_keys, least("reported", "billed")).otherwise(0)
    )
    return (
        union_tables(source_dfs)
        .groupBy(SUBSCRIPTION_KEY, "day")
        .agg(
            count_if(isnull("invoice_id")).alias("reported"),
            count("invoice_id").alias("billed"),
        )
        .groupBy(month_of("day").alias("invoice_month"))
        .agg(
            matched_count.alias("in_both"),
            (F.sum("reported") - matched_count).alias("only_in_warehouse"),
            (F.sum("billed") - matched_count).alias("only_in_billing"),
        )
    )
