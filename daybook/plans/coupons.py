"""Classify invoices with coupons and find the first one for each subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from daybook.functions.labels import coupon_type
from daybook.functions.ordering import nulls_last_sort_key
from daybook.operators.ranking import with_row_number
from daybook.operators.skew import join_lookup
from daybook.sources.schemas import SUBSCRIPTION_KEY
from daybook.sources.warehouse import Source, Warehouse

INVOICE_COLUMNS = ("dim_coupon_key", "dim_date_key", "coupon_type")

# Coupon key for full-price invoices. Lower keys are placeholders for "unknown".
NO_COUPON_KEY = 0


def invoice_sort_key() -> Column:
    """Return the invoice sort key: date (nulls last), coupon key, then type ("full free" first)."""
    return struct(*nulls_last_sort_key("dim_date_key"), "dim_coupon_key", "coupon_type")


def classify_coupons(coupons: DataFrame) -> DataFrame:
    """Derive `coupon_type` for each lookup row, excluding the no-coupon and placeholder keys."""
    valid_coupons = coupons.filter(col("dim_coupon_key") > NO_COUPON_KEY)
    return valid_coupons.select("dim_coupon_key", coupon_type().alias("coupon_type"))


def classify_invoices(
    transactions: DataFrame, coupons: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join invoices to valid coupons, returning one row per invoice and matching lookup row.

    With `how="left"`, unmatched invoices are kept with a null `coupon_type`.
    """
    classified = join_lookup(
        transactions, classify_coupons(coupons), "dim_coupon_key", how
    )
    return classified.select(SUBSCRIPTION_KEY, *INVOICE_COLUMNS)


def first_coupons(invoices: DataFrame) -> DataFrame:
    """Return the earliest classified invoice for each subscription.

    Using `min` allows partial aggregation before the shuffle, and the function can be reapplied
    to its own output.
    """
    earliest = invoices.groupBy(SUBSCRIPTION_KEY).agg(
        F.min(invoice_sort_key()).alias("invoice")
    )
    return earliest.select(
        SUBSCRIPTION_KEY, *(f"invoice.{name}" for name in INVOICE_COLUMNS)
    )


def coupon_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each coupon invoice with its coupon type and row number within the subscription."""
    warehouse = Warehouse.open(spark, source).check(
        "subscription_transactions", "coupons"
    )
    invoices = classify_invoices(warehouse.transactions, warehouse.coupons)
    hot_keys = warehouse.hot_keys("subscription_transactions", SUBSCRIPTION_KEY)
    numbered = with_row_number(
        invoices, SUBSCRIPTION_KEY, [invoice_sort_key()], "invoice_number", hot_keys
    )
    return numbered.select(SUBSCRIPTION_KEY, "invoice_number", *INVOICE_COLUMNS)
