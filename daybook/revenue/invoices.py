"""Invoice validation, deduplication, proration and owner lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    datediff,
    lit,
    max_by,
    when,
)

from daybook.sources.schemas import SUBSCRIPTION_KEY
from daybook.sources.warehouse import Warehouse

_FACT_COLUMNS = (SUBSCRIPTION_KEY, "service_start", "service_end", "amount_cents")


def service_days() -> Column:
    return datediff("service_end", "service_start")


def invoice_rejection_reason() -> Column:
    """Return the reason an invoice version cannot be posted, or null if it is valid."""
    amount = col("amount_cents")
    return (
        when(amount.isNull(), "missing_amount")
        .when(amount < 0, "negative_amount")
        .when(coalesce(service_days(), lit(0)) <= 0, "no_service_days")
    )


def get_latest_versions(invoices: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest version of each invoice, with `is_paid` set if it is paid and valid.

    Rows with the same version are duplicates, so each column can be aggregated independently,
    which allows partial aggregation before the shuffle.
    """
    is_paid = col("status").eqNullSafe("paid") & invoice_rejection_reason().isNull()
    return invoices.groupBy("invoice_id", *extra_keys).agg(
        F.max("version_id").alias("version"),
        max_by(is_paid, "version_id").alias("is_paid"),
        *(max_by(name, "version_id").alias(name) for name in _FACT_COLUMNS),
    )


def paid_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices whose latest version is paid and has a valid amount and service period."""
    return get_latest_versions(invoices).filter("is_paid").select(*_FACT_COLUMNS)


def prorate_cents(days: Column) -> Column:
    """Prorate the invoice amount to `days`, rounding down. Avoids overflow on large amounts."""
    amount = col("amount_cents")
    total_days = service_days()
    quotient = call_function("div", amount, total_days)
    remainder = amount % total_days
    return quotient * days + call_function("div", remainder * days, total_days)


def with_owner(df: DataFrame, warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Add the owner's `user_id` by joining on the subscription key. Expects few rows per key."""
    return df.join(warehouse.subscription_owners.distinct(), SUBSCRIPTION_KEY, how)
