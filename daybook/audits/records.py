"""Consistency checks within subscription records, across records and against their invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from daybook.functions.dates import date_from_key, day_of, month_of
from daybook.functions.labels import BRAINTREE, RECURLY, is_new_subscription
from daybook.functions.measures import sums
from daybook.operators.expansion import fan_out
from daybook.operators.ranking import with_previous_row
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.plans.coupons import NO_COUPON_KEY
from daybook.plans.subscriptions import deduplicate_records
from daybook.sources.schemas import (
    FIRST_PAYMENT,
    NON_TRIVIAL_PAYMENT,
    PLATFORM,
    RECURRING_ID,
    DIMENSION_COLUMNS,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.warehouse import Source, Warehouse


def _row_level_checks() -> dict[str, Column]:
    """Return the failure condition of each single-record check, keyed by fault name."""
    start, platform = col(START), col(PLATFORM)
    first_payment = col(FIRST_PAYMENT)
    non_trivial_payment = col(NON_TRIVIAL_PAYMENT)
    is_first_missing_or_later = first_payment.isNull() | (
        first_payment > non_trivial_payment
    )
    matches_known_platform = platform.rlike(rf"(?i)\A *({RECURLY}|{BRAINTREE}) *\z")
    is_misspelt = matches_known_platform & ~platform.isin(RECURLY, BRAINTREE)
    return {
        "no_start": start.isNull(),
        "ends_before_start": col(TERMINATION) < start,
        "paid_before_start": least(first_payment, non_trivial_payment) < start,
        "payments_out_of_order": non_trivial_payment.isNotNull()
        & is_first_missing_or_later,
        "platform_spelling": platform.isNull() | is_misspelt,
        "no_recurring_id": isnull(RECURRING_ID) & (platform != BRAINTREE),
    }


def _find_overlapping_records(warehouse: Warehouse) -> DataFrame:
    """Find records still active when the next record with the same recurring ID starts."""
    keys = [RECURRING_ID, START]
    records = warehouse.subscriptions.dropna(subset=keys)
    hot_keys = warehouse.hot_keys("subscriptions", RECURRING_ID, with_null=False)
    starts = records.select(*keys).distinct()
    next_starts = (
        with_previous_row(starts, RECURRING_ID, [desc(START)], [START], hot_keys)
        .select(*keys, col(f"previous.{START}").alias("next_start"))
        .filter(isnotnull("next_start"))
    )
    overlaps_next = isnull(TERMINATION) | (col(TERMINATION) > col("next_start"))
    joined = salted_join(
        records, next_starts, keys, "inner", find_hot_keys(records, keys)
    )
    return joined.filter(overlaps_next)


def subscription_timeline_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per record and failed check on its dates, platform or recurring ID."""
    warehouse = Warehouse.open(spark, source)
    checks = [
        (failed, {"fault": lit(fault)}) for fault, failed in _row_level_checks().items()
    ]
    row_faults = fan_out(warehouse.subscriptions, checks).select(
        SUBSCRIPTION_KEY, "fault"
    )
    overlaps = _find_overlapping_records(warehouse).select(
        SUBSCRIPTION_KEY, lit("overlaps_next").alias("fault")
    )
    return row_faults.unionByName(overlaps).distinct()


def platform_move_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions duplicated by a billing platform migration, per start month.

    Duplicates have different keys but the same start time (to the second), dimensions, termination
    and first payment above $1. Each pair inflates the reported starts by one. Duplicates are
    counted per group of matching records, without pairing individual rows.
    """
    match_cols = (START, TERMINATION, NON_TRIVIAL_PAYMENT, *DIMENSION_COLUMNS)
    starts = Warehouse.open(spark, source).subscriptions.filter(
        is_new_subscription() & isnotnull(START)
    )
    is_braintree = col(PLATFORM).eqNullSafe(BRAINTREE)
    pair_count = least(count_if(is_braintree), count_if(~is_braintree))
    return (
        deduplicate_records(starts, PLATFORM, *match_cols)
        .groupBy(*match_cols)
        .agg(count("*").alias("starts"), pair_count.alias("duplicates"))
        .groupBy(month_of(day_of(START)).alias("start_month"))
        .agg(*sums(["starts", "duplicates"]))
        .withColumn("duplicate_share", col("duplicates") / col("starts"))
    )


def invoice_timing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoices dated before, during or after their record's active period, per month.

    An invoice after termination may be an incorrect charge, and a coupon on an invoice before the
    start can mislabel the record. Invoices with no matching record or date are counted separately.
    """
    warehouse = Warehouse.open(spark, source).check(
        "subscriptions", "subscription_transactions"
    )
    periods = deduplicate_records(
        warehouse.subscriptions, START, TERMINATION, lit(1).alias("known")
    )
    hot_keys = warehouse.hot_keys("subscription_transactions", SUBSCRIPTION_KEY)
    day = col("day")
    timing = (
        when(isnull("known"), "no_record")
        .when(day.isNull() | isnull(START), "undated")
        .when(day < day_of(START), "before_start")
        .when(day > day_of(TERMINATION), "after_end")
        .otherwise("within")
    )
    return (
        salted_join(warehouse.transactions, periods, SUBSCRIPTION_KEY, "left", hot_keys)
        .withColumn("day", date_from_key(col("dim_date_key")))
        .groupBy(month_of(day).alias("invoice_month"), timing.alias("timing"))
        .agg(
            count("*").alias("invoices"),
            count_if(col("dim_coupon_key") > NO_COUPON_KEY).alias("coupon_invoices"),
        )
    )
