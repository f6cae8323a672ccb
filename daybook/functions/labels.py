"""Business rules for classifying coupons and subscription records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, isnotnull, lit, when

from daybook.functions.dates import day_of
from daybook.sources.schemas import (
    FIRST_PAYMENT,
    NON_TRIVIAL_PAYMENT,
    ON_TRIAL,
    PLATFORM,
    START,
)

# Billing platform values in the warehouse, and the report label for non-Braintree platforms.
RECURLY = "recurly"
BRAINTREE = "braintree"
OTHER_PLATFORMS = "other"

# Values of `coupon_type_first_invoice`.
FULL_FREE = "full free"
PARTIAL_FREE = "partial free"
NO_COUPON = "no coupon"
FREE_TRIAL = "free trial"

# Values of `has_paying_subscription`.
PAYING = "paying sub >$1"
PAYING_TOKEN_AMOUNT = "paying sub $1 coupon or less"
NOT_PAYING = "on free trial/free coupon"

# Launch date of free trials.
TRIAL_LAUNCH = date(2021, 2, 8)


def coupon_type() -> Column:
    """Classify a coupon as fully free (100% off or "free" in its name) or partially free."""
    is_full_discount = (col("discount_percent") == 100) | col("coupon_name").rlike(
        "(?i)free"
    )
    return when(is_full_discount, FULL_FREE).otherwise(PARTIAL_FREE)


def is_free_trial() -> Column:
    """Check if a record began as a free trial. The flag only means that on Recurly since launch."""
    return col(ON_TRIAL) & (col(PLATFORM) == RECURLY) & (day_of(START) >= TRIAL_LAUNCH)


def first_invoice_offer(first_coupon_type: Column) -> Column:
    """Return a record's initial offer; a trial takes precedence over a coupon. Never null."""
    return coalesce(
        when(is_free_trial(), FREE_TRIAL), first_coupon_type, lit(NO_COUPON)
    )


def payment_status() -> Column:
    """Classify a record by its highest payment so far: above $1, up to $1 or none. Never null."""
    return (
        when(isnotnull(NON_TRIVIAL_PAYMENT), PAYING)
        .when(isnotnull(FIRST_PAYMENT), PAYING_TOKEN_AMOUNT)
        .otherwise(NOT_PAYING)
    )


def is_annual() -> Column:
    """Check if the plan name ends with "annual" but is not exactly "annual". Never null."""
    plan = col("initial_plan")
    return plan.isNotNull() & plan.endswith("annual") & (plan != "annual")


def is_new_subscription() -> Column:
    """Check if a record is a new subscription rather than a plan change. Null if unknown."""
    return ~col("plan_change")


def days_to_pay() -> Column:
    """Return the days from start to the first payment above $1, or null if either is missing."""
    return datediff(day_of(NON_TRIVIAL_PAYMENT), day_of(START))
