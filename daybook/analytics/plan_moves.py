"""Plan changes and reactivations between consecutive records of a recurring billing id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, avg, col, count, count_if, datediff, isnotnull

from daybook.functions.dates import day_of, month_of
from daybook.functions.labels import is_new_subscription
from daybook.operators.ranking import with_previous_row
from daybook.operators.series import group_sum
from daybook.plans.subscriptions import deduplicate_records
from daybook.sources.schemas import RECURRING_ID, START, SUBSCRIPTION_KEY, TERMINATION
from daybook.sources.warehouse import Source, Warehouse

DAYS_PER_BILLING_MONTH = 30


def get_record_transitions(warehouse: Warehouse, columns: Sequence[str]) -> DataFrame:
    """Return records that have a predecessor with the same recurring id, added as `previous`."""
    raw_records = warehouse.by_key("subscriptions", RECURRING_ID).filter(
        isnotnull(START)
    )
    records = deduplicate_records(
        raw_records, RECURRING_ID, START, "plan_change", *columns
    )
    order_by = [asc(START), asc(SUBSCRIPTION_KEY)]
    hot_keys = warehouse.hot_keys("subscriptions", RECURRING_ID, with_null=False)
    lagged_records = with_previous_row(
        records, RECURRING_ID, order_by, [START, *columns], hot_keys
    )
    return lagged_records.filter(isnotnull("previous"))


def plan_change_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize plan transitions and their timing. The reports do not count these as starts."""
    days_between = datediff(day_of(START), day_of(f"previous.{START}"))
    return (
        get_record_transitions(Warehouse.open(spark, source), ["initial_plan"])
        .filter("plan_change")
        .groupBy(
            col("previous.initial_plan").alias("from_plan"),
            col("initial_plan").alias("to_plan"),
        )
        .agg(count("*").alias("moves"), avg(days_between).alias("mean_days"))
        .withColumn("move_share", col("moves") / group_sum("moves", ["from_plan"]))
    )


def winback_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly reactivations by the number of billing months since termination.

    A reactivation is a new subscription that starts on or after the termination date of the
    previous record with the same recurring id. The reports then drop that termination, so this
    measures the churn they no longer show.
    """
    start_day = day_of(START)
    previous_end_day = day_of(f"previous.{TERMINATION}")
    is_same_plan = col("initial_plan").eqNullSafe(col("previous.initial_plan"))
    gap_months = (datediff(start_day, previous_end_day) / DAYS_PER_BILLING_MONTH).cast(
        "int"
    )
    return (
        get_record_transitions(
            Warehouse.open(spark, source), ["initial_plan", TERMINATION]
        )
        .filter(is_new_subscription() & (previous_end_day <= start_day))
        .groupBy(
            month_of(start_day).alias("comeback_month"), gap_months.alias("months_away")
        )
        .agg(
            count("*").alias("comebacks"), count_if(is_same_plan).alias("on_same_plan")
        )
    )
