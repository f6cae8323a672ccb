"""Streaming upsert jobs, in which an incoming row can replace an existing one."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from daybook.functions.dates import day_of
from daybook.functions.labels import BRAINTREE, OTHER_PLATFORMS
from daybook.functions.measures import sums
from daybook.operators.expansion import fan_out, union_tables
from daybook.plans.coupons import classify_invoices, first_coupons
from daybook.plans.subscriptions import get_latest_records
from daybook.sources.schemas import (
    PLATFORM,
    RECURRING_ID,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.scratch import materialize
from daybook.streaming.job import StreamJob
from daybook.streaming.keyed_table import KeyedTable
from daybook.streaming.monthly_table import MonthlyTable


class FirstCoupons(StreamJob):
    """Keeps each subscription's first coupon, replacing it whenever an earlier invoice arrives."""

    name = "first_coupon_upsert"
    source_table = "subscription_transactions"

    @cached_property
    def firsts(self) -> KeyedTable:
        schema = (
            f"{SUBSCRIPTION_KEY} bigint, dim_coupon_key bigint, "
            "dim_date_key int, coupon_type string"
        )
        return self.keyed_table("first_coupons", schema, [SUBSCRIPTION_KEY])

    def merge(self, batch: DataFrame) -> None:
        invoices = batch.filter(isnotnull(SUBSCRIPTION_KEY))
        incoming = classify_invoices(invoices, self.warehouse().coupons)
        existing = self.firsts.with_keys_of(incoming)
        self.firsts.swap(existing, first_coupons(incoming.unionByName(existing)))

    def result(self) -> DataFrame:
        return self.firsts.read()


class Terminations(StreamJob):
    """Maintains each subscription's authoritative record and the daily termination counts.

    Each Braintree record counts independently. For a recurring ID, only the latest record counts,
    so a newer record retracts the previous record's termination.
    """

    name = "terminations"
    source_table = "subscriptions"
    subject = ("platform_group", "subject")

    @cached_property
    def deciding(self) -> KeyedTable:
        schema = (
            f"platform_group string, subject string, {SUBSCRIPTION_KEY} bigint, "
            f"{START} timestamp_ntz, termination_day date"
        )
        return self.keyed_table("deciding_records", schema, self.subject)

    @cached_property
    def counts(self) -> MonthlyTable:
        schema = "termination_day date, platform_group string, terminations bigint"
        return self.table("counts", schema, "termination_day")

    def merge(self, batch: DataFrame) -> None:
        incoming = self._candidates(batch)
        existing = self.deciding.with_keys_of(incoming)
        latest = materialize(
            get_latest_records(incoming.unionByName(existing), self.subject), "winners"
        )
        changes = union_tables(
            records.filter(isnotnull("termination_day")).withColumn(
                "terminations", lit(sign)
            )
            for records, sign in ((latest, 1), (existing, -1))
        )
        old_counts = self.counts.on_days(self.counts.touched_days(changes))
        grouped = union_tables([old_counts, changes]).groupBy(
            "termination_day", "platform_group"
        )
        # Write counts first: a replay can only recompute them from records that exclude this batch.
        self.counts.swap(
            old_counts, grouped.agg(*sums(["terminations"])).filter("terminations > 0")
        )
        self.deciding.swap(existing, latest)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _candidates(self, records: DataFrame) -> DataFrame:
        """Emit each record once per applicable upsert key, with its termination day for that key."""
        platform = col(PLATFORM)
        day = day_of(TERMINATION)
        braintree_columns = {
            "platform_group": lit(BRAINTREE),
            "subject": col(SUBSCRIPTION_KEY).cast("string"),
            "termination_day": day,
        }
        recurring_columns = {
            "platform_group": lit(OTHER_PLATFORMS),
            "subject": col(RECURRING_ID),
            "termination_day": when(platform != BRAINTREE, day),
        }
        projections = [
            ((platform == BRAINTREE) & day.isNotNull(), braintree_columns),
            (isnotnull(RECURRING_ID), recurring_columns),
        ]
        return fan_out(records, projections).select(
            *braintree_columns, SUBSCRIPTION_KEY, START
        )


def stream_first_coupon_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each subscription's first invoice with a coupon, upserted from the invoice stream."""
    return FirstCoupons(spark, data_dir, folder).catch_up()


def stream_terminations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count terminations per day and platform group from the subscription stream."""
    return Terminations(spark, data_dir, folder).catch_up()
