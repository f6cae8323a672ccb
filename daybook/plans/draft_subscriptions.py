"""Subscription metrics for the draft report.

Date windows are cut off at the latest start date in the data, which is assumed to be incomplete,
rather than at the run day. Starts and payments with an unknown channel or country are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    trunc,
)

from daybook.functions.dates import day_of
from daybook.functions.labels import BRAINTREE, OTHER_PLATFORMS, is_new_subscription
from daybook.operators.expansion import any_role, fan_out
from daybook.operators.ranking import flag_first_row
from daybook.operators.skew import join_lookup
from daybook.plans.layout import (
    PAYMENT_MEASURES,
    START_MEASURES,
    SUBSCRIPTION_DIMENSIONS,
)
from daybook.plans.subscriptions import (
    annual_counts,
    get_country_lookup,
    customer_counts,
    get_latest_records,
    with_labels,
    with_one_country,
)
from daybook.report_calendar import DayRange
from daybook.sources.schemas import (
    BILLING_TABLES,
    FIRST_PAYMENT,
    NON_TRIVIAL_PAYMENT,
    PLATFORM,
    RECURRING_ID,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.warehouse import Warehouse

# Maps each event timestamp column to the measures that count new subscriptions on that date.
EVENT_MEASURES = {START: START_MEASURES, NON_TRIVIAL_PAYMENT: PAYMENT_MEASURES}


class FinishedSubscriptions:
    """Builds measure blocks from the records that started before the latest start date."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.check(*BILLING_TABLES, "geo_networks")
        (latest_start,) = warehouse.subscriptions.agg(F.max(day_of(START))).first()
        self._newest_start = lit(latest_start).cast("date")
        self._records = warehouse.subscriptions.filter(
            day_of(START) < self._newest_start
        )

    def prepared(self) -> DataFrame:
        """Return records with labels, country and `is_latest` set on one row per recurring id.

        All records with a null recurring id form a single group, regardless of platform.
        """
        warehouse = self._warehouse
        labelled = with_labels(self._records, warehouse)
        enriched = join_lookup(
            labelled, get_country_lookup(warehouse), "dim_geo_network_key", "left"
        )
        order = [
            desc(START),
            desc(SUBSCRIPTION_KEY),
            asc_nulls_last("geonetwork_country"),
        ]
        hot_keys = warehouse.hot_keys("subscriptions", RECURRING_ID)
        timestamps = (START, TERMINATION, FIRST_PAYMENT, NON_TRIVIAL_PAYMENT)
        return flag_first_row(
            enriched, [RECURRING_ID], order, "is_latest", hot_keys
        ).select(
            SUBSCRIPTION_KEY,
            "dim_channel_key",
            RECURRING_ID,
            *(day_of(name).alias(name) for name in timestamps),
            "geonetwork_country",
            "initial_plan",
            PLATFORM,
            "coupon_type_first_invoice",
            "has_paying_subscription",
            "plan_change",
            "is_first_subscription",
            "is_latest",
        )

    def new_subscriptions(self, year_offsets: Mapping[str, int]) -> DataFrame:
        """Count distinct new subscriptions by day and dimensions, with separate rows per event.

        `year_offsets` maps each event's timestamp column to the first year to include, relative
        to the latest start's year. After deduplicating the records and both lookups, a
        subscription appears exactly once in each of its groups, so plain counts can replace
        distinct counts.
        """
        warehouse = self._warehouse
        cutoff = self._newest_start
        roles, counts, annual_columns = [], [], {}
        for event, offset in year_offsets.items():
            day = day_of(event)
            first_day = add_months(trunc(cutoff, "year"), 12 * offset)
            in_window = (day >= first_day) & (day < cutoff)
            roles.append(
                (in_window, {"is_start": lit(event == START), "calendar_date": day})
            )
            counts += customer_counts(
                col("is_start") == (event == START), EVENT_MEASURES[event]
            )
            annual_columns |= annual_counts(EVENT_MEASURES[event])
        records = self._records.filter(is_new_subscription() & any_role(roles))
        return (
            with_labels(records.drop(RECURRING_ID, TERMINATION).distinct(), warehouse)
            .transform(
                join_lookup, warehouse.channels.distinct(), "dim_channel_key", "left"
            )
            .transform(
                join_lookup,
                get_country_lookup(warehouse).distinct(),
                "dim_geo_network_key",
                "left",
            )
            .transform(fan_out, roles)
            .groupBy("is_start", "calendar_date", *SUBSCRIPTION_DIMENSIONS)
            .agg(*counts)
            .withColumns(annual_columns)
            .drop("is_start")
        )

    def terminations(self, day_range: DayRange) -> DataFrame:
        """Count terminations of all Braintree rows and of other platforms' `is_latest` rows.

        The latest rows are found by aggregation, which avoids ranking every row.
        """
        warehouse = self._warehouse
        day = day_of(TERMINATION)
        braintree = (
            self._records.filter(day_range.holds(day) & (col(PLATFORM) == BRAINTREE))
            .transform(
                join_lookup,
                get_country_lookup(warehouse),
                "dim_geo_network_key",
                "left",
            )
            .withColumn("platform_group", lit(BRAINTREE))
        )
        other_platforms = (
            get_latest_records(self._records, [RECURRING_ID])
            .filter(day_range.holds(day) & (col(PLATFORM) != BRAINTREE))
            .transform(with_one_country, warehouse, "geonetwork_country")
            .withColumn("platform_group", lit(OTHER_PLATFORMS))
        )
        return (
            with_labels(braintree.unionByName(other_platforms), warehouse)
            .transform(join_lookup, warehouse.channels, "dim_channel_key")
            .groupBy(
                day.alias("calendar_date"), *SUBSCRIPTION_DIMENSIONS, "platform_group"
            )
            .agg(count("*").alias("terminations"))
        )
