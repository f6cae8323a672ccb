"""Subscription measures for the daily report: starts, first payments and terminations.

Each record is labelled and joined to the lookup tables once. It is then exploded into up to three
events per period, which are all counted in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from daybook.functions.dates import day_of
from daybook.functions.labels import BRAINTREE, OTHER_PLATFORMS, is_new_subscription
from daybook.operators.expansion import Role, any_role, fan_out
from daybook.operators.skew import join_lookup
from daybook.plans.layout import (
    PAYMENT_MEASURES,
    REPORT_KEYS,
    START_MEASURES,
    period_roles,
)
from daybook.plans.subscriptions import (
    annual_counts,
    get_country_lookup,
    customer_counts,
    get_latest_records,
    with_labels,
)
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    BILLING_TABLES,
    NON_TRIVIAL_PAYMENT,
    PLATFORM,
    RECURRING_ID,
    DIMENSION_TABLES,
    START,
    TERMINATION,
)
from daybook.sources.warehouse import Source, Warehouse

STARTED, PAID, ENDED = "started", "paid", "ended"


def _new_subscription_roles(calendar: ReportCalendar, event_type: str) -> list[Role]:
    """Build the roles for a start or first payment event.

    The start date determines the periods for both events. A payment is reported on its own date,
    if it has one.
    """
    start_day = day_of(START)
    return period_roles(
        start_day if event_type == STARTED else day_of(NON_TRIVIAL_PAYMENT),
        col("is_new") & calendar.current.holds(start_day),
        col("is_new") & calendar.last_year.holds(start_day),
        event=lit(event_type),
    )


def _termination_roles(calendar: ReportCalendar) -> list[Role]:
    day = day_of(TERMINATION)
    has_platform_group = isnotnull("platform_group")
    return period_roles(
        day,
        has_platform_group & calendar.current.holds(day),
        has_platform_group & calendar.last_year_terminations.holds(day),
        event=lit(ENDED),
    )


def build_report_roles(calendar: ReportCalendar) -> list[Role]:
    """Build the roles for every event a record can produce in the daily report."""
    return [
        *_new_subscription_roles(calendar, STARTED),
        *_new_subscription_roles(calendar, PAID),
        *_termination_roles(calendar),
    ]


def _get_all_records(warehouse: Warehouse) -> DataFrame:
    """Return all subscription records with `is_new` and `platform_group` added.

    Any record can produce a start event; Braintree records can also produce a termination.
    """
    warehouse.check(*BILLING_TABLES, *DIMENSION_TABLES)
    return warehouse.subscriptions.withColumns(
        {
            "is_new": is_new_subscription(),
            "platform_group": when(col(PLATFORM) == BRAINTREE, BRAINTREE),
        }
    )


def get_records_with_terminations(warehouse: Warehouse) -> DataFrame:
    """Return all records, plus the latest record per recurring ID if it is not from Braintree.

    On other platforms, a plan change closes one record and opens the next, so only the end of the
    latest record counts as a termination.
    """
    recurring = warehouse.subscriptions.filter(isnotnull(RECURRING_ID))
    termination_records = (
        get_latest_records(recurring, [RECURRING_ID])
        .filter(col(PLATFORM) != BRAINTREE)
        .withColumns({"is_new": lit(False), "platform_group": lit(OTHER_PLATFORMS)})
    )
    return _get_all_records(warehouse).unionByName(termination_records)


def join_lookups(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the channel and country lookups, one row per matching pair. Drops unmatched records."""
    with_channel = join_lookup(records, warehouse.channels, "dim_channel_key")
    return join_lookup(
        with_channel, get_country_lookup(warehouse), "dim_geo_network_key"
    )


def _events(
    records: DataFrame, warehouse: Warehouse, roles: Sequence[Role]
) -> DataFrame:
    """Explode records into one row per event, period and pair of matching lookup rows."""
    labelled = with_labels(records.filter(any_role(roles)), warehouse)
    return fan_out(join_lookups(labelled, warehouse), roles)


def _nullify_zeros(measures: Sequence[str], where: Column) -> dict[str, Column]:
    keep_zero = ~where
    return {name: when(keep_zero | (col(name) > 0), col(name)) for name in measures}


def _aggregate_subscription_measures(
    events: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count first-time, returning, total and annual subscriptions per report key; 0 becomes null."""
    counts = events.groupBy(*REPORT_KEYS).agg(*customer_counts(lit(True), measures))
    with_annual = counts.withColumns(annual_counts(measures))
    return with_annual.withColumns(_nullify_zeros(measures, where=lit(True)))


def build_start_events(warehouse: Warehouse, calendar: ReportCalendar) -> DataFrame:
    """Return one row per qualifying subscription start, with its report key."""
    return _events(
        _get_all_records(warehouse),
        warehouse,
        _new_subscription_roles(calendar, STARTED),
    )


def build_payment_events(warehouse: Warehouse, calendar: ReportCalendar) -> DataFrame:
    """Return one row per qualifying start, with the report key of its first payment above $1."""
    return _events(
        _get_all_records(warehouse), warehouse, _new_subscription_roles(calendar, PAID)
    )


def build_termination_events(
    warehouse: Warehouse, calendar: ReportCalendar
) -> DataFrame:
    """Return one row per qualifying termination, with its report key and `platform_group`."""
    return _events(
        get_records_with_terminations(warehouse),
        warehouse,
        _termination_roles(calendar),
    )


def termination_counts_by_platform(event_col: str = "event") -> list[Column]:
    """Return aggregates that count termination events as `braintree_ends` and `other_ends`."""
    is_termination = col(event_col) == ENDED
    return [
        count_if(is_termination & (col("platform_group") == group)).alias(
            f"{group}_ends"
        )
        for group in (BRAINTREE, OTHER_PLATFORMS)
    ]


def reported_terminations() -> Column:
    """Sum a key's terminations across both platform groups, counting only one if they are equal."""
    braintree = col("braintree_ends")
    other = col("other_ends")
    return when(braintree == other, braintree).otherwise(braintree + other)


def build_subscription_rows(
    warehouse: Warehouse, calendar: ReportCalendar
) -> DataFrame:
    """Build the daily report's start, payment and termination measures per report key."""
    events = _events(
        get_records_with_terminations(warehouse),
        warehouse,
        build_report_roles(calendar),
    )
    return derive_report_measures(events.groupBy(*REPORT_KEYS).agg(*event_counts()))


def event_counts(event_col: str = "event") -> list[Column]:
    """Return aggregates that count each event type and total `events`, ignoring nulls."""
    return [
        *customer_counts(col(event_col) == STARTED, START_MEASURES),
        *customer_counts(col(event_col) == PAID, PAYMENT_MEASURES),
        *termination_counts_by_platform(event_col),
        count(event_col).alias("events"),
    ]


def derive_report_measures(counts: DataFrame) -> DataFrame:
    """Derive the report measures from the `event_counts` of each report key.

    Two quirks are preserved because report consumers rely on the existing numbers: terminations
    follow `reported_terminations`, and a start or payment count of zero becomes null when no other
    event type shares the key.
    """
    total_events = col("events")
    counts = counts.withColumns(
        annual_counts(START_MEASURES) | annual_counts(PAYMENT_MEASURES)
    )
    measure_exprs = {
        **_nullify_zeros(START_MEASURES, where=total_events == col("total_subs")),
        **_nullify_zeros(
            PAYMENT_MEASURES, where=total_events == col("total_subs_payment")
        ),
        "terminations": reported_terminations(),
    }
    return counts.select(
        *REPORT_KEYS, *(expr.alias(name) for name, expr in measure_exprs.items())
    )


def daily_starts(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count first-time, returning and annual starts by day and segment for both periods."""
    events = build_start_events(Warehouse.open(spark, source), ReportCalendar(run_day))
    return _aggregate_subscription_measures(events, START_MEASURES)


def daily_first_payments(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count the same subscriptions as `daily_starts` by the date of their first payment above $1."""
    events = build_payment_events(
        Warehouse.open(spark, source), ReportCalendar(run_day)
    )
    return _aggregate_subscription_measures(events, PAYMENT_MEASURES)


def daily_terminations(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count terminations by day, segment and billing platform group for both periods."""
    events = build_termination_events(
        Warehouse.open(spark, source), ReportCalendar(run_day)
    )
    return events.groupBy(*REPORT_KEYS, "platform_group").agg(
        count("*").alias("terminations")
    )
