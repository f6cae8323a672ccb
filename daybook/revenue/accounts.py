"""People instead of records: the account table, and the way from a signup to a renewal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    struct,
    when,
)

from daybook.functions.dates import day_of, month_of
from daybook.functions.ordering import nulls_last_sort_key
from daybook.operators.expansion import union_tables
from daybook.plans.sessions import join_sessions
from daybook.plans.subscriptions import deduplicate_records
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.revenue.invoices import paid_invoices, with_owner
from daybook.sources.schemas import (
    NON_TRIVIAL_PAYMENT,
    START,
    SUBSCRIPTION_KEY,
    TERMINATION,
)
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Source, Warehouse

ACCOUNT_TABLES = (
    "signups",
    "session_channels",
    "subscription_owners",
    "subscriptions",
    "invoices",
)
# A payment of up to a dollar only tests the card.
TRIVIAL_CENTS = 100


def get_first_signups(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Each user's first `signup_day` before the run day, and that moment's lowest known channel."""
    channels = warehouse.session_channels.groupBy("sessionid").agg(
        F.min("channel").alias("channel")
    )
    signups = warehouse.signups.filter(day_of("signup_date") < run_day)
    first = F.min(struct("signup_date", *nulls_last_sort_key("channel")))
    return (
        join_sessions(signups, channels, warehouse, table="signups")
        .groupBy("user_id")
        .agg(
            day_of(first["signup_date"]).alias("signup_day"),
            first["channel"].alias("signup_channel"),
        )
    )


def build_accounts(warehouse: Warehouse, run_day: date) -> DataFrame:
    """One row for everyone who has signed up or owns a subscription, as of the run day.

    Records, invoices and owners meet in one aggregation by key, and signups in one by user, so
    neither a reseller nor a placeholder key makes a join uneven.
    """
    is_running = coalesce(day_of(TERMINATION) >= run_day, lit(True))
    records = warehouse.subscriptions.filter(day_of(START) < run_day).select(
        SUBSCRIPTION_KEY,
        day_of(START).alias("start_day"),
        is_running.alias("is_running"),
    )
    paid = paid_invoices(warehouse.invoices).filter(col("service_start") < run_day)
    per_key = (
        union_tables([warehouse.subscription_owners, records, paid])
        .groupBy(SUBSCRIPTION_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("user_id", "start_day", "is_running")
            ),
            F.sum("amount_cents").alias("cents"),
        )
        .filter(isnotnull("user_id"))
    )
    runs = F.max("is_running")
    state = when(runs, "active").when(~runs, "lapsed").otherwise("prospect")
    return (
        union_tables(
            [
                per_key,
                get_first_signups(warehouse, run_day),
                warehouse.signups.select("user_id"),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.max("signup_day").alias("signup_day"),
            F.max("signup_channel").alias("signup_channel"),
            F.min("start_day").alias("first_start_day"),
            count("start_day").alias("record_count"),
            state.alias("account_state"),
            coalesce(F.sum("cents"), lit(0)).alias("revenue_cents"),
        )
    )


def publish_accounts(
    warehouse: Warehouse, folder: str, run_day: date | None = None
) -> DataFrame:
    """Store the accounts of a run day, by default today, in place of the earlier ones."""
    run_day = ReportCalendar.on(run_day).run_day
    stored = VersionedTable(warehouse.spark, folder)
    stored.replace(
        build_accounts(warehouse.check(*ACCOUNT_TABLES), run_day), run_day=str(run_day)
    )
    return stored.read()


def customer_accounts(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Store each person's signup, acquisition channel, subscriptions, revenue and present state."""
    folder = folder or create_scratch_folder(spark, "accounts")
    return publish_accounts(Warehouse.open(spark, source), folder, run_day)


def signup_to_payment_funnel(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """How many of each month's and channel's signups went on to subscribe, to pay and to renew.

    Each stage must follow the one before. A user's events are reduced to sets of days first,
    which the calendar bounds however many subscriptions the user owns.
    """
    warehouse = Warehouse.open(spark, source).check(*ACCOUNT_TABLES)
    records = deduplicate_records(
        warehouse.subscriptions,
        when(~col("plan_change"), day_of(START)).alias("started"),
        day_of(NON_TRIVIAL_PAYMENT).alias("paid"),
    )
    bills = paid_invoices(warehouse.invoices).filter(
        col("amount_cents") > TRIVIAL_CENTS
    )
    billed_days = bills.select(
        SUBSCRIPTION_KEY, col("service_start").alias("renewed")
    ).distinct()
    stages = ("started", "paid", "renewed")
    days = with_owner(union_tables([records, billed_days]), warehouse).groupBy(
        "user_id"
    )
    days = days.agg(*(collect_set(stage).alias(stage) for stage in stages))

    def first_from(stage: str, earliest: Column) -> Column:
        return array_min(
            F.filter(stage, lambda day: (day >= earliest) & (day < run_day))
        )

    return (
        get_first_signups(warehouse, run_day)
        .join(days, "user_id", "left")
        .withColumn("started", first_from("started", col("signup_day")))
        .withColumn("paid", first_from("paid", col("started")))
        .withColumn("renewed", first_from("renewed", date_add("paid", 1)))
        .groupBy(month_of("signup_day").alias("signup_month"), "signup_channel")
        .agg(
            count("*").alias("user_count"),
            *(count(stage).alias(stage) for stage in stages),
            (count("paid") / count("*")).alias("paid_rate"),
            avg(datediff("paid", "signup_day")).alias("mean_days_to_payment"),
        )
    )
