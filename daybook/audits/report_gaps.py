"""Reconciliation of the reports against the source tables and against each other."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from daybook.functions.dates import day_of, month_of
from daybook.functions.measures import growth, sum_if
from daybook.operators.expansion import union_tables
from daybook.operators.skew import join_lookup
from daybook.plans.daily import build_headline_facts, aggregate_by_measure
from daybook.plans.daily_subscriptions import (
    termination_counts_by_platform,
    reported_terminations,
    build_termination_events,
)
from daybook.plans.draft import STARTS_INCLUDED, build_draft_rows
from daybook.plans.layout import CURRENT_YEAR, REPORT_KEYS
from daybook.plans.sessions import with_fanout
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import (
    REPORT_TABLES,
    DIMENSION_TABLES,
    START,
    TRAFFIC_TABLES,
)
from daybook.sources.warehouse import Source, Warehouse


def signup_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate session and channel rows inflate the daily signup count."""
    warehouse = Warehouse.open(spark, source).check(*TRAFFIC_TABLES)
    return (
        with_fanout(warehouse.signups, warehouse)
        .groupBy(day_of("signup_date").alias("signup_day"))
        .agg(
            count("*").alias("signup_rows"),
            count_distinct("user_id").alias("user_count"),
            F.sum("fanout").alias("inflated_signups"),
            count_if(col("fanout") > 1).alias("affected_rows"),
            F.max("fanout").alias("max_factor"),
        )
    )


def termination_undercount(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count monthly terminations the daily report drops when both platform groups' counts match."""
    events = build_termination_events(
        Warehouse.open(spark, source), ReportCalendar(run_day)
    )
    braintree = col("braintree_ends")
    other = col("other_ends")
    return (
        events.groupBy(*REPORT_KEYS)
        .agg(*termination_counts_by_platform())
        .groupBy("period", month_of("calendar_date").alias("calendar_month"))
        .agg(
            F.sum(braintree + other).alias("all_terminations"),
            count_if(braintree == other).alias("collisions"),
            sum_if(braintree == other, "other_ends").alias("lost_terminations"),
            F.sum(reported_terminations()).alias("reported_terminations"),
        )
    )


def _current_facts(warehouse: Warehouse, calendar: ReportCalendar) -> DataFrame:
    return build_headline_facts(warehouse, calendar).filter(
        col("period") == CURRENT_YEAR
    )


def _monthly_comparison(dimensions: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Aggregate headline measures by month and dimensions, with one column per named input."""
    facts = union_tables(
        df.withColumn("side", lit(name)) for name, df in named_dfs.items()
    )
    keys = [month_of("calendar_date").alias("calendar_month"), *dimensions]
    return aggregate_by_measure(
        facts, keys, **{name: col("side") == name for name in named_dfs}
    )


def report_reconciliation(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Compare the daily and draft reports by month, channel and headline measure."""
    warehouse = Warehouse.open(spark, source)
    calendar = ReportCalendar(run_day)
    comparison = _monthly_comparison(
        ["channel"],
        published_value=_current_facts(warehouse, calendar),
        draft_value=build_draft_rows(warehouse, calendar, STARTS_INCLUDED),
    )
    return comparison.withColumn(
        "difference", col("draft_value") - col("published_value")
    )


def _deduplicate_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop exact duplicates, keeping the earliest load of each row. Conflicting rows are kept."""

    def deduplicate(df: DataFrame) -> DataFrame:
        if "loaded_at" not in df.columns:
            return df.distinct()
        data_cols = df.drop("loaded_at").columns
        return df.groupBy(*data_cols).agg(F.min("loaded_at").alias("loaded_at"))

    tables = {name: deduplicate(warehouse.table(name)) for name in REPORT_TABLES}
    return warehouse.narrowed(**tables)


def repeat_inflation(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Compare the daily report's headline measures before and after deduplication, per month."""
    warehouse = Warehouse.open(spark, source).check()
    calendar = ReportCalendar(run_day)
    comparison = _monthly_comparison(
        [],
        reported_value=_current_facts(warehouse, calendar),
        value_without_repeats=_current_facts(
            _deduplicate_warehouse(warehouse), calendar
        ),
    )
    return comparison.withColumn(
        "inflation", growth("reported_value", "value_without_repeats")
    )


def start_exclusion_reasons(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Show why subscription rows are excluded from reported starts or double-counted, per month."""
    warehouse = Warehouse.open(spark, source).check("subscriptions", *DIMENSION_TABLES)
    date_range = ReportCalendar(run_day).current
    day = day_of(START)

    def add_match_count(
        df: DataFrame, lookup: DataFrame, key: str, count_col: str
    ) -> DataFrame:
        return join_lookup(
            df, lookup.groupBy(key).agg(count("*").alias(count_col)), key, "left"
        )

    reason = (
        when(day.isNull(), "no_start")
        .when(day < date_range.first, "too_old")
        .when(day > date_range.last, "too_new")
        .when(col("plan_change"), "plan_change")
        .when(isnull("plan_change"), "plan_change_unknown")
        .when(isnull("channel_rows"), "no_channel")
        .when(isnull("geo_rows"), "no_geo")
        .otherwise("counted")
    )
    return (
        add_match_count(
            warehouse.subscriptions,
            warehouse.channels,
            "dim_channel_key",
            "channel_rows",
        )
        .transform(
            add_match_count, warehouse.geo_networks, "dim_geo_network_key", "geo_rows"
        )
        .withColumns(
            {"reason": reason, "copies": col("channel_rows") * col("geo_rows")}
        )
        .groupBy(month_of(day).alias("start_month"), "reason")
        .agg(
            count("*").alias("source_rows"),
            sum_if(col("reason") == "counted", "copies").alias("reported_starts"),
        )
    )
