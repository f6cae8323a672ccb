"""Signup attribution by campaign and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    unix_date,
    when,
)

from daybook.analytics.visitors import filter_valid_visits
from daybook.functions.dates import day_of, month_of
from daybook.functions.measures import sums
from daybook.operators.ranking import top_n_per_group
from daybook.operators.skew import join_lookup
from daybook.plans.sessions import (
    restrict_channels_to_sessions,
    attributions,
    join_sessions,
    get_known_channels,
    filter_by_sessions,
)
from daybook.sources.schemas import CHANNEL_LABELS, TRAFFIC_TABLES
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Source, Warehouse


def top_campaigns(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the top campaigns per month and channel, ranked by distinct signed-up users."""
    warehouse = Warehouse.open(spark, source).check("signups", "session_channels")
    signups = warehouse.signups.filter(isnotnull("signup_date"))
    campaigns = attributions(restrict_channels_to_sessions(warehouse, signups))
    user_counts = (
        join_sessions(signups, campaigns, warehouse, "inner", table="signups")
        .groupBy(month_of(day_of("signup_date")).alias("signup_month"), *CHANNEL_LABELS)
        .agg(count_distinct("user_id").alias("user_count"))
    )
    keys = ["signup_month", "channel"]
    campaign_cols = CHANNEL_LABELS[1:]
    order_by = [desc("user_count"), *(asc_nulls_last(name) for name in campaign_cols)]
    ranked = top_n_per_group(user_counts, keys, order_by, top, "campaign_rank")
    return ranked.select(*keys, "campaign_rank", *campaign_cols, "user_count")


def _users_per_visitor(warehouse: Warehouse) -> DataFrame:
    """Count users per visitor and first signup date, since they share the same touchpoints."""
    session_visitors = (
        filter_by_sessions(warehouse, "web_sessions", warehouse.signups)
        .groupBy("sessionid")
        .agg(F.min("fullvisitorid").alias("fullvisitorid"))
    )
    return (
        join_sessions(warehouse.signups, session_visitors, warehouse, table="signups")
        .groupBy("user_id")
        .agg(
            F.min("fullvisitorid").alias("visitor"),
            F.min(day_of("signup_date")).alias("signup_day"),
        )
        .filter(isnotnull("signup_day"))
        .groupBy("visitor", "signup_day")
        .agg(count("*").alias("users"))
    )


def _join_touchpoints(
    user_counts: DataFrame, warehouse: Warehouse, lookback_days: int
) -> DataFrame:
    """Join users to their visitor's distinct (date, channel) touchpoints in the lookback window.

    The range join uses bins of `lookback_days` days, so each signup is matched against only the
    two bins that can contain its touchpoints. A bin with no match yields a row with null
    touchpoint columns. Most visitors never sign up, so their visits are filtered out first.
    """
    user_counts = materialize(user_counts, "users")
    signup_visitors = user_counts.select(col("visitor").alias("fullvisitorid"))
    visits = filter_valid_visits(warehouse.web_sessions)
    visits = join_lookup(visits, signup_visitors, "fullvisitorid", "left_semi")
    touchpoints = (
        join_sessions(visits, get_known_channels(warehouse), warehouse, "inner")
        .select("fullvisitorid", "date_aest", "channel")
        .distinct()
    )

    def date_bin(date_col: str) -> Column:
        return floor(unix_date(date_col) / lookback_days)

    candidate_bins = explode(array(date_bin("signup_day") - 1, date_bin("signup_day")))
    join_condition = (
        (col("visitor") == col("fullvisitorid"))
        & (col("block") == date_bin("date_aest"))
        & datediff("signup_day", "date_aest").between(0, lookback_days - 1)
    )
    return user_counts.withColumn("block", candidate_bins).join(
        touchpoints, join_condition, "left"
    )


def signup_touch_attribution(
    spark: SparkSession, source: Source, lookback_days: int = 30
) -> DataFrame:
    """Attribute monthly new users to channels using first-touch, last-touch and linear models.

    Touchpoints on the same day split that day's credit. Users with no touchpoints are attributed
    to the null channel.
    """
    warehouse = Warehouse.open(spark, source).check(*TRAFFIC_TABLES)
    journey_window = Window.partitionBy("visitor", "signup_day")
    touch_date = col("date_aest")
    credit_conditions = {
        "first_touch": touch_date.eqNullSafe(F.min(touch_date).over(journey_window)),
        "last_touch": touch_date.eqNullSafe(F.max(touch_date).over(journey_window)),
        "equal_share": touch_date.isNotNull()
        | F.min(touch_date).over(journey_window).isNull(),
    }
    credits = {
        model: when(
            col(model), col("users") / count_if(model).over(journey_window)
        ).otherwise(0.0)
        for model in credit_conditions
    }
    return (
        _join_touchpoints(_users_per_visitor(warehouse), warehouse, lookback_days)
        .withColumns(credit_conditions)
        .filter("equal_share")
        .withColumns(credits)
        .groupBy(month_of("signup_day").alias("signup_month"), "channel")
        .agg(*sums(credits))
    )
