"""Signup propensity model for web sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    weekday,
)

from daybook.functions.ordering import nulls_last_sort_key
from daybook.models.classifier import fit_and_score, log2_bucket
from daybook.operators.series import running_sum
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.sources.schemas import TRAFFIC_TABLES
from daybook.sources.warehouse import Source, Warehouse


def _deduplicate_sessions(warehouse: Warehouse, before: date) -> DataFrame:
    """Return one row per session, with the `day`, visitor and country of its earliest row."""
    day = col("date_aest").alias("day")
    sort_key = struct(
        day,
        *nulls_last_sort_key("fullvisitorid"),
        *nulls_last_sort_key("geonetwork_country"),
    )
    return (
        warehouse.web_sessions.filter(isnotnull("sessionid") & (day < before))
        .groupBy("sessionid")
        .agg(F.min(sort_key).alias("opening"))
        .select(
            "sessionid",
            "opening.day",
            "opening.fullvisitorid",
            "opening.geonetwork_country",
        )
    )


def _build_visitor_histories(sessions_df: DataFrame) -> DataFrame:
    """Return `earlier_sessions` and `idle_days` since the previous visit, per visitor and day."""
    previous_visit_day = lag("day").over(
        Window.partitionBy("fullvisitorid").orderBy("day")
    )
    cumulative_sessions = running_sum("count", ["fullvisitorid"], "day")
    return (
        sessions_df.groupBy("fullvisitorid", "day")
        .count()
        .select(
            "fullvisitorid",
            "day",
            (cumulative_sessions - col("count")).alias("earlier_sessions"),
            datediff("day", previous_visit_day).alias("idle_days"),
        )
        .filter(col("earlier_sessions") > 0)
    )


def signup_propensity(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return each session's signup probability (a measure of traffic quality) and actual outcome.

    Sessions from the last twelve months are scored by a model trained on earlier sessions. Visitor
    history features, which help distinguish bots, only use data up to the previous day.
    """
    warehouse = Warehouse.open(spark, source).check(*TRAFFIC_TABLES)
    sessions_df = _deduplicate_sessions(warehouse, before=run_day)
    channels_df = warehouse.session_channels.groupBy("sessionid").agg(
        F.min(struct(*nulls_last_sort_key("channel"), "sub_channel")).alias("labels")
    )
    signups_df = warehouse.signups.groupBy("sessionid").agg(
        count("*").alias("signup_rows")
    )
    examples_df = salted_join(
        sessions_df.join(channels_df, "sessionid", "left").join(
            signups_df, "sessionid", "left"
        ),
        _build_visitor_histories(sessions_df),
        ["fullvisitorid", "day"],
        "left",
        find_hot_keys(warehouse.web_sessions, ["fullvisitorid", "date_aest"]),
    ).withColumn("signed_up", isnotnull("signup_rows"))
    features = {
        "channel": col("labels.channel"),
        "sub_channel": col("labels"),
        "country": col("geonetwork_country"),
        "weekday": weekday("day"),
        "earlier_sessions": log2_bucket("earlier_sessions"),
        "idle_days": log2_bucket("idle_days"),
    }
    is_training = col("day") < add_months(lit(run_day), -12)
    return fit_and_score(
        examples_df, "sessionid", "signed_up", "probability", features, is_training
    )
