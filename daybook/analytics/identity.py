"""Identity resolution for the visitor ids assigned to the same browser over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from daybook.operators.components import connected_components
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.plans.sessions import join_sessions
from daybook.sources.warehouse import Source, Warehouse


def _build_visitor_edges(warehouse: Warehouse) -> DataFrame:
    """Link each session's lowest visitor id to its other ids, as a star rather than a clique."""
    visits = warehouse.by_key("web_sessions", "sessionid").filter(
        isnotnull("fullvisitorid")
    )
    shared_sessions = (
        visits.groupBy("sessionid")
        .agg(F.min("fullvisitorid").alias("a"), F.max("fullvisitorid").alias("highest"))
        .filter(col("a") != col("highest"))
    )
    return (
        join_sessions(visits, shared_sessions, warehouse, "inner")
        .select("a", col("fullvisitorid").alias("b"))
        .filter(col("a") != col("b"))
        .distinct()
    )


def visitor_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each visitor id to the group of ids transitively connected by shared sessions.

    An id can be regenerated mid-session, which makes one browser count as several visitors.
    """
    warehouse = Warehouse.open(spark, source)
    visits = warehouse.web_sessions.filter(isnotnull("fullvisitorid"))
    members = connected_components(_build_visitor_edges(warehouse))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    visitor_groups = salted_join(
        members, groups, "component", "inner", find_hot_keys(members, "component")
    )
    return (
        visits.select("fullvisitorid")
        .distinct()
        .join(
            visitor_groups.withColumnRenamed("node", "fullvisitorid"),
            "fullvisitorid",
            "left",
        )
        .select(
            "fullvisitorid",
            coalesce("group_id", "fullvisitorid").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
