"""Uniqueness and referential integrity checks on join keys. The warehouse enforces neither."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daybook.operators.expansion import union_tables
from daybook.sources.warehouse import Source, Warehouse

# The key that the reports assume is unique in each table.
UNIQUE_KEYS = {
    "subscriptions": "dim_subscription_key",
    "channels": "dim_channel_key",
    "geo_networks": "dim_geo_network_key",
    "coupons": "dim_coupon_key",
    "web_sessions": "sessionid",
    "session_channels": "sessionid",
}

# Maps each foreign key column to its (child table, parent table) relationships.
FOREIGN_KEYS = {
    "dim_channel_key": [("subscriptions", "channels")],
    "dim_geo_network_key": [("subscriptions", "geo_networks")],
    "dim_subscription_key": [("subscription_transactions", "subscriptions")],
    "dim_coupon_key": [("subscription_transactions", "coupons")],
    "sessionid": [
        ("signups", "web_sessions"),
        ("signups", "session_channels"),
        ("web_sessions", "session_channels"),
        ("session_channels", "web_sessions"),
    ],
}


def _find_duplicate_keys(warehouse: Warehouse, table: str, key: str) -> DataFrame:
    df = warehouse.by_key(table, key).drop("loaded_at")
    id_cols = lit(table).alias("table_name"), col(key).cast("string").alias("key_value")
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
        .select(*id_cols, "row_count", "variants")
    )


def repeated_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in each table, which cause join fan-out in the reports.

    `variants` is 1 for exact duplicates and greater than 1 when the rows conflict.
    """
    warehouse = Warehouse.open(spark, source).check(*UNIQUE_KEYS)
    return union_tables(
        _find_duplicate_keys(warehouse, table, key)
        for table, key in UNIQUE_KEYS.items()
    )


def _find_orphan_keys(
    warehouse: Warehouse, key: str, table_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Check all (child, parent) pairs on a key using one aggregation of per-table row counts."""
    tables = sorted({table for pair in table_pairs for table in pair})
    tagged_keys = union_tables(
        warehouse.table(table).select(key, lit(index).alias("origin"))
        for index, table in enumerate(tables)
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(
            count_if(col("origin") == index).alias(table)
            for index, table in enumerate(tables)
        )
    )

    def build_stats(child: str, parent: str) -> Column:
        def count_child_rows(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col(child))), lit(0))

        is_orphan = isnotnull(key) & (col(child) > 0) & (col(parent) == 0)
        return struct(
            lit(child).alias("child_table"),
            lit(parent).alias("parent_table"),
            count_child_rows(lit(True)).alias("child_rows"),
            count_child_rows(isnull(key)).alias("null_rows"),
            count_child_rows(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    totals = key_counts.agg(
        array(*(build_stats(*pair) for pair in table_pairs)).alias("links")
    )
    return totals.select(inline("links"))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows where it is null or missing from the parent table."""
    warehouse = Warehouse.open(spark, source).check()
    return union_tables(
        _find_orphan_keys(warehouse, key, pairs) for key, pairs in FOREIGN_KEYS.items()
    )
