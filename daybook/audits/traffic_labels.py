"""Completeness and consistency checks on the channel and country labels in traffic data."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    pandas_udf,
    struct,
    when,
)

from daybook.operators.expansion import union_tables
from daybook.sources.schemas import CHANNEL_LABELS, SESSION_TABLES, DIMENSION_TABLES
from daybook.sources.warehouse import Source, Warehouse

# Columns that hold labels, as (label kind, table, column, whether the table is a lookup).
LABEL_COLUMNS = [
    ("country", "web_sessions", "geonetwork_country", False),
    ("country", "geo_networks", "country", True),
    ("channel", "session_channels", "channel", False),
    ("channel", "channels", "channel", True),
]


def attribution_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily sessions with missing, consistent or conflicting marketing attribution."""
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES)
    labels = struct(*CHANNEL_LABELS)
    is_consistent = col("agrees")
    session_consistency = warehouse.session_channels.groupBy("sessionid").agg(
        (F.min(labels) == F.max(labels)).alias("agrees")
    )
    return (
        warehouse.web_sessions.where(isnotnull("sessionid"))
        .groupBy("sessionid")
        .agg(F.min("date_aest").alias("session_date"))
        .join(session_consistency, "sessionid", "left")
        .groupBy("session_date")
        .agg(
            count("*").alias("sessions"),
            count_if(is_consistent.isNull()).alias("unattributed"),
            count_if(is_consistent).alias("attributed"),
            count_if(~is_consistent).alias("conflicting"),
            (count(is_consistent) / count("*")).alias("coverage"),
        )
    )


def _normalize_label(label_col: str) -> Column:
    """Trim, lowercase and NFC-normalize a label. Uses a UDF because Spark lacks NFC support."""

    @pandas_udf("string")
    def normalize(labels: pd.Series) -> pd.Series:
        return labels.str.strip(" ").str.lower().str.normalize("NFC")

    return normalize(label_col)


def slice_label_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find traffic country and channel labels missing from the lookups, and suggest matches.

    Traffic and subscription rows only align in the report when their labels match exactly.
    """
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES, *DIMENSION_TABLES)
    labels = union_tables(
        warehouse.table(table).select(
            lit(kind).alias("label_kind"),
            col(column).alias("traffic_label"),
            lit(is_lookup).alias("is_lookup"),
        )
        for kind, table, column, is_lookup in LABEL_COLUMNS
    )
    in_lookup = col("is_lookup")
    known_label = when(col("is_known"), col("traffic_label"))
    canonical_window = Window.partitionBy("label_kind", "canonical")
    return (
        labels.where(isnotnull("traffic_label"))
        .groupBy("label_kind", "traffic_label")
        .agg(
            count_if(~in_lookup).alias("row_count"), F.max(in_lookup).alias("is_known")
        )
        .withColumn("canonical", _normalize_label("traffic_label"))
        .withColumn("suggested_label", F.min(known_label).over(canonical_window))
        .where(~col("is_known"))
        .drop("is_known", "canonical")
    )
