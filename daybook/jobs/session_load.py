"""Load raw web sessions into a validated table, quarantining invalid and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, date_add, isnull, when

from daybook.functions.dates import date_to_key, month_of
from daybook.operators.ranking import flag_first_row
from daybook.operators.skew import HotKeys, find_hot_keys, route_hot_keys
from daybook.sources.schemas import SESSION_CONTENT_COLUMNS
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Source, Warehouse

ACCEPTED, QUARANTINE = "accepted", "quarantine"


class ValidatedSessions(VersionedTable):
    """Accepted and quarantined sessions, each partitioned by month.

    Both areas share one atomic commit, so an interrupted job cannot leave a row in both or neither.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, partition_by=["area", "session_month"])

    def accepted(self) -> DataFrame:
        return self.read([ACCEPTED]).drop("area", "outcome")

    def quarantine(self) -> DataFrame:
        return self.read([QUARANTINE]).drop("area")


def with_validation_outcome(sessions: DataFrame, hot: HotKeys) -> DataFrame:
    """Add an `outcome` column with each row's first failed check, or "accepted" if all pass.

    The tracker's date may differ from the business date by one day. Among duplicates, the
    earliest loaded row is kept.
    """
    flagged = flag_first_row(
        sessions, SESSION_CONTENT_COLUMNS, [asc("loaded_at")], "first", hot
    )
    valid_date_keys = [
        date_to_key(date_add("date_aest", offset)) for offset in (-1, 0, 1)
    ]
    outcome = (
        when(isnull("sessionid"), "no_session_id")
        .when(isnull("date_aest"), "no_date")
        .when(
            isnull("date_key") | ~col("date_key").isin(valid_date_keys), "bad_date_key"
        )
        .when(~col("first"), "repeat")
        .otherwise(ACCEPTED)
    )
    return flagged.withColumn("outcome", outcome).drop("first")


def load_sessions(warehouse: Warehouse, folder: str) -> ValidatedSessions:
    """Validate all raw sessions and write them to `folder`, overwriting any previous load."""
    area = when(col("outcome") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE)
    partition_cols = {"area": area, "session_month": month_of("date_aest")}
    sessions = warehouse.web_sessions
    hot_keys = find_hot_keys(sessions, SESSION_CONTENT_COLUMNS)

    def validate_and_rebalance(df: DataFrame) -> DataFrame:
        return (
            with_validation_outcome(df, hot={})
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )

    def validate_skewed_rows(df: DataFrame) -> DataFrame:
        """Validate without rebalancing, which uses compressed size and would colocate duplicates."""
        return with_validation_outcome(df, hot_keys).withColumns(partition_cols)

    table = ValidatedSessions(warehouse.spark, folder)
    table.replace(
        route_hot_keys(
            sessions,
            SESSION_CONTENT_COLUMNS,
            hot_keys,
            validate_and_rebalance,
            validate_skewed_rows,
        )
    )
    return table


def session_load_quarantine(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Load the raw sessions and count the written rows by outcome and month."""
    folder = folder or create_scratch_folder(spark, "sessions")
    sessions = load_sessions(Warehouse.open(spark, source), folder).read()
    return sessions.groupBy("outcome", "session_month").agg(
        count("*").alias("row_count")
    )
