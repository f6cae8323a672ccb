"""Joins between web sessions, their marketing attributions and signups.

Session ids are duplicated in all three tables, and the reports count every row of the resulting
many-to-many join. To avoid materializing that join, duplicate rows are pre-aggregated and their
count is used as a weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, isnotnull, lit

from daybook.operators.expansion import repeat_rows
from daybook.operators.skew import is_hot_key, route_hot_keys, salted_join
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import CHANNEL_LABELS, SESSION_TABLES
from daybook.sources.warehouse import Source, Warehouse


def is_tracked(calendar: ReportCalendar) -> Column:
    """Check whether the tracker's `date_key`, valid date or not, is less than the run day's key."""
    return col("date_key") < calendar.run_key


def left_join_weight(weight_column: str) -> Column:
    """Return a left-joined weight, defaulting to 1 so that unmatched rows still count once."""
    return greatest(weight_column, lit(1))


def attributions(
    warehouse: Warehouse, labels: Sequence[str] = CHANNEL_LABELS
) -> DataFrame:
    """Return each session's distinct attributions, with their row count in `channel_rows`.

    The result is meant to be joined on session id and is never broadcast: it grows with traffic
    and is many times larger in memory than on disk.
    """
    df = warehouse.by_key("session_channels", "sessionid")
    return (
        df.groupBy("sessionid", *labels)
        .agg(count("*").alias("channel_rows"))
        .hint("merge")
    )


def get_known_channels(warehouse: Warehouse) -> DataFrame:
    """Return each session's distinct non-null top-level channels."""
    return (
        attributions(warehouse, ["channel"])
        .filter(isnotnull("channel"))
        .drop("channel_rows")
    )


def join_sessions(
    rows: DataFrame,
    per_session: DataFrame,
    warehouse: Warehouse,
    how: str = "left",
    table: str = "web_sessions",
    apart: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to `per_session` on session id, salting the hot keys of their source `table`."""
    hot_keys = warehouse.hot_keys(table, "sessionid")
    return salted_join(rows, per_session, "sessionid", how, hot_keys, apart)


def filter_by_sessions(
    warehouse: Warehouse, table: str, sessions: DataFrame
) -> DataFrame:
    """Return the rows of a source table whose session id occurs in `sessions`."""
    session_ids = sessions.select("sessionid").distinct()
    return join_sessions(
        warehouse.table(table), session_ids, warehouse, "left_semi", table
    )


def restrict_channels_to_sessions(
    warehouse: Warehouse, sessions: DataFrame
) -> Warehouse:
    """Filter the warehouse's channel rows to the given sessions to avoid aggregating the rest."""
    filtered_channels = filter_by_sessions(warehouse, "session_channels", sessions)
    return warehouse.narrowed(session_channels=filtered_channels)


def with_fanout(
    signups: DataFrame, warehouse: Warehouse, labels: Sequence[str] = ()
) -> DataFrame:
    """Add `fanout`: the number of rows a signup produces when joined to both session tables.

    Queries that also join `attributions` should pass the same `labels` to reuse the shuffle.
    """
    counts = {
        "session_rows": warehouse.web_sessions.groupBy("sessionid").count(),
        "channel_rows": attributions(warehouse, labels)
        .groupBy("sessionid")
        .sum("channel_rows"),
    }
    for name, count_df in counts.items():
        duplicates = count_df.toDF("sessionid", name).filter(col(name) > 1)
        signups = join_sessions(signups, duplicates, warehouse, table="signups")
    fanout = left_join_weight("session_rows") * left_join_weight("channel_rows")
    return signups.withColumn("fanout", fanout).drop(*counts)


def session_base(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Left join the session rows tracked before the run day to their channel rows.

    Hot keys have too many channel rows for one task, so they are joined to pre-aggregated counts,
    which are then exploded back into rows.
    """
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES)
    hot_keys = warehouse.hot_keys("session_channels", "sessionid", with_null=False)
    channel_rows = warehouse.session_channels
    is_hot = is_hot_key("sessionid", hot_keys)
    columns = [
        "date_aest",
        "sessionid",
        "fullvisitorid",
        "geonetwork_country",
        *CHANNEL_LABELS,
    ]

    def join_regular_keys(df: DataFrame) -> DataFrame:
        return join_sessions(df, channel_rows.filter(~is_hot), warehouse).select(
            *columns
        )

    def join_hot_keys(df: DataFrame) -> DataFrame:
        counts = attributions(
            warehouse.narrowed(session_channels=channel_rows.filter(is_hot))
        )
        copies = left_join_weight("channel_rows").alias("copies")
        weighted = join_sessions(df, counts, warehouse).select(*columns, copies)
        return repeat_rows(weighted, "copies", columns).select(*columns)

    sessions = warehouse.web_sessions.filter(is_tracked(ReportCalendar(run_day)))
    joined = route_hot_keys(
        sessions, "sessionid", hot_keys, join_regular_keys, join_hot_keys
    )
    return joined.withColumnRenamed("date_aest", "session_date")
