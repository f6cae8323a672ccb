"""Ingest the session stream, deduplicating redelivered rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schemas import SESSION_CONTENT_COLUMNS
from daybook.streaming.job import StreamJob
from daybook.streaming.monthly_table import MonthlyTable


class SessionDedup(StreamJob):
    """Appends each distinct session row once, no matter how late its duplicates arrive.

    Duplicates share the same date, so a batch is only compared with stored rows for its own dates.
    """

    name = "session_dedup"
    source_table = "web_sessions"

    @cached_property
    def sessions(self) -> MonthlyTable:
        schema = (
            "sessionid string, fullvisitorid string, geonetwork_country string, "
            "date_aest date, date_key int"
        )
        return self.table("sessions", schema, "date_aest")

    def merge(self, batch: DataFrame) -> None:
        existing = self.sessions.on_days(self.sessions.touched_days(batch))
        incoming = batch.select(*SESSION_CONTENT_COLUMNS).distinct()
        join_condition = [
            incoming[name].eqNullSafe(existing[name])
            for name in SESSION_CONTENT_COLUMNS
        ]
        self.sessions.append(incoming.join(existing, join_condition, "left_anti"))

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_session_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the session stream and return the deduplicated rows."""
    return SessionDedup(spark, data_dir, folder).catch_up()
