"""Exact daily distinct counts that tolerate late and duplicate rows."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, hour, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import day_of, add_one_year
from daybook.operators.expansion import fan_out
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.streaming.job import StreamJob
from daybook.streaming.keyed_table import KeyedTable
from daybook.streaming.monthly_table import MonthlyTable


class DistinctCounts(StreamJob):
    """Stores the IDs seen per grouping key and recomputes counts for the days a batch affects."""

    # Name-to-type mappings for the grouping keys (including `calendar_date`) and each measure's ID.
    keys: dict[str, str]
    measures: dict[str, str]

    @abstractmethod
    def sightings_in(self, batch: DataFrame) -> DataFrame:
        """Return the key columns and one column per measure holding the ID to count, or null."""

    @cached_property
    def sightings(self) -> MonthlyTable:
        return self._daily_table("sightings", self.measures)

    @cached_property
    def counts(self) -> MonthlyTable:
        return self._daily_table("counts", dict.fromkeys(self.measures, "bigint"))

    def merge(self, batch: DataFrame) -> None:
        incoming = self.sightings_in(batch)
        self.sightings.append(incoming.select(*self.keys, *self.measures).distinct())
        affected_days = self.counts.touched_days(incoming)
        count_exprs = (count_distinct(name).alias(name) for name in self.measures)
        updated_counts = (
            self.sightings.on_days(affected_days).groupBy(*self.keys).agg(*count_exprs)
        )
        self.counts.swap(self.counts.on_days(affected_days), updated_counts)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _daily_table(self, name: str, value_types: dict[str, str]) -> MonthlyTable:
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in (self.keys | value_types).items()
        )
        return self.table(name, schema, "calendar_date")


class SessionChannels(StreamJob):
    """Reduces wide channel rows to the distinct channels per session, reading each file once."""

    name = "session_channels"
    source_table = "session_channels"

    @cached_property
    def channels(self) -> KeyedTable:
        return self.keyed_table(
            "channels", "sessionid string, channel string", ["sessionid"]
        )

    def merge(self, batch: DataFrame) -> None:
        incoming = batch.filter(isnotnull("sessionid")).select("sessionid", "channel")
        existing = self.channels.with_keys_of(incoming)
        self.channels.swap(existing, incoming.union(existing).distinct())

    def result(self) -> DataFrame:
        return self.channels.read()


class DailySessions(DistinctCounts):
    """Counts distinct sessions and visitors per day, channel and country.

    Session channels are loaded when the stream starts and are not refreshed while it runs.
    """

    name = "daily_sessions"
    source_table = "web_sessions"
    keys = {
        "calendar_date": "date",
        "channel": "string",
        "geonetwork_country": "string",
    }
    measures = {"sessions": "string", "visitors": "string"}

    @cached_property
    def attributing(self) -> SessionChannels:
        return SessionChannels(
            self.spark, self.data_dir, f"{self.folder}/session_channels"
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        self.attributing.drain()
        return super().start(every)

    def sightings_in(self, batch: DataFrame) -> DataFrame:
        dated_sessions = batch.filter(isnotnull("date_aest"))
        channels = self.attributing.channels.with_keys_of(dated_sessions)
        hot_keys = find_hot_keys(batch, "sessionid")
        return salted_join(
            dated_sessions, channels, "sessionid", "left", hot_keys
        ).withColumnsRenamed(
            {
                "date_aest": "calendar_date",
                "sessionid": "sessions",
                "fullvisitorid": "visitors",
            }
        )


class HourlySignups(DistinctCounts):
    """Counts distinct signed-up users per wall-clock hour and for the same hour a year earlier."""

    name = "signups_yoy"
    source_table = "signups"
    keys = {"calendar_date": "date", "hour_of_day": "int"}
    measures = {"signups": "bigint", "signups_ly": "bigint"}

    def sightings_in(self, batch: DataFrame) -> DataFrame:
        day = day_of("signup_date")
        user_id = col("user_id")
        null_id = lit(None).cast("long")
        has_date = day.isNotNull()
        projections = [
            (
                has_date,
                {"calendar_date": day, "signups": user_id, "signups_ly": null_id},
            ),
            (
                has_date,
                {
                    "calendar_date": add_one_year(day),
                    "signups": null_id,
                    "signups_ly": user_id,
                },
            ),
        ]
        return fan_out(batch, projections).withColumn(
            "hour_of_day", hour("signup_date")
        )


def stream_daily_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count distinct sessions and visitors per day, channel and country from the session stream."""
    return DailySessions(spark, data_dir, folder).catch_up()


def stream_signups_yoy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count distinct users in the signup stream per hour and for the same hour a year earlier."""
    return HourlySignups(spark, data_dir, folder).catch_up()
