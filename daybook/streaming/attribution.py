"""Join the signup stream to the session channel stream for attribution.

A watermark would drop rows whose files arrive out of load order. Instead, both sides are stored in
tables partitioned by load time, and each batch is joined only to rows with a nearby load time.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from daybook.functions.dates import day_of
from daybook.operators.expansion import repeat_rows, union_tables
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.sources.schemas import CHANNEL_LABELS, SCHEMAS
from daybook.sources.scratch import materialize
from daybook.streaming.job import StreamJob
from daybook.streaming.monthly_table import MonthlyTable

# Maximum load time difference between a signup and a matching channel row.
MAX_DISTANCE = timedelta(hours=48)
# The join key includes a load time bucket, which spreads out one session ID's rows in a backlog.
TIME_BUCKET_DAYS = 16

_SIGNUP_COLUMNS = SCHEMAS["signups"].names
_OUTPUT_COLUMNS = ["user_id", "sessionid", "signup_day", *CHANNEL_LABELS, "matched"]


def _time_bucket(offset_days: int = 0) -> Column:
    return floor((unix_date(day_of("loaded_at")) + offset_days) / TIME_BUCKET_DAYS)


def compute_attribution_changes(
    signups: DataFrame, channel_rows: DataFrame
) -> DataFrame:
    """Return the attribution changes caused by `is_new` rows; negative `copies` are retractions.

    Both inputs are distinct rows with their counts in `copies`. Each existing signup needs all
    existing channel rows in its join window, to determine whether it was emitted as unmatched.
    """
    bucket_range = sequence(
        *(_time_bucket(direction * MAX_DISTANCE.days) for direction in (-1, 1))
    )
    channel_struct = struct(*CHANNEL_LABELS, "loaded_at", "copies", "is_new").alias(
        "offer"
    )
    candidates = channel_rows.select(
        "sessionid", explode(bucket_range).alias("stretch"), channel_struct
    )
    bucketed_signups = signups.withColumn("stretch", _time_bucket())
    keys = ["sessionid", "stretch"]
    loaded_at = col("loaded_at")
    in_window = col("offer.loaded_at").between(
        loaded_at - MAX_DISTANCE, loaded_at + MAX_DISTANCE
    )
    pairs = salted_join(
        bucketed_signups,
        candidates,
        keys,
        "inner",
        find_hot_keys(bucketed_signups, keys),
    ).filter(in_window)
    pairs = materialize(pairs.drop("stretch"), "pairs")

    copies = (col("copies") * col("offer.copies")).alias("copies")
    labels = (f"offer.{label}" for label in CHANNEL_LABELS)
    matches = pairs.filter("is_new OR offer.is_new").select(
        *_SIGNUP_COLUMNS, *labels, copies
    )
    # Emit a new signup with no match as unmatched, and retract that row on its first match.
    is_changed = when(col("is_new"), isnull("all_new")).otherwise(col("all_new"))
    sign = when(col("is_new"), 1).otherwise(-1)
    unmatched = (
        union_tables([signups, pairs])
        .groupBy(*signups.columns)
        .agg(bool_and("offer.is_new").alias("all_new"))
        .filter(is_changed)
        .select(
            *_SIGNUP_COLUMNS,
            (sign * col("copies")).alias("copies"),
            lit(False).alias("matched"),
        )
    )
    changes = union_tables([matches.withColumn("matched", lit(True)), unmatched])
    return changes.withColumn("signup_day", day_of("signup_date"))


class SignupAttribution(StreamJob):
    """Emits each signup immediately, as unmatched if needed, and corrects it on a late match."""

    name = "signup_attribution"
    source_table = "signups"

    @cached_property
    def signups(self) -> MonthlyTable:
        return self._by_load_day("signups", SCHEMAS["signups"].toDDL())

    @cached_property
    def channel_rows(self) -> MonthlyTable:
        return self._by_load_day("channel_rows", SCHEMAS["session_channels"].toDDL())

    @cached_property
    def attributions(self) -> MonthlyTable:
        schema = (
            "user_id bigint, sessionid string, signup_day date, channel string, "
            "sub_channel string, channel_detail string, matched boolean, loaded_at timestamp_ntz"
        )
        return self._by_load_day("attributions", schema)

    def arrivals(self) -> DataFrame:
        return union_tables(
            self.read_stream(table).withColumn("is_signup", lit(table == "signups"))
            for table in ("signups", "session_channels")
        )

    def merge(self, batch: DataFrame) -> None:
        valid_rows = batch.filter(col("is_signup") | isnotnull("sessionid"))
        row_counts = valid_rows.groupBy(batch.columns).agg(count("*").alias("copies"))
        incoming = materialize(row_counts, "batch")
        signups = incoming.filter("is_signup")
        channel_rows = incoming.filter("NOT is_signup")
        window_days = MAX_DISTANCE.days
        changes = compute_attribution_changes(
            self._with_stored(signups, self.signups, channel_rows, window_days),
            self._with_stored(
                channel_rows, self.channel_rows, incoming, 2 * window_days
            ),
        )
        # Write changes first: a replay can only recompute them from state that excludes this batch.
        self.attributions.append(changes)
        self.signups.append(signups)
        self.channel_rows.append(channel_rows)

    def result(self) -> DataFrame:
        row_counts = (
            self.attributions.read()
            .groupBy(_OUTPUT_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        return repeat_rows(
            row_counts.filter("copies > 0"), "copies", _OUTPUT_COLUMNS
        ).select(_OUTPUT_COLUMNS)

    def _by_load_day(self, name: str, schema: str) -> MonthlyTable:
        return self.table(name, f"{schema}, copies bigint", day_of("loaded_at"))

    @staticmethod
    def _with_stored(
        incoming: DataFrame, table: MonthlyTable, reference: DataFrame, window_days: int
    ) -> DataFrame:
        """Union incoming rows with stored rows loaded within `window_days` of a `reference` row."""
        stored = table.on_days(table.touched_days(reference, window_days))
        incoming = incoming.select(*stored.columns, lit(True).alias("is_new"))
        if table.is_new():
            return incoming
        existing = stored.groupBy(stored.drop("copies").columns).agg(
            F.sum("copies").alias("copies")
        )
        return incoming.unionByName(existing.withColumn("is_new", lit(False)))


def stream_signup_attribution(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each signup with its session's channel rows loaded within two days of it."""
    return SignupAttribution(spark, data_dir, folder).catch_up()
