"""Maintain visitor activity periods (spells), which late rows can extend or merge.

Distinct session counts are not additive, but step counts are. A step pairs a session's active day
with its previous active day (`since`). A spell has one session per entering step: a step whose
`since` is null or precedes the spell. Each spell stores its entering step counts, so it can be
extended or merged without rescanning its visits.
"""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    datediff,
    exists,
    explode,
    flatten,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from daybook.analytics.visitors import filter_valid_visits
from daybook.operators.expansion import union_tables
from daybook.sources.scratch import materialize
from daybook.streaming.job import StreamJob
from daybook.streaming.keyed_table import KeyedTable

# Maximum gap in days between consecutive visits in the same spell.
MAX_GAP_DAYS = 7
# Target number of a batch's sessions per task when merging spells, regardless of batch size.
SESSIONS_PER_TASK = 250_000

_SESSION_KEYS = ["fullvisitorid", "sessionid"]


def explode_session_days(sessions: DataFrame, sign: int) -> DataFrame:
    """Explode each session's sorted `days` into signed steps. Null session IDs get zero weight."""
    weight = when(isnotnull("sessionid"), sign).otherwise(0).alias("steps")
    session_days = sessions.select("*", posexplode("days").alias("place", "day"))
    previous_day = get("days", col("place") - 1).alias("since")
    return session_days.select("fullvisitorid", "day", previous_day, weight)


def merge_spells(spells: DataFrame, steps: DataFrame, num_partitions: int) -> DataFrame:
    """Merge signed steps into the stored spells and return the updated spells.

    Sorted rows take up many times their shuffle size, so `num_partitions` is set explicitly rather
    than left to adaptive query execution.
    """
    entering = array(struct("since", "steps")).alias("entering")
    one_day_spells = steps.select("fullvisitorid", array("day").alias("days"), entering)
    # Projecting the start and end dates as columns lets both windows share one sort.
    start, end = col("first"), col("last")
    visitor_window = Window.partitionBy("fullvisitorid").orderBy(start)
    max_previous_end = F.max(end).over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = isnull("reached") | (datediff(start, "reached") > MAX_GAP_DAYS)
    is_entering = (isnull("since") | (col("since") < col("first_day"))) & (
        col("steps") != 0
    )
    all_days = sort_array(array_distinct(flatten(collect_set("days")))).alias("days")
    all_entering = sort_array(collect_list(when(is_entering, struct("since", "steps"))))
    return (
        spells.unionByName(one_day_spells)
        .repartition(num_partitions, "fullvisitorid")
        .withColumns({"first": array_min("days"), "last": array_max("days")})
        .withColumn("reached", max_previous_end)
        .withColumn(
            "first_day", F.max(when(is_spell_start, start)).over(visitor_window)
        )
        .select("fullvisitorid", "first_day", "days", inline_outer("entering"))
        .groupBy("fullvisitorid", "first_day", "since")
        .agg(all_days, F.sum("steps").alias("steps"))
        .groupBy("fullvisitorid", "first_day")
        .agg(all_days, all_entering.alias("entering"))
    )


class VisitorSpells(StreamJob):
    """Updates the spells within a week of any day whose steps are affected by a batch."""

    name = "visitor_spells"
    source_table = "web_sessions"

    @cached_property
    def sessions(self) -> KeyedTable:
        schema = "fullvisitorid string, sessionid string, days array<date>"
        return self.keyed_table("sessions", schema, _SESSION_KEYS)

    @cached_property
    def spells(self) -> KeyedTable:
        entering_type = "array<struct<since: date, steps: bigint>>"
        schema = f"fullvisitorid string, days array<date>, entering {entering_type}"
        return self.keyed_table("spells", schema, ["fullvisitorid"])

    def merge(self, batch: DataFrame) -> None:
        incoming = filter_valid_visits(batch).select(*_SESSION_KEYS, "date_aest")
        existing = self.sessions.with_keys_of(incoming)
        visits = incoming.union(existing.select(*_SESSION_KEYS, explode("days")))
        updated = visits.groupBy(_SESSION_KEYS).agg(
            sort_array(collect_set("date_aest")).alias("days")
        )
        updated = materialize(updated, "sessions")
        steps = union_tables(
            [explode_session_days(updated, 1), explode_session_days(existing, -1)]
        )
        steps = steps.groupBy("fullvisitorid", "day", "since").agg(
            F.sum("steps").alias("steps")
        )

        bounds = array_min("days") - MAX_GAP_DAYS, array_max("days") + MAX_GAP_DAYS
        affected_days = steps.groupBy("fullvisitorid").agg(
            collect_set("day").alias("touched")
        )
        affected_spells = self.spells.matching(
            affected_days, exists("touched", lambda day: day.between(*bounds))
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, ceil(updated.count() / SESSIONS_PER_TASK))
        # Write spells first: a replay can only recompute them from the pre-batch session state.
        self.spells.swap(
            affected_spells, merge_spells(affected_spells, steps, num_partitions)
        )
        self.sessions.swap(existing, updated.filter(isnotnull("sessionid")))

    def result(self) -> DataFrame:
        session_count = aggregate(
            "entering.steps", lit(0).cast("long"), lambda acc, x: acc + x
        )
        return self.spells.read().select(
            "fullvisitorid",
            array_min("days").alias("first_day"),
            array_max("days").alias("last_day"),
            size("days").cast("long").alias("active_days"),
            session_count.alias("sessions"),
        )


def stream_visitor_spells(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build each visitor's activity spells from the session stream, split at gaps over a week."""
    return VisitorSpells(spark, data_dir, folder).catch_up()
