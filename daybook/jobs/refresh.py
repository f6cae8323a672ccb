"""Incrementally refresh a stored daily report without recomputing years of traffic.

The traffic tables are append-only and record each row's load time, so only the days affected by
new or late-arriving rows are recomputed, however old they are. Subscription records are updated
in place with no change tracking, so their much smaller part of the report is always rebuilt. Only
the monthly partitions that contain changed rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from daybook.functions.dates import day_of
from daybook.jobs.publish import StoredReport, publish_report, report_month
from daybook.operators.expansion import union_tables
from daybook.operators.skew import join_lookup
from daybook.plans.daily import report_rows
from daybook.plans.layout import (
    DAILY_MEASURES,
    DELTA_MEASURES,
    LAST_YEAR,
    LAST_YEAR_SUFFIX,
    REPORT_KEYS,
)
from daybook.plans.sessions import (
    restrict_channels_to_sessions,
    is_tracked,
    filter_by_sessions,
)
from daybook.report_calendar import ONE_DAY, PINNED_RUN_DAY, DayRange, ReportCalendar
from daybook.sources.scratch import materialize, create_scratch_folder
from daybook.sources.warehouse import Source, Warehouse, loaded_since


def find_stale_traffic_days(
    warehouse: Warehouse, prev_calendar: ReportCalendar, calendar: ReportCalendar
) -> list[date]:
    """Return the event days whose traffic may differ between two run days in the same year.

    Looks back to the day before the previous run, in case a load was still in progress then.
    """
    is_new = loaded_since(prev_calendar.last_date)
    is_unprocessed = is_tracked(calendar) & (is_new | ~is_tracked(prev_calendar))
    relabelled_ids = warehouse.session_channels.filter(is_new).select("sessionid")
    sessions = _filter_sessions(warehouse, is_unprocessed, relabelled_ids)
    affected_ids = relabelled_ids.union(sessions.select("sessionid"))
    signup_day = day_of("signup_date").alias("day")
    events = union_tables(
        [
            sessions.select(col("date_aest").alias("day")),
            warehouse.signups.filter(is_new).select(signup_day),
            filter_by_sessions(warehouse, "signups", affected_ids).select(signup_day),
        ]
    )
    event_days = events.filter(col("day") >= calendar.current.first).distinct()
    stale_days = {row.day for row in event_days.collect()}
    stale_days.update(DayRange(prev_calendar.run_day, calendar.last_date).days())
    stale_days.update(
        DayRange(prev_calendar.last_year.last + ONE_DAY, calendar.last_year.last).days()
    )
    for leap_day in calendar.last_year.leap_days():
        colliding_days = {leap_day - ONE_DAY, leap_day}
        if stale_days & colliding_days:
            stale_days |= colliding_days
    return sorted(stale_days)


def _filter_sessions(
    warehouse: Warehouse, condition: Column, include_ids: DataFrame
) -> DataFrame:
    """Return sessions that match `condition` or have an id in `include_ids`, in a single scan."""
    ids = materialize(
        include_ids.select("sessionid", lit(True).alias("is_named")).distinct(), "ids"
    )
    flagged = join_lookup(warehouse.web_sessions, ids, "sessionid", "left")
    return materialize(
        flagged.filter(condition | col("is_named")).drop("is_named"), "sessions"
    )


def _needs_recompute(stale_days: Sequence[date]) -> Column:
    """Return a predicate matching all subscription rows and the traffic rows for `stale_days`."""
    month_offset = when(col("period") == LAST_YEAR, 12).otherwise(0)
    event_day = add_months("calendar_date", -month_offset)
    return isnotnull("has_paying_subscription") | event_day.isin(stale_days)


def _recompute_rows(
    warehouse: Warehouse, calendar: ReportCalendar, stale_days: Sequence[date]
) -> DataFrame:
    """Rebuild the report rows that match `_needs_recompute` from the source tables."""

    def is_stale(day: Column) -> Column:
        return day.isin(stale_days)

    signups = warehouse.signups.filter(is_stale(day_of("signup_date")))
    sessions = _filter_sessions(warehouse, is_stale(col("date_aest")), signups)
    filtered_warehouse = restrict_channels_to_sessions(
        warehouse, union_tables([sessions, signups])
    ).narrowed(web_sessions=sessions)
    return report_rows(filtered_warehouse, calendar, is_stale)


def diff_reports(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Return the keys inserted, updated or deleted between two reports, with measure deltas."""

    def pack_report(report: DataFrame, side: str) -> DataFrame:
        # Struct comparison is null-safe: null equals null and differs from 0.
        key = struct(*REPORT_KEYS)
        measures = struct(*DAILY_MEASURES)
        return report.select(key.alias("key"), measures.alias(side))

    def sum_periods(side: str, measure: str) -> Column:
        row = col(side)
        return coalesce(row[measure] + row[measure + LAST_YEAR_SUFFIX], lit(0))

    change_type = when(isnull("old"), "insert").when(isnull("new"), "delete")
    return (
        pack_report(old_report, "old")
        .join(pack_report(new_report, "new"), "key", "full")
        .filter(~equal_null("old", "new"))
        .select(
            "key.*",
            change_type.otherwise("update").alias("change_type"),
            *(
                (sum_periods("new", measure) - sum_periods("old", measure)).alias(
                    f"{measure}_delta"
                )
                for measure in DELTA_MEASURES
            ),
        )
    )


def refresh_report(
    warehouse: Warehouse, folder: str, run_day: date | None = None
) -> DataFrame:
    """Refresh the report in `folder` to a run day (default: today) and return the changes.

    The result matches a full rebuild and is committed atomically, so the job is idempotent and safe
    to restart. A new year or an earlier run day shifts every window and triggers a full rebuild.
    """
    table = StoredReport(warehouse.check().spark, folder)
    old_report = table.read()
    prev_calendar = table.calendar()
    calendar = ReportCalendar.on(run_day)
    if calendar.new_year(0) <= prev_calendar.run_day <= calendar.run_day:
        stale_days = find_stale_traffic_days(warehouse, prev_calendar, calendar)
        recomputed = _recompute_rows(warehouse, calendar, stale_days)
        is_stale = _needs_recompute(stale_days)
    else:
        recomputed = report_rows(warehouse, calendar)
        is_stale = lit(True)
    recomputed = materialize(recomputed, "recounted")
    changes = materialize(
        diff_reports(old_report.filter(is_stale), recomputed), "changes"
    )
    changed_partitions = [
        tuple(row)
        for row in changes.select("period", report_month()).distinct().collect()
    ]
    in_changed_partition = concat("period", report_month()).isin(
        [f"{period}{month}" for period, month in changed_partitions]
    )
    merged = recomputed.filter(in_changed_partition).unionByName(
        table.read(changed_partitions).filter(~is_stale)
    )
    table.store(merged, calendar, changed_partitions)
    return changes


def daily_report_refresh(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Refresh the stored report with new and late-arriving data and return the changed rows.

    If the folder has no report, it is first seeded with a snapshot as of one week earlier.
    """
    warehouse = Warehouse.open(spark, source)
    folder = folder or create_scratch_folder(spark, "report")
    if not StoredReport(spark, folder).exists():
        week_before = run_day - timedelta(weeks=1)
        publish_report(warehouse.loaded_before(week_before), folder, week_before)
    return refresh_report(warehouse, folder, run_day)
