"""Tests for persisted job output, including failure recovery and idempotent reruns."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest

from daybook.definitions import render_sql_definition
from daybook.jobs.backfill import DEFAULT_RUN_DAYS, backfill_snapshots
from daybook.jobs.publish import StoredReport, daily_report_publish, publish_report
from daybook.jobs.refresh import refresh_report, find_stale_traffic_days
from daybook.jobs.session_load import load_sessions
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.sources import versioned
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    FREE_COUPON,
    HALF_COUPON,
    channel_row,
    day,
    make_transaction,
    make_subscription,
    session,
    make_signup,
)
from tests.scale import measured
from tests.stopping import stopped_at_commit

WEEK_BEFORE = date(2021, 7, 25)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return Warehouse.open(spark, awkward_dir)


@pytest.fixture
def busy_warehouse(spark, tables):
    """Return a warehouse with many sessions that aggregate to only a few report rows."""
    dt, ids = "2020-06-01", range(1000)
    data_dir = tables(
        web_sessions=[session(f"s{n}", dt, f"v{n}") for n in ids],
        session_channels=[channel_row(f"s{n}", loaded=dt) for n in ids],
        signups=[make_signup(n, f"s{n}", dt) for n in ids],
    )
    return Warehouse.open(spark, data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def assert_stored(spark, awkward_dir, folder):
    def assert_matches_sql(definition_name, run_day):
        expected = run_sql(awkward_dir, render_sql_definition(definition_name, run_day))
        assert_same_rows(StoredReport(spark, folder).read(), expected)

    return assert_matches_sql


def test_publish_replaces_report_atomically(warehouse, folder, assert_stored):
    publish_report(warehouse, folder, WEEK_BEFORE)
    with stopped_at_commit("commits"):
        publish_report(warehouse, folder, PINNED_RUN_DAY)
    assert_stored("daily_report", WEEK_BEFORE)
    report = publish_report(warehouse, folder, PINNED_RUN_DAY)
    assert_stored("daily_report", PINNED_RUN_DAY)
    partitions = {Path(path).parent.name for path in report.live_paths()}
    assert partitions == {"period=Current Year", "period=Last Year"}

    latest_commit = json.loads(
        max(Path(folder, "commits").glob("[0-9]*.json")).read_text()
    )
    files = [f"{folder}/data/{name}/*.parquet" for name in latest_commit["folders"]]
    counts_by_date = (
        duckdb.read_parquet(files).aggregate("last_date, count(*)").fetchall()
    )
    assert counts_by_date == [(date(2021, 7, 31), report.read().count())]


def test_two_day_publish_keeps_only_latest_version_on_disk(spark, warehouse, folder):
    daily_report_publish(spark, warehouse, folder=folder)
    last_dates = (
        spark.read.parquet(f"{folder}/data").select("last_date").distinct().collect()
    )
    assert last_dates == [(date(2021, 7, 31),)]


def test_two_day_publish_does_not_reshuffle_sessions(spark, busy_warehouse, folder):
    with measured(spark) as one_day_metrics:
        publish_report(busy_warehouse, f"{folder}/one", PINNED_RUN_DAY)
    with measured(spark) as two_day_metrics:
        daily_report_publish(spark, busy_warehouse, folder=f"{folder}/two")
    assert two_day_metrics.rows_shuffled < 1.1 * one_day_metrics.rows_shuffled


def test_run_expires_only_its_own_superseded_writes(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder)
    other_run_dir = Path(folder, "data", "write=00000000-earlier")
    other_run_dir.mkdir(parents=True)
    table.replace(spark.range(1))
    old_version_df = table.read()
    table.replace(spark.range(2))
    assert old_version_df.count() == 1
    monkeypatch.setattr(versioned, "GRACE", timedelta(0))
    for size in range(10):
        table.replace(spark.range(size))
    assert set(other_run_dir.parent.iterdir()) == {
        other_run_dir,
        *map(Path, table.live_paths()),
    }


def test_refresh_scans_sessions_twice_and_keeps_unchanged_months(spark, tables, folder):
    unchanged = [session(f"s{n}", "2019-01-01") for n in range(5000)]
    data_dir = tables(
        web_sessions=[*unchanged, session("late", "2019-02-02", loaded="2021-07-30")]
    )
    warehouse = Warehouse.open(spark, data_dir)
    report = publish_report(warehouse.loaded_before(WEEK_BEFORE), folder, WEEK_BEFORE)
    paths_before = report.live_paths()
    with measured(spark) as metrics:
        refresh_report(warehouse, folder, PINNED_RUN_DAY)
    assert metrics.rows_read // len(unchanged) == 2
    assert len(paths_before) == 2 and set(paths_before) < set(report.live_paths())
    report.expose("refreshed_report")
    for report_df in (report.read(), spark.table("refreshed_report")):
        assert_same_rows(
            report_df, run_sql(data_dir, render_sql_definition("daily_report"))
        )


def test_refresh_is_atomic_and_idempotent(warehouse, folder, assert_stored):
    publish_report(warehouse.loaded_before(WEEK_BEFORE), folder, WEEK_BEFORE)
    with stopped_at_commit("commits"):
        refresh_report(warehouse, folder, PINNED_RUN_DAY)
    assert_stored("report_snapshot", WEEK_BEFORE)
    changes_df = refresh_report(warehouse, folder, PINNED_RUN_DAY)
    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_stored("daily_report", PINNED_RUN_DAY)
    assert refresh_report(warehouse, folder, PINNED_RUN_DAY).collect() == []
    assert_stored("daily_report", PINNED_RUN_DAY)


@pytest.mark.parametrize(
    ("earlier", "later"),
    [
        ("2020-08-26", "2020-08-27"),
        ("2020-12-31", "2021-01-01"),
        ("2021-03-01", "2021-02-01"),
    ],
    ids=["leap day enters", "new year", "back in time"],
)
def test_incremental_refresh_matches_full_rebuild(
    warehouse, folder, assert_stored, earlier, later
):
    publish_report(warehouse.loaded_before(day(earlier)), folder, day(earlier))
    refresh_report(warehouse.loaded_before(day(later)), folder, day(later))
    assert_stored("report_snapshot", day(later))


def test_historical_days_are_stale_only_when_affected_by_late_rows(spark, tables):
    late_load_date = "2021-07-30"
    data_dir = tables(
        web_sessions=[
            session("quiet", "2019-01-01"),
            session("late", "2019-02-02", loaded=late_load_date),
            session("relabelled", "2019-03-03"),
        ],
        session_channels=[channel_row("relabelled", loaded=late_load_date)],
        signups=[
            make_signup(1, "quiet", "2019-04-04"),
            make_signup(2, "late", "2019-05-05"),
            make_signup(3, "relabelled", "2019-06-06"),
            make_signup(4, None, "2020-02-29", loaded=late_load_date),
        ],
    )
    calendars = ReportCalendar(WEEK_BEFORE), ReportCalendar(PINNED_RUN_DAY)
    stale_days = find_stale_traffic_days(Warehouse.open(spark, data_dir), *calendars)
    expected = [
        "2019-02-02",
        "2019-03-03",
        "2019-05-05",
        "2019-06-06",
        "2020-02-28",
        "2020-02-29",
    ]
    assert [str(dt) for dt in stale_days if dt.year < 2021] == expected


def test_resumed_backfill_keeps_completed_snapshots(
    spark, awkward_dir, warehouse, folder
):
    completed_day = date(2020, 12, 31)
    failed_day = date(2021, 1, 1)
    with stopped_at_commit(f"run_day={failed_day}"):
        backfill_snapshots(warehouse, folder, [completed_day, failed_day])
    completed_report = StoredReport(spark, f"{folder}/run_day={completed_day}")
    paths_before = completed_report.live_paths()
    snapshots = backfill_snapshots(warehouse, folder, [failed_day, completed_day])
    assert paths_before and completed_report.live_paths() == paths_before
    for run_day in (completed_day, failed_day):
        snapshot = snapshots.filter(snapshots.run_day == run_day).drop("run_day")
        assert_same_rows(
            snapshot,
            run_sql(awkward_dir, render_sql_definition("report_snapshot", run_day)),
        )


def test_backfill_does_not_reshuffle_sessions_per_snapshot(
    spark, busy_warehouse, folder
):
    with measured(spark) as one_day_metrics:
        backfill_snapshots(busy_warehouse, f"{folder}/one", [PINNED_RUN_DAY])
    with measured(spark) as three_day_metrics:
        backfill_snapshots(busy_warehouse, f"{folder}/three", DEFAULT_RUN_DAYS)
    assert three_day_metrics.rows_shuffled < 1.1 * one_day_metrics.rows_shuffled


def test_backfilled_snapshots_are_point_in_time_correct(
    spark, tables, folder, as_if_large
):
    """Sessions, channels, signups and an earlier invoice all arrive between the run days."""
    dt = "2020-02-29"
    load_dates = ["2020-02-29", "2020-08-26", "2020-08-27"]
    data_dir = tables(
        web_sessions=[
            session("a", dt),
            session("b", "2020-02-28"),
            session("old", "2017-05-05"),
            session(None, dt, "v2", loaded=load_dates[1]),
            *(
                session("late", dt, country=f"land {ts}", loaded=ts)
                for ts in load_dates[1:]
            ),
        ],
        session_channels=[
            *(
                channel_row("a", name, loaded=ts)
                for name in ("Email", None)
                for ts in load_dates[1:]
            ),
            channel_row("late", loaded=load_dates[2]),
        ],
        signups=[
            make_signup(1, session_id, dt, ts)
            for session_id in ("a", "late", None)
            for ts in load_dates
        ],
        subscriptions=[make_subscription(1, dt, "2020-08-26", paid=dt, recurring="r")],
        subscription_transactions=[
            make_transaction(1, HALF_COUPON, 20200401, load_dates[1]),
            make_transaction(1, FREE_COUPON, 20200301, load_dates[2]),
        ],
    )
    run_days = [
        day("2020-08-26"),
        day("2020-08-27"),
        day("2021-01-01"),
        day("2023-01-01"),
    ]
    snapshots = backfill_snapshots(Warehouse.open(spark, data_dir), folder, run_days)
    for run_day in run_days:
        snapshot = snapshots.filter(snapshots.run_day == run_day).drop("run_day")
        assert_same_rows(
            snapshot,
            run_sql(data_dir, render_sql_definition("report_snapshot", run_day)),
        )


def test_raw_sessions_are_stored_exactly_once_and_unchanged(
    warehouse, folder, as_if_large
):
    load_sessions(warehouse, folder)
    with stopped_at_commit("commits"):
        load_sessions(warehouse, folder)
    stored = load_sessions(warehouse, folder)
    raw_df = warehouse.web_sessions
    combined_df = (
        stored.accepted()
        .select(*raw_df.columns)
        .union(stored.quarantine().select(*raw_df.columns))
    )
    assert_same_rows(combined_df, raw_df)


def test_session_deduplication_keeps_earliest_loaded_row(spark, tables, folder):
    duplicates = [
        session("s", loaded=f"2021-03-0{load_day}") for load_day in (3, 2, 2, 4)
    ]
    stored = load_sessions(
        Warehouse.open(spark, tables(web_sessions=duplicates)), folder
    )
    assert [row.loaded_at.day for row in stored.accepted().collect()] == [2]
    assert sorted(row.loaded_at.day for row in stored.quarantine().collect()) == [
        2,
        3,
        4,
    ]
