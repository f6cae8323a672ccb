"""Test that streaming output is independent of batch boundaries, late arrivals and restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime
from pathlib import Path

import pytest

from daybook.catalog import STREAMS
from daybook.definitions import render_sql_definition
from daybook.streaming import batch_log
from daybook.streaming.keyed_table import KeyedTable
from daybook.streaming.monthly_table import MonthlyTable
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    FREE_COUPON,
    HALF_COUPON,
    append_source_file,
    channel_row,
    day,
    make_transaction,
    make_subscription,
    session,
    make_signup,
)
from tests.stopping import stopped_at_commit

# Maps each merge-based stream to the table it commits last in a micro-batch.
LAST_COMMITTED_TABLES = {
    "session_dedup": "sessions",
    "daily_sessions": "counts",
    "signups_yoy": "counts",
    "first_coupon_upsert": "first_coupons",
    "terminations": "deciding_records",
    "visitor_spells": "sessions",
}


@pytest.fixture
def resume(spark, tmp_path):
    """Return a job factory that reuses one output directory to simulate restarts."""
    output_dir = str(tmp_path / "out")
    return lambda name, data_dir, **options: STREAMS[name](
        spark, data_dir, output_dir, **options
    )


@pytest.mark.parametrize("name", LAST_COMMITTED_TABLES)
def test_stream_matches_batch_result_after_out_of_order_data_failure_and_replay(
    tables, resume, name
):
    rows_by_table = generate_edge_case_tables()
    source_table = STREAMS[name].source_table
    first_batch, *later_batches = (
        rows_by_table[source_table][offset::3] for offset in range(3)
    )
    data_dir = tables(**rows_by_table | {source_table: first_batch})
    resume(name, data_dir).catch_up()
    for batch in later_batches:
        append_source_file(data_dir, source_table, batch)
    with stopped_at_commit(f"/{LAST_COMMITTED_TABLES[name]}/commits"):
        resume(name, data_dir, files_per_batch=1).catch_up()

    job = resume(name, data_dir, files_per_batch=1)
    expected = run_sql(data_dir, render_sql_definition(f"stream_{name}"))
    assert_same_rows(job.catch_up(), expected)
    job.merge(job.warehouse().table(source_table))
    assert_same_rows(job.result(), expected)


def test_late_arriving_earlier_invoice_replaces_first_coupon(
    tables, resume, as_if_large
):
    data_dir = tables(
        subscription_transactions=[make_transaction(1, HALF_COUPON, 20210401)]
    )
    resume("first_coupon_upsert", data_dir).catch_up()
    append_source_file(
        data_dir,
        "subscription_transactions",
        [make_transaction(1, FREE_COUPON, 20190101)],
    )
    updated_df = resume("first_coupon_upsert", data_dir).catch_up()
    assert updated_df.collect() == [(1, FREE_COUPON, 20190101, "full free")]


def test_newer_subscription_retracts_termination(tables, resume, as_if_large):
    data_dir = tables(
        subscriptions=[make_subscription(1, "2021-01-01", "2021-02-01", recurring="r")]
    )
    assert resume("terminations", data_dir).catch_up().collect() == [
        (day("2021-02-01"), "other", 1)
    ]
    append_source_file(
        data_dir, "subscriptions", [make_subscription(2, "2021-05-01", recurring="r")]
    )
    assert resume("terminations", data_dir).catch_up().collect() == []


def test_late_row_merges_activity_periods_and_counts_shared_session_once(
    tables, resume, as_if_large
):
    data_dir = tables(
        web_sessions=[session("a", "2021-02-22"), session("a", "2021-03-08")] * 20
    )
    assert resume("visitor_spells", data_dir).catch_up().count() == 2
    append_source_file(data_dir, "web_sessions", [session("b", "2021-03-01")])
    merged_period = ("v1", day("2021-02-22"), day("2021-03-08"), 3, 2)
    assert resume("visitor_spells", data_dir).catch_up().collect() == [merged_period]


def test_processing_time_trigger_keeps_table_up_to_date(tables, resume):
    data_dir = tables(web_sessions=[session("a")])
    job = resume("session_dedup", data_dir)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_source_file(
            data_dir, "web_sessions", [session("a", loaded="2021-07-01"), session("b")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.sessionid for row in job.result().collect()) == ["a", "b"]


def test_old_file_is_processed_and_scratch_tables_are_cleaned_up(spark, tables, resume):
    data_dir = tables(
        subscription_transactions=[make_transaction(1, HALF_COUPON, 20210401)]
    )
    resume("first_coupon_upsert", data_dir).catch_up()
    one_year_ago = time.time() - 365 * 24 * 3600
    late_file = append_source_file(
        data_dir,
        "subscription_transactions",
        [make_transaction(2, HALF_COUPON, 20210401)],
    )
    os.utime(late_file, (one_year_ago, one_year_ago))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.iterdir())
    assert resume("first_coupon_upsert", data_dir).catch_up().count() == 2
    assert set(scratch_dir.iterdir()) == initial_paths


def test_signups_join_channel_rows_across_batches_and_restarts(
    tables, resume, as_if_large
):
    rows_by_table = generate_edge_case_tables()
    data_dir = tables()
    batch_boundaries = [
        datetime.min,
        datetime(2021, 2, 2),
        datetime(2021, 3, 14, 3),
        datetime.max,
    ]
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        for source_table in ("signups", "session_channels"):
            append_source_file(
                data_dir,
                source_table,
                [row for row in rows_by_table[source_table] if start <= row[-1] < end],
            )
        result_df = resume("signup_attribution", data_dir).catch_up()
        assert_same_rows(
            result_df,
            run_sql(data_dir, render_sql_definition("stream_signup_attribution")),
        )
    assert (
        resume("signup_attribution", data_dir).result().filter("NOT matched").count()
        > 0
    )


def test_hot_key_in_both_streams_does_not_drop_or_duplicate_rows(
    tables, resume, as_if_large
):
    data_dir = tables(signups=[make_signup(99, "hot", "2020-01-01")])
    for channel in ("Email", "Social"):
        append_source_file(
            data_dir, "signups", [make_signup(i % 4, "hot") for i in range(10)]
        )
        append_source_file(
            data_dir, "session_channels", [channel_row("hot", channel)] * 10
        )
    resume("signup_attribution", data_dir).catch_up()
    append_source_file(data_dir, "signups", [make_signup(100, "hot")])
    expected = run_sql(data_dir, render_sql_definition("stream_signup_attribution"))
    assert_same_rows(resume("signup_attribution", data_dir).catch_up(), expected)


def test_attribution_window_uses_48_wall_clock_hours_across_dst(tables, resume):
    """Daylight saving time starts on 14 March in the Spark session time zone."""
    data_dir = tables(
        signups=[make_signup(1, "s", loaded="2021-03-13 12:00")],
        session_channels=[
            channel_row("s", "too early", loaded="2021-03-11 11:59:59"),
            channel_row("s", "earliest", loaded="2021-03-11 12:00"),
            channel_row("s", "latest", loaded="2021-03-15 12:00"),
            channel_row("s", "too late", loaded="2021-03-15 12:00:01"),
        ],
    )
    matches = resume("signup_attribution", data_dir).catch_up().collect()
    assert sorted(row.channel for row in matches) == ["earliest", "latest"]


@pytest.mark.parametrize("failing", ["attributions", "channel_rows"])
def test_out_of_order_files_and_failed_commit_do_not_drop_matches(
    tables, resume, failing
):
    rows_by_table = generate_edge_case_tables()
    data_dir = tables()
    for source_table, file_ages in (
        ("signups", (1, 3, 2)),
        ("session_channels", (3, 1, 2)),
    ):
        sorted_rows = sorted(rows_by_table[source_table], key=lambda row: row[-1])
        batch_size = len(sorted_rows) // 3 + 1
        for i, age_minutes in enumerate(file_ages):
            file = append_source_file(
                data_dir,
                source_table,
                sorted_rows[i * batch_size : (i + 1) * batch_size],
            )
            os.utime(file, (time.time() - 60 * age_minutes,) * 2)
    with stopped_at_commit(f"/{failing}/commits/00000002"):
        resume("signup_attribution", data_dir, files_per_batch=1).drain()
    resume("signup_attribution", data_dir, files_per_batch=1).drain()
    result_df = resume("signup_attribution", data_dir).result()
    assert_same_rows(
        result_df, run_sql(data_dir, render_sql_definition("stream_signup_attribution"))
    )


def test_long_running_stream_writes_unmatched_signups_for_hot_key(
    tables, resume, as_if_large
):
    data_dir = tables(
        signups=[make_signup(1, "hot", "2020-01-01"), make_signup(2, "hot")]
    )
    job = resume("signup_attribution", data_dir)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert [row.matched for row in job.result().collect()] == [False, False]
        append_source_file(
            data_dir,
            "session_channels",
            [channel_row("hot", detail=str(i)) for i in range(30)],
        )
        append_source_file(
            data_dir,
            "signups",
            [make_signup(user_id, "hot") for user_id in range(3, 30)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(),
        run_sql(data_dir, render_sql_definition("stream_signup_attribution")),
    )


def test_replayed_batch_is_not_appended_twice(tables, resume):
    data_dir = tables(signups=[make_signup(1, "s")])
    with stopped_at_commit("/counts/commits"):
        resume("signups_yoy", data_dir).drain()
    job = resume("signups_yoy", data_dir)
    job.drain()
    assert job.sightings.read().count() == 2


@pytest.fixture
def monthly(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path), "day date, value int", "day")


def make_dated_df(spark, *rows):
    return spark.createDataFrame(
        [(day(date_str), value) for date_str, value in rows], "day date, value int"
    )


def test_swap_rewrites_only_changed_month_partitions(spark, monthly):
    monthly.append(
        make_dated_df(spark, ("2021-01-05", 1), ("2021-02-05", 2), (None, 3))
    )
    january_files = monthly.read([202101]).inputFiles()
    updated_df = make_dated_df(spark, ("2021-01-05", 1), ("2021-03-05", 2), (None, 4))
    monthly.swap(monthly.read(), updated_df)
    assert_same_rows(monthly.read(), updated_df)
    assert monthly.read([202101]).inputFiles() == january_files


def test_month_partition_is_compacted_after_max_appends(spark, monthly, monkeypatch):
    monkeypatch.setattr(batch_log, "MAX_APPENDS", 2)
    for value in range(3):
        monthly.append(make_dated_df(spark, ("2021-01-05", value)))
    assert sorted(row.value for row in monthly.read().collect()) == [0, 1, 2]
    assert len({Path(file).parent for file in monthly.read().inputFiles()}) == 1


def test_bucket_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "MAX_APPENDS", 2)
    table = KeyedTable(spark, str(tmp_path), "day date, value int", ["day"], None)
    for value in range(3):
        updated_df = make_dated_df(spark, ("2021-01-05", value))
        table.swap(table.with_keys_of(updated_df), updated_df)
    assert [row.value for row in table.read().collect()] == [2]
    assert spark.read.parquet(*table.read().inputFiles()).count() == 1
