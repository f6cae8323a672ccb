"""Edge cases of the report business rules, tested on small hand-verifiable datasets."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from daybook import report_calendar
from daybook.catalog import QUERIES
from daybook.definitions import render_sql_definition
from daybook.plans.daily import build_daily_report, daily_report
from daybook.plans.draft import build_draft_report
from daybook.report_calendar import business_day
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

CURRENT_PERIOD_FILTER = "period IN ('Current Year', 'C')"
LAST_YEAR_FILTER = "period IN ('Last Year', 'L')"

# The draft report excludes the latest start date, so its tests need one later subscription.
LATEST_SUBSCRIPTION = make_subscription(99, "2021-07-30")


@pytest.fixture
def run(spark):
    """Return a helper that runs a query and collects the selected columns as sorted tuples."""

    def run_query(query_name, data_dir, columns, condition="true"):
        rows = (
            QUERIES[query_name](spark, data_dir)
            .filter(condition)
            .select(*columns.split())
            .collect()
        )
        return sorted((tuple(row) for row in rows), key=repr)

    return run_query


def test_equal_termination_counts_are_deduplicated_across_platform_groups(tables, run):
    dates = {"start": "2021-03-01", "end": "2021-04-01"}
    equal_count_rows = [
        make_subscription(1, **dates, platform="braintree"),
        make_subscription(2, **dates, recurring="r"),
    ]
    unequal_count_rows = [
        *equal_count_rows,
        make_subscription(3, **dates, platform="braintree"),
    ]
    for subscriptions, expected_count in (
        (equal_count_rows, 1),
        (unequal_count_rows, 3),
    ):
        data_dir = tables(subscriptions=subscriptions)
        assert run("daily_report", data_dir, "terminations", "terminations > 0") == [
            (expected_count,)
        ]


def test_zero_count_is_null_only_when_no_other_event_shares_key(tables, run):
    data_dir = tables(
        subscriptions=[
            make_subscription(1, "2021-03-01", paid="2021-03-09", first=False),
            make_subscription(2, "2021-03-02", paid="2021-03-02", first=False),
            LATEST_SUBSCRIPTION,
        ]
    )
    assert run(
        "daily_report", data_dir, "calendar_date first_subs", "return_subs = 1"
    ) == [
        (day("2021-03-01"), None),
        (day("2021-03-02"), 0),
    ]
    assert run("draft_starts", data_dir, "first_subs", CURRENT_PERIOD_FILTER) == [
        (0,),
        (0,),
    ]


def test_is_annual_requires_annual_suffix_with_nonempty_prefix(tables, run):
    plans = ["a_annual", "xannual", "annual", "a_annual ", "A_ANNUAL", None]
    data_dir = tables(
        subscriptions=[
            make_subscription(key, plan=plan) for key, plan in enumerate(plans)
        ]
    )
    assert run(
        "subscription_labels", data_dir, "dim_subscription_key", "is_annual"
    ) == [(0,), (1,)]


def test_first_coupon_invoice_sets_coupon_type_except_for_trials(tables, run):
    data_dir = tables(
        subscriptions=[
            make_subscription(1),
            make_subscription(2, "2021-02-08", trial=True),
            make_subscription(3, "2021-02-07 23:59:59", trial=True),
        ],
        subscription_transactions=[
            make_transaction(1, FREE_COUPON, None),
            make_transaction(1, 0, 20210301),
            make_transaction(1, HALF_COUPON, 20210401),
            make_transaction(2, FREE_COUPON, 20210208),
        ],
    )
    assert run(
        "subscription_labels",
        data_dir,
        "dim_subscription_key coupon_type_first_invoice",
    ) == [
        (1, "partial free"),
        (2, "free trial"),
        (3, "no coupon"),
    ]


def test_duplicate_session_and_channel_rows_fan_out_signups(tables, run):
    data_dir = tables(
        signups=[make_signup(1, "s")],
        web_sessions=[session("s")] * 2,
        session_channels=[channel_row("s")] * 3,
    )
    assert run("daily_signups", data_dir, "signups") == [(6,)]
    assert run("draft_signups", data_dir, "signups", CURRENT_PERIOD_FILTER) == [(6,)]


def test_placeholder_id_in_all_three_tables_is_counted_without_join_explosion(
    tables, run
):
    row_count = 20_000
    data_dir = tables(
        signups=[make_signup(user_id, "(not set)") for user_id in range(row_count)],
        web_sessions=[
            session("(not set)", visitor=str(visitor_id))
            for visitor_id in range(row_count)
        ],
        session_channels=[channel_row("(not set)")] * row_count,
    )
    assert run("daily_report", data_dir, "sessions visitors signups") == [
        (row_count**2, row_count, row_count**3)
    ]


def test_leap_day_merges_with_feb_28_in_daily_report_but_not_in_draft(tables, run):
    data_dir = tables(
        web_sessions=[session("a", "2020-02-28"), session("b", "2020-02-29")]
    )
    columns = "calendar_date sessions visitors"
    shifted_date = day("2021-02-28")
    assert run("daily_sessions", data_dir, columns, LAST_YEAR_FILTER) == [
        (shifted_date, 2, 1)
    ]
    assert run("draft_sessions", data_dir, columns, LAST_YEAR_FILTER) == [
        (shifted_date, 1, 1),
        (shifted_date, 1, 1),
    ]


def test_last_year_termination_window_ends_one_day_before_start_window(tables, run):
    data_dir = tables(
        subscriptions=[
            make_subscription(1, "2021-02-02", "2021-02-02", platform="braintree")
        ]
    )
    assert run("daily_starts", data_dir, "calendar_date", LAST_YEAR_FILTER) == [
        (day("2022-02-02"),)
    ]
    assert run("daily_terminations", data_dir, "calendar_date", LAST_YEAR_FILTER) == []


def test_null_plan_change_flag_excludes_start_but_not_termination(tables, run):
    data_dir = tables(
        subscriptions=[
            make_subscription(1, end="2021-04-01", recurring="r", plan_change=None)
        ]
    )
    assert run("daily_starts", data_dir, "total_subs") == []
    assert run("daily_terminations", data_dir, "terminations") == [(1,)]


def test_null_start_date_ranks_as_latest_record_for_recurring_id(tables, run):
    data_dir = tables(
        subscriptions=[
            make_subscription(1, None, recurring="r"),
            make_subscription(2, end="2021-04-01", recurring="r"),
        ]
    )
    assert run(
        "latest_recurring_record", data_dir, "dim_subscription_key record_count"
    ) == [(1, 2)]
    assert run("daily_terminations", data_dir, "terminations") == []


def test_draft_groups_null_recurring_ids_together(tables, run):
    older = make_subscription(1, "2021-03-01", "2021-05-01", platform="wallet")
    newer = make_subscription(2, "2021-03-02", "2021-05-02", platform="wallet")
    data_dir = tables(subscriptions=[older, newer, LATEST_SUBSCRIPTION])
    assert run(
        "draft_terminations", data_dir, "calendar_date", CURRENT_PERIOD_FILTER
    ) == [(day("2021-05-02"),)]


def test_unpaid_subscription_counts_as_null_date_payment_only_in_daily_report(
    tables, run
):
    data_dir = tables(
        subscriptions=[make_subscription(1), make_subscription(99, "2021-08-02")]
    )
    assert run(
        "daily_first_payments", data_dir, "calendar_date total_subs_payment"
    ) == [(None, 1)]
    assert run("draft_first_payments", data_dir, "calendar_date") == []


def test_unmatched_channel_is_retained_only_in_draft_starts_and_payments(tables, run):
    unmatched_subscription = make_subscription(
        1, end="2021-04-01", paid="2021-03-01", channel=404, platform="braintree"
    )
    data_dir = tables(
        subscriptions=[unmatched_subscription, make_subscription(99, "2021-08-02")]
    )
    assert run("daily_starts", data_dir, "channel") == []
    assert run("draft_first_payments", data_dir, "channel", CURRENT_PERIOD_FILTER) == [
        (None,)
    ]
    assert run("draft_terminations", data_dir, "channel") == []


def test_draft_default_start_window_is_empty(tables, run):
    data_dir = tables(subscriptions=[make_subscription(1), LATEST_SUBSCRIPTION])
    assert run("draft_report", data_dir, "total_subs") == []
    assert run("draft_report_with_starts", data_dir, "total_subs total_subs_ly") == [
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize("run_day", ["2020-08-26", "2020-08-27", "2022-01-01"])
def test_date_windows_are_relative_to_run_day(spark, awkward_dir, run_day):
    """The first two run days end last year's window on 28 and 29 February, respectively."""
    expected = run_sql(awkward_dir, render_sql_definition("daily_report", day(run_day)))
    assert_same_rows(daily_report(spark, awkward_dir, day(run_day)), expected)


def test_business_day_starts_at_1400_utc_year_round():
    assert business_day(datetime(2021, 1, 9, 13, 59, tzinfo=timezone.utc)) == date(
        2021, 1, 9
    )
    assert business_day(datetime(2021, 1, 9, 14, 0, tzinfo=timezone.utc)) == date(
        2021, 1, 10
    )


def test_reports_default_to_current_business_day_and_rerun_replaces_view(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(report_calendar, "business_day", lambda: date(2021, 3, 2))
    sessions = [session("a", "2021-03-01"), session("b", "2021-03-02")]
    warehouse = Warehouse.open(spark, tables(web_sessions=sessions))
    build_daily_report(warehouse, date(2021, 8, 1))
    build_daily_report(warehouse)
    published_rows = spark.sql(
        "SELECT last_date, calendar_date FROM daily_report"
    ).collect()
    assert published_rows == [(day("2021-03-01"), day("2021-03-01"))]
    assert build_draft_report(warehouse).count() == 2
