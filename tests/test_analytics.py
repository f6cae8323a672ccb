"""Edge case tests for the analytics and audit queries, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from daybook.catalog import QUERIES
from tests.rows import channel_row, day, make_subscription, session, make_signup


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named query on the given source rows."""
    return lambda name, **rows: QUERIES[name](spark, tables(**rows))


def test_day_without_sessions_is_flagged_as_drop(run):
    mondays = [
        date(2021, 7, 26) - timedelta(weeks=weeks_ago) for weeks_ago in range(1, 9)
    ]
    sessions = [
        session(str(n), str(dt), country=None) for dt in mondays for n in range(15)
    ]
    drops_df = run("traffic_anomalies", web_sessions=sessions).filter(
        "direction = 'drop'"
    )
    assert drops_df.collect() == [(date(2021, 7, 26), None, 0, 15, -3.75, "drop")]


def test_trial_conversion_counts_only_matured_trials_paid_within_window(run):
    trials = [
        make_subscription(1, "2021-07-17", paid="2021-07-31 23:00", trial=True),
        make_subscription(2, "2021-07-16", paid="2021-07-31", trial=True),
        make_subscription(3, "2021-07-16", paid="2021-07-15", trial=True),
        make_subscription(4, "2021-07-16", trial=True),
        make_subscription(5, "2021-07-18", paid="2021-07-18", trial=True),
    ]
    (cohort,) = run("trial_conversion_cohorts", subscriptions=trials * 2).collect()
    assert cohort == (day("2021-07-12"), "solo_monthly", 5, 4, 1, 0.25, 0, 0, None)


def test_only_latest_record_terminates_agreement(run):
    records = [
        make_subscription(1, "2020-01-01", "2020-02-01", recurring="r"),
        make_subscription(
            2, "2020-02-01", "2020-03-01", recurring="r", plan="team", plan_change=True
        ),
        make_subscription(3, "2020-06-01", recurring="r", plan="team"),
        make_subscription(
            4, "2020-07-01", "2020-06-30", recurring="r", platform="braintree"
        ),
    ]
    assert sorted(run("agreement_spans", subscriptions=records).collect()) == [
        (1, "solo_monthly", day("2020-01-01"), None, 3, 1),
        (4, "solo_monthly", day("2020-07-01"), day("2020-07-01"), 1, 0),
    ]
    assert run("winback_gaps", subscriptions=records).collect() == [
        (day("2020-06-01"), 3, 1, 1)
    ]


def test_survival_curve_censors_active_agreements(run):
    records = [
        make_subscription(1, "2021-01-01", "2021-01-11"),
        make_subscription(2, "2021-07-11", "2021-08-01"),
        make_subscription(3, "2021-01-01", "2021-01-31"),
        make_subscription(4, "2021-01-01", "2021-02-10"),
    ]
    curve_df = run("survival_curve", subscriptions=records).orderBy("duration_days")
    steps = curve_df.select("duration_days", "at_risk", "survival").collect()
    assert steps == [(10, 4, 0.75), (20, 3, 0.75), (30, 2, 0.375), (40, 1, 0)]


def test_attribution_uses_29_day_lookback_and_splits_same_day_credit(run):
    touches = {
        "too old": "2021-03-01",
        "first": "2021-03-02",
        "middle": "2021-03-15",
        "last": "2021-03-31",
        "also last": "2021-03-31",
        "too new": "2021-04-01",
    }
    attribution_df = run(
        "signup_touch_attribution",
        web_sessions=[session(name, dt) for name, dt in touches.items()],
        session_channels=[channel_row(name, name) for name in touches],
        signups=[
            make_signup(1, "last", "2021-03-31"),
            make_signup(2, None, "2021-03-31"),
        ],
    )
    assert {row.channel: row[2:] for row in attribution_df.collect()} == {
        "first": (1, 0, 0.25),
        "middle": (0, 0, 0.25),
        "last": (0, 0.5, 0.25),
        "also last": (0, 0.5, 0.25),
        None: (1, 1, 1),
    }


def test_week_spanning_year_boundary_counts_visitor_once(run):
    sessions = [
        session("a", "2020-12-31"),
        session("b", "2021-01-03", country="Borland"),
    ]
    totals = run("visitor_rollup", web_sessions=sessions).filter("all_countries")
    periods = totals.filter("grain IN ('week', 'year')").drop(
        "all_countries", "geonetwork_country"
    )
    assert sorted(periods.collect()) == [
        ("week", day("2020-12-28"), 2, 1),
        ("year", day("2020-01-01"), 1, 1),
        ("year", day("2021-01-01"), 1, 1),
    ]


def test_matching_subscriptions_are_duplicates_only_across_platforms(run):
    records = [
        make_subscription(1),
        make_subscription(2),
        make_subscription(3),
        make_subscription(4, platform="braintree"),
    ]
    duplicates_df = run(
        "platform_move_duplicates", subscriptions=records + records[-1:]
    )
    assert duplicates_df.collect() == [(day("2021-03-01"), 4, 1, 0.25)]


def test_load_gaps_estimate_missing_rows_from_previous_week(run):
    signups = [make_signup(user, None, "2021-03-01 23:00") for user in range(336)]
    gaps_df = run(
        "load_gaps", signups=[*signups, make_signup(0, None, "2021-03-02 10:00")]
    )
    assert gaps_df.collect() == [("signups", day("2021-03-02"), 0, 10, 20)]
