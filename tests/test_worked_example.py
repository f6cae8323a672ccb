"""Test queries against a small hand-calculated example and check cross-query invariants."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from daybook.catalog import QUERIES
from daybook.session import run_concurrently
from tests.rows import (
    FREE_COUPON,
    HALF_COUPON,
    make_invoice_version,
    channel_row,
    make_transaction,
    make_subscription,
    session,
    make_signup,
    write_tables,
)

TABLES = {
    "web_sessions": [
        session("s1", "2021-03-01"),
        session("s1", "2021-03-01", loaded="2021-03-03"),
        session("s2", "2021-03-05"),
        session("s2", "2021-03-05", "v2"),
        session("s3", "2021-04-02", "v2", "aland "),
        session("s4", "2021-07-31"),
        session("s5", "2020-03-01", "v3"),
        session("s6", "2020-09-01", "v3"),
    ],
    "session_channels": [
        *map(channel_row, ["s1", "s2", "s5", "s6", "unknown"]),
        channel_row("s2", detail="autumn"),
        channel_row("s3", "EMAIL"),
    ],
    "signups": [
        make_signup(1, "s1"),
        make_signup(2, "s2", "2021-03-05"),
        make_signup(3, None, "2021-03-05"),
    ],
    "subscriptions": [
        make_subscription(
            1, "2021-03-01", "2021-03-21", paid="2021-03-03", recurring="a"
        ),
        make_subscription(
            2, "2021-03-21", recurring="a", plan_change=True, plan="solo_annual"
        ),
        make_subscription(
            3,
            "2021-03-05",
            "2021-05-10",
            paid="2021-03-15",
            recurring="b",
            plan="solo_annual",
        ),
        make_subscription(
            3,
            "2021-03-05",
            "2021-05-10",
            paid="2021-03-15",
            recurring="b",
            plan="solo_annual",
        ),
        make_subscription(
            4, "2020-03-01", "2020-04-15", platform="braintree", channel=2
        ),
        make_subscription(5, "2021-03-10", channel=9),
        make_subscription(6, "2021-08-02", recurring="c"),
    ],
    "subscription_transactions": [
        make_transaction(1, HALF_COUPON, 20210301),
        make_transaction(1, 0, 20210401),
        make_transaction(3, HALF_COUPON, 20210305),
        make_transaction(3, FREE_COUPON, 20210304),
        make_transaction(99, HALF_COUPON, 20210230),
    ],
    "subscription_owners": [(1, 1), (2, 1), (3, 2), (3, 2), (4, 7)],
    "invoices": [
        make_invoice_version(1, 1, "2021-03-01", "2021-03-21", 2000),
        make_invoice_version(2, 2, "2021-03-21", "2021-04-20", 3000),
        make_invoice_version(3, 2, "2021-04-15", "2021-05-15", 6000, status="failed"),
        make_invoice_version(
            3, 2, "2021-04-15", "2021-05-15", 6000, version=1, loaded="2021-04-18"
        ),
        make_invoice_version(6, 3, "2021-04-11", "2021-05-11", 2000, status="failed"),
        make_invoice_version(4, 2, "2021-07-02", "2021-08-01", 900),
        make_invoice_version(5, 3, "2021-03-12", "2021-04-11", 300),
        make_invoice_version(
            5,
            3,
            "2021-03-12",
            "2021-04-11",
            300,
            version=1,
            status="void",
            loaded="2021-04-02",
        ),
    ],
}

MARCH = "'2021-03-01'"
SESSIONS = "measure_name = 'sessions'"

# Maps each query to a SELECT fragment over its result and the expected rows (dates as strings).
EXPECTED = {
    "coupon_invoices": (
        "invoice_number, coupon_type FROM result WHERE dim_subscription_key = 3",
        [(1, "full free"), (2, "partial free")],
    ),
    "session_base": (
        "sessionid, count(*), count(channel) FROM result WHERE sessionid < 's5' GROUP BY 1",
        [("s1", 2, 2), ("s2", 4, 4), ("s3", 1, 1), ("s4", 1, 0)],
    ),
    "draft_subscriptions": (
        "dim_subscription_key, is_latest FROM result",
        [(1, False), (2, True), (3, False), (3, True), (4, False), (5, True)],
    ),
    "source_validation": (
        "* EXCLUDE table_name FROM result WHERE invalid_count > 0"
        " OR null_count = 1 AND column_name = 'sessionid'",
        [("dim_date_key", 5, 0, 5, 1), ("sessionid", 3, 1, 2, 0)],
    ),
    "repeated_keys": (
        "key_value, row_count, variants FROM result WHERE table_name <> 'session_channels'",
        [("3", 2, 1), ("s1", 2, 1), ("s2", 2, 2)],
    ),
    "orphan_references": (
        "parent_table, child_rows, orphan_rows FROM result WHERE orphan_keys > 0",
        [
            ("channels", 7, 1),
            ("session_channels", 8, 1),
            ("subscriptions", 5, 1),
            ("web_sessions", 7, 1),
        ],
    ),
    "signup_fanout_audit": (
        "* FROM result",
        [("2021-03-01", 1, 1, 2, 1, 2), ("2021-03-05", 2, 2, 5, 1, 4)],
    ),
    "termination_undercount": (
        "calendar_month, collisions, reported_terminations FROM result",
        [("2020-04-01", 0, 1), ("2021-04-01", 0, 1), ("2021-05-01", 0, 1)],
    ),
    "report_reconciliation": (
        "measure_name, published_value, difference FROM result"
        f" WHERE calendar_month = {MARCH} AND channel = 'Email' AND difference <> 0",
        [
            ("sessions", 6, -3),
            ("signups", 6, -6),
            ("total_subs", 3, -1),
            ("total_subs_payment", 3, -1),
        ],
    ),
    "start_exclusion_reasons": (
        f"reason, source_rows, reported_starts FROM result WHERE start_month >= {MARCH}",
        [
            ("counted", 3, 3),
            ("no_channel", 1, 0),
            ("plan_change", 1, 0),
            ("too_new", 1, 0),
        ],
    ),
    "subscription_timeline_faults": ("* FROM result", [(5, "no_recurring_id")]),
    "attribution_coverage": (
        f"* FROM result WHERE session_date > {MARCH}",
        [
            ("2021-03-05", 1, 0, 0, 1, 1),
            ("2021-04-02", 1, 0, 1, 0, 1),
            ("2021-07-31", 1, 1, 0, 0, 0),
        ],
    ),
    "slice_label_mismatches": (
        "* FROM result",
        [("channel", "EMAIL", 1, "Email"), ("country", "aland ", 1, "Aland")],
    ),
    "late_arrival_profile": (
        "lag_days, row_count, arrived_share FROM result WHERE table_name = 'web_sessions'",
        [(0, 7, 7 / 8), (2, 1, 1)],
    ),
    "invoice_timing_audit": (
        "timing, invoices, coupon_invoices FROM result",
        [
            ("after_end", 1, 0),
            ("before_start", 1, 1),
            ("no_record", 1, 1),
            ("within", 2, 2),
        ],
    ),
    "repeat_inflation": (
        "measure_name, reported_value, value_without_repeats FROM result WHERE inflation > 0",
        [
            ("sessions", 6, 5),
            ("signups", 7, 6),
            ("total_subs", 3, 2),
            ("total_subs_payment", 3, 2),
        ],
    ),
    # Signup loads stop on 5 March, 148 days before the latest session load.
    "load_gaps": (
        "first_day, first_hour, silent_hours FROM result WHERE table_name = 'signups'",
        [("2021-03-01", 1, 4 * 24 - 1), ("2021-03-05", 1, 148 * 24)],
    ),
    "yoy_daily_comparison": (
        f"channel, current_value, growth FROM result WHERE calendar_date = {MARCH} AND {SESSIONS}",
        [("Email", 2, 1), ("Social", 0, None)],
    ),
    "period_to_date_scorecard": (
        "span_name, sum(current_value), sum(last_year_value) FROM result"
        f" WHERE {SESSIONS} AND span_start IN ('2021-07-26', '2021-01-01') GROUP BY 1",
        [("week", 1, 0), ("year", 8, 1)],
    ),
    "year_end_projection": (
        f"* EXCLUDE measure_name FROM result WHERE {SESSIONS} AND year_to_date > 0",
        [("Aland", 7, 1, 1, 14), ("aland ", 1, 0, 0, None)],
    ),
    "yoy_top_movers": (
        f"direction, mover_rank, initial_plan, difference FROM result WHERE calendar_month = {
            MARCH
        }",
        [
            ("gain", 1, "solo_annual", 2),
            ("gain", 2, "solo_monthly", 1),
            ("loss", 1, "solo_monthly", -1),
        ],
    ),
    "trailing_measures": (
        f"day_value, sum_7d, sum_28d, sum_28d_year_before FROM result WHERE {SESSIONS}"
        " AND channel = 'Email' AND calendar_date IN ('2021-03-05', '2021-03-08', '2021-03-29')",
        [(0, 0, 4, 0), (0, 4, 6, 1), (4, 6, 6, 1)],
    ),
    "monthly_funnel": (
        f"channel, sessions, signups, starts, start_rate FROM result WHERE calendar_month = {
            MARCH
        }",
        [("Email", 6, 6, 3, 0.5), (None, 0, 1, 0, 0)],
    ),
    "starts_cube": (
        "initial_plan, total_subs, annual_share FROM result"
        f" WHERE calendar_month = {MARCH} AND rolled_up IN (13, 15)",
        [("solo_annual", 2, 1), ("solo_monthly", 1, 0), (None, 3, 2 / 3)],
    ),
    "active_subscriptions_daily": (
        "initial_plan, ended, active FROM result WHERE calendar_date = '2021-05-10'",
        [("solo_annual", 1, 0), ("solo_monthly", 0, 2)],
    ),
    "monthly_churn": (
        "* FROM result WHERE churned > 0",
        [("2020-04-01", "Social", 1, 1, 1), ("2021-05-01", "Email", 2, 1, 0.5)],
    ),
    "cohort_retention": (
        f"months_since, retained FROM result WHERE cohort_month = {MARCH}",
        [(0, 3), (1, 3), (2, 2), (3, 2), (4, 2)],
    ),
    "coupon_effectiveness": (
        "* FROM result",
        [(FREE_COUPON, 1, 1, 0, 1, 0), (HALF_COUPON, 1, 1, 1, 1, 1)],
    ),
    "days_to_first_payment": (
        "coupon_type_first_invoice, payers, median_days FROM result",
        [("full free", 1, 10), ("partial free", 1, 2)],
    ),
    "plan_change_matrix": (
        "* FROM result",
        [("solo_monthly", "solo_annual", 1, 20, 1)],
    ),
    "rolling_visitors": (
        "* FROM result WHERE calendar_date IN ('2021-03-11', '2021-03-12', '2021-04-02')",
        [
            ("2021-03-11", 0, 2, 2, 0),
            ("2021-03-12", 0, 0, 2, 0),
            ("2021-04-02", 1, 1, 1, 1),
        ],
    ),
    "new_and_returning_visitors": (
        f"* FROM result WHERE calendar_month >= {MARCH}",
        [
            ("2021-03-01", 2, 2, 0, 0),
            ("2021-04-01", 1, 0, 1, 0),
            ("2021-07-01", 1, 0, 0, 1),
        ],
    ),
    "top_campaigns": (
        "campaign_rank, channel_detail, user_count FROM result",
        [(1, "spring", 2), (2, "autumn", 1)],
    ),
    "visitor_identity_groups": (
        "* FROM result",
        [("v1", "v1", 2), ("v2", "v1", 2), ("v3", "v3", 1)],
    ),
    "robot_session_share": (
        f"sessions, robot_sessions FROM result WHERE calendar_month >= {MARCH}",
        [(1, 0), (1, 1), (6, 4)],
    ),
    "revenue_month_close": (
        "* FROM result WHERE recognized_cents <> 0",
        [
            ("2021-03-01", 5300, 2000 + 1100 + 200, 0, 2000),
            ("2021-04-01", 6000 - 300, 1900 + 3200 - 200, -200, 2800),
            ("2021-05-01", 0, 2800, 0, 0),
            ("2021-07-01", 900, 900, 0, 0),
        ],
    ),
    "recurring_revenue_movements": (
        "* FROM result WHERE opening_cents <> closing_cents",
        [
            ("2021-03-01", 0, 3000, 0, 0, 0, 0, 3000, 1),
            ("2021-04-01", 3000, 0, 3000, 0, 0, 0, 6000, 1),
            ("2021-05-01", 6000, 0, 0, 0, -6000, 0, 0, 0),
            ("2021-07-01", 0, 0, 0, 0, 0, 900, 900, 1),
        ],
    ),
    "customer_accounts": (
        "* FROM result",
        [
            (1, "2021-03-01", "Email", "2021-03-01", 2, "active", 11_900),
            (2, "2021-03-05", "Email", "2021-03-05", 1, "lapsed", 0),
            (3, "2021-03-05", None, None, 0, "prospect", 0),
            (7, None, None, "2020-03-01", 1, "lapsed", 0),
        ],
    ),
    "signup_to_payment_funnel": (
        "* EXCLUDE signup_month FROM result",
        [("Email", 2, 2, 2, 1, 1, 6), (None, 1, 0, 0, 0, 0, None)],
    ),
    "billing_gaps_and_overlaps": (
        "* FROM result WHERE dim_subscription_key < 3",
        [
            (2, "2021-04-15", "2021-04-19", "paid_twice", 2),
            (2, "2021-05-15", "2021-07-01", "unpaid", 0),
        ],
    ),
    "net_revenue_retention": (
        "months_since, retention FROM result",
        [(0, 1), (1, 2), (2, 0), (3, 0), (4, 0.3)],
    ),
    "failed_payment_recovery": (
        "* FROM result",
        [("2021-04-01", 2, 1, 8000, 6000, 0.75)],
    ),
    "invoice_source_mismatches": (
        "* FROM result",
        [
            ("2021-03-01", 1, 2, 2),
            ("2021-04-01", 0, 1, 2),
            ("2021-07-01", 0, 0, 1),
            (None, 0, 1, 0),
        ],
    ),
}
# The dataset has very few visitors, so raise the bot threshold to half of all rows.
OPTIONS = {"robot_session_share": {"one_in": 2}}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), TABLES)

    def run_query(name):
        return QUERIES[name](spark, data_dir, **OPTIONS.get(name, {})).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


def select(arrow_table, select_fragment: str) -> list[tuple]:
    rows = (
        duckdb.from_arrow(arrow_table)
        .query("result", f"SELECT {select_fragment} ORDER BY ALL")
        .fetchall()
    )
    return [
        tuple(str(value) if hasattr(value, "year") else value for value in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(outcomes, name):
    select_fragment, expected = EXPECTED[name]
    assert select(outcomes[name].result(), select_fragment) == expected


def test_audits_reconcile_with_daily_report(spark, awkward_dir):
    query_names = ["daily_report", "termination_undercount", "start_exclusion_reasons"]
    report, termination_audit, start_audit = run_concurrently(
        spark, lambda name: QUERIES[name](spark, awkward_dir).toArrow(), query_names
    )
    monthly_terminations_sql = (
        "period, date_trunc('month', calendar_date)::DATE, sum(terminations + terminations_ly) AS n"
        " FROM result GROUP BY ALL HAVING n > 0"
    )
    audited_terminations = select(
        termination_audit, "period, calendar_month, reported_terminations FROM result"
    )
    assert audited_terminations == select(report, monthly_terminations_sql)
    assert select(termination_audit, "sum(lost_terminations) > 0 FROM result") == [
        (True,)
    ]
    reported_starts = select(report, "sum(total_subs) FROM result")
    assert select(start_audit, "sum(reported_starts) FROM result") == reported_starts
