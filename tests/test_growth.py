"""Scalability tests: batch cost must not grow with history, and partitions must not be skewed."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from daybook.catalog import QUERIES, STREAMS
from daybook.plans.daily_traffic import signup_facts, with_attributions
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.session import temporary_defaults
from daybook.sources.warehouse import Warehouse
from daybook.streaming import spells
from daybook.streaming.keyed_table import KeyedTable
from tests.rows import (
    HALF_COUPON,
    append_source_file,
    channel_row,
    make_transaction,
    make_subscription,
    session,
    make_signup,
)
from tests.scale import largest_task_share, measured

MAX_TASK_SHARE = 1 / 8


def days_back(num_days: int) -> str:
    return str(date(2021, 3, 10) - timedelta(days=num_days))


def make_daily_rows(days_ago: int) -> dict[str, list[tuple]]:
    """Build one day of source rows per table, with most sessions from a single bot visitor."""
    dt = days_back(days_ago)
    ids = range(10 * days_ago, 10 * days_ago + 10)
    return {
        "web_sessions": [
            session(f"s{n}", dt, "robot" if n % 5 else f"v{n}") for n in ids
        ],
        "session_channels": [channel_row(f"s{n}", loaded=dt) for n in ids],
        "signups": [make_signup(n, f"s{n}", dt) for n in ids],
        "subscriptions": [make_subscription(n, dt, dt, recurring=f"r{n}") for n in ids],
        "subscription_transactions": [
            make_transaction(n, HALF_COUPON, 20210301) for n in ids
        ],
    }


@pytest.mark.parametrize(
    "name",
    [
        "visitor_spells",
        "terminations",
        "first_coupon_upsert",
        "daily_sessions",
        "signup_attribution",
    ],
)
def test_batch_cost_is_independent_of_history_length(spark, tables, tmp_path, name):
    costs = []
    for history_days in (20, 200):
        days = [make_daily_rows(days_ago) for days_ago in range(1, history_days)]
        data_dir = tables(
            **{table: [row for day in days for row in day[table]] for table in days[0]}
        )
        job = STREAMS[name](spark, data_dir, str(tmp_path / f"after-{history_days}"))
        job.drain()
        for table, rows in make_daily_rows(0).items():
            append_source_file(data_dir, table, rows)
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with temporary_defaults(spark, no_broadcast_conf), measured(spark) as metrics:
            job.drain()
        costs.append((metrics.rows_shuffled, metrics.rows_written))
    assert costs[0] == costs[1] and min(costs[0]) > 0


def test_spell_merge_parallelism_scales_with_batch_size(spark, tables, monkeypatch):
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    shares = []
    original_swap = KeyedTable.swap

    def spy_swap(table, old, new):
        if "entering" in new.columns:
            shares.append(largest_task_share(new))
        original_swap(table, old, new)

    monkeypatch.setattr(KeyedTable, "swap", spy_swap)
    monkeypatch.setattr(spells, "SESSIONS_PER_TASK", 100)
    data_dir = tables(
        web_sessions=[session(f"s{n}", visitor=f"v{n}") for n in range(100 * num_tasks)]
    )
    assert spells.stream_visitor_spells(spark, data_dir).count() == 100 * num_tasks
    assert max(shares) <= 2 / num_tasks


def test_placeholder_join_key_does_not_skew_traffic_join(spark, tables, as_if_large):
    data_dir = tables(
        signups=[make_signup(n, "(not set)", days_back(n)) for n in range(300)],
        web_sessions=[session("(not set)", country=f"land {n}") for n in range(40)],
        session_channels=[
            channel_row("(not set)", detail=f"label {n}") for n in range(100)
        ],
    )
    warehouse = Warehouse.open(spark, data_dir)
    facts_df = with_attributions(
        signup_facts(warehouse, ReportCalendar(PINNED_RUN_DAY)), warehouse
    )
    assert facts_df.count() == 300 * 40 * 100
    assert largest_task_share(facts_df) <= 2 * MAX_TASK_SHARE


def test_channel_pairs_are_distributed_across_partitions(spark, tables):
    data_dir = tables(
        web_sessions=[session(f"s{n}", visitor=f"v{n // 2}") for n in range(500)],
        session_channels=[channel_row(f"s{n}", f"channel {n:03}") for n in range(500)],
    )
    pairs_df = QUERIES["approx_channel_overlap"](spark, data_dir)
    assert pairs_df.count() == 500 * 499 // 2
    assert largest_task_share(pairs_df) <= 2 * MAX_TASK_SHARE


def test_removal_attribution_scales_to_5000_channels(spark, tables):
    """Each visitor arrives via a unique channel, then a shared one. Half of them sign up."""
    visitors = range(4999)
    visits = [(f"own{n}", "2021-03-01", n, f"channel {n}") for n in visitors]
    visits += [(f"shared{n}", "2021-03-02", n, "shared") for n in visitors]
    data_dir = tables(
        web_sessions=[
            session(session_id, dt, f"v{n}") for session_id, dt, n, _ in visits
        ],
        session_channels=[
            channel_row(session_id, channel) for session_id, _, _, channel in visits
        ],
        signups=[make_signup(n, f"shared{n}", "2021-03-02") for n in visitors[::2]],
    )
    rows = QUERIES["channel_removal_attribution"](spark, data_dir).collect()
    effects = {row.channel: row.removal_effect for row in rows}
    expected = {f"channel {n}": 1 / 4999 for n in visitors} | {"shared": 1}
    assert effects == pytest.approx(expected, abs=1e-10)
    assert [row.base_probability for row in rows] == pytest.approx(
        [2500 / 4999] * 5000, abs=1e-10
    )
