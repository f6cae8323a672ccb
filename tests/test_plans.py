"""Tests for physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from daybook.catalog import QUERIES
from daybook.session import temporary_defaults
from tests.comparing import get_physical_plan


@pytest.fixture(
    params=[False, True], ids=["small tables", "large tables with hot keys"]
)
def is_large(request):
    if request.param:
        request.getfixturevalue("as_if_large")
    return request.param


@pytest.fixture
def plan_of(spark, awkward_dir, is_large):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with temporary_defaults(spark, conf):
        yield lambda name: get_physical_plan(QUERIES[name](spark, awkward_dir))


def count_table_scans(plan):
    return Counter(re.findall(r"FileScan.*?/(\w+)\.parquet", plan))


def test_daily_report_avoids_redundant_table_scans(plan_of, is_large):
    plan = plan_of("daily_report")
    assert count_table_scans(plan) == {
        "web_sessions": 2,
        "session_channels": 1,
        "signups": 2,
        "subscriptions": 2,
        "subscription_transactions": 1,
        "channels": 1,
        "geo_networks": 1,
        "coupons": 1,
    }
    assert plan.count("BroadcastExchange") == (0 if is_large else 3)
    assert ("_salt" in plan) == is_large


@pytest.mark.parametrize(
    "name", ["daily_report", "draft_report_with_starts", "agreement_spans"]
)
def test_reports_avoid_windows_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search(
        "Window|Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_session_scan_pushes_down_date_filters_and_prunes_loaded_at(plan_of):
    plan = plan_of("daily_sessions")
    assert "LessThan(date_key,20210801)" in plan
    assert "GreaterThanOrEqual(date_aest,2018-01-01)" in plan
    assert "loaded_at" not in plan


def test_monthly_funnel_prunes_visitor_id_column(plan_of):
    assert "fullvisitorid" not in plan_of("monthly_funnel")


@pytest.mark.parametrize("name", ["top_campaigns", "yoy_top_movers"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))
