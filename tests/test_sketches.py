"""Test that sketch estimates stay within their error bounds of exact, brute-force results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from daybook.analytics.robots import approx_heavy_visitors
from daybook.analytics.sketches import (
    approx_channel_overlap,
    approx_lifetime_quantiles,
    approx_visitor_rollup,
)
from daybook.definitions import render_sql_definition
from daybook.sources.warehouse import Warehouse
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    """Provide the edge-case dataset and one large enough to put sketches in estimation mode."""
    return request.getfixturevalue(request.param)


def test_lifetime_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = fetch_sql_rows(data_dir, render_sql_definition("record_lifetimes"))
    lifetimes_by_group = {(year, plan): lifetimes for year, plan, lifetimes in groups}
    rows = approx_lifetime_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == {
        (*group, percentile): 1
        for group in lifetimes_by_group
        for percentile in (10, 25, 50, 75, 90)
    }
    for year, plan, percentile, group_size, estimate in rows:
        lifetimes = lifetimes_by_group[year, plan]
        ranks = range(
            bisect_left(lifetimes, estimate) + 1, bisect_right(lifetimes, estimate) + 1
        )
        assert group_size == len(lifetimes)
        assert any(
            abs(rank - group_size * percentile / 100) <= group_size / 100 + 1
            for rank in ranks
        )


def test_visitor_rollup_reads_only_stored_sketches_and_is_within_five_percent(
    spark, data_dir, tmp_path
):
    visitors_by_group = defaultdict(set)
    for visitor_id, visit_date, channel in fetch_sql_rows(
        data_dir, render_sql_definition("channel_visits")
    ):
        if visit_date is None:
            continue
        for period in (
            ("month", visit_date.replace(day=1)),
            ("year", visit_date.replace(month=1, day=1)),
        ):
            visitors_by_group[(*period, False, channel)].add(visitor_id)
            visitors_by_group[(*period, True, None)].add(visitor_id)
    estimates_df = approx_visitor_rollup(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in file for file in estimates_df.inputFiles())
    rows = estimates_df.collect()
    assert Counter(row[:4] for row in rows) == dict.fromkeys(visitors_by_group, 1)
    for row in rows:
        assert row.visitors == pytest.approx(len(visitors_by_group[row[:4]]), rel=0.05)


def test_channel_overlap_error_is_within_three_percent_of_union(spark, data_dir):
    visitors_by_channel = defaultdict(set)
    for visitor_id, _, channel in fetch_sql_rows(
        data_dir, render_sql_definition("channel_visits")
    ):
        if channel is not None:
            visitors_by_channel[channel].add(visitor_id)
    rows = approx_channel_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(visitors_by_channel), 2)
    )
    for channel_a, channel_b, union_estimate, intersection_estimate in rows:
        union_size = len(
            visitors_by_channel[channel_a] | visitors_by_channel[channel_b]
        )
        assert union_estimate == pytest.approx(union_size, rel=0.03)
        assert intersection_estimate == pytest.approx(
            len(visitors_by_channel[channel_a] & visitors_by_channel[channel_b]),
            abs=0.03 * union_size,
        )


@pytest.mark.parametrize("one_in", [1_000, 20])
def test_heavy_visitors_match_exact_heavy_hitters(spark, data_dir, one_in):
    sessions = Warehouse.open(spark, data_dir).web_sessions.toArrow()
    counts = Counter(sessions["fullvisitorid"].drop_null().to_pylist())
    total = counts.total()
    heavy_hitters = [
        (visitor_id, row_count, total)
        for visitor_id, row_count in counts.items()
        if row_count * one_in >= total
    ]
    assert sorted(approx_heavy_visitors(spark, data_dir, one_in).collect()) == sorted(
        heavy_hitters
    )
