"""Model tests using brute-force references, holdout labels and known synthetic effects."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import count, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from daybook.catalog import QUERIES
from daybook.definitions import render_sql_definition
from daybook.models import journeys
from daybook.models.trial_effect import trial_launch_effect
from daybook.sources.schemas import (
    FIRST_PAYMENT,
    NON_TRIVIAL_PAYMENT,
    START,
    TERMINATION,
)
from daybook.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql, fetch_sql_rows
from tests.rows import channel_row, make_subscription, session

# SQL for each propensity model's scoring population and observed labels.
OUTCOMES = {
    "payment_propensity": render_sql_definition("payment_outcomes"),
    "churn_risk": render_sql_definition("churn_outcomes"),
    "signup_propensity": render_sql_definition("signup_outcomes"),
}


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_auc(labels, scores):
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.mark.parametrize(
    ("name", "least_area", "largest_bias"),
    [
        ("payment_propensity", 0.72, 0.08),
        ("churn_risk", 0.80, 0.08),
        ("signup_propensity", 0.72, 0.03),
    ],
)
def test_holdout_auc_and_bias_meet_thresholds(
    spark, medium_dir, name, least_area, largest_bias
):
    scored = QUERIES[name](spark, medium_dir).toArrow()
    assert_same_rows(scored.select([0, 1]), run_sql(medium_dir, OUTCOMES[name]))
    labels = scored[1].to_pandas()
    scores = scored[2].to_pandas()
    assert compute_auc(labels, scores) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=largest_bias)


@pytest.mark.parametrize("name", OUTCOMES)
def test_edge_case_rows_are_scored_exactly_once(spark, awkward_dir, as_if_large, name):
    scored = QUERIES[name](spark, awkward_dir).toArrow()
    assert_same_rows(scored.select([0, 1]), run_sql(awkward_dir, OUTCOMES[name]))
    assert all(0 <= score <= 1 for score in scored[2].to_pylist())


def remove_future_data(warehouse, model_name):
    """Return the warehouse without data that could leak the outcomes of the scored rows."""
    subscriptions = warehouse.subscriptions
    transactions = warehouse.transactions
    event_cols = (FIRST_PAYMENT, NON_TRIVIAL_PAYMENT, TERMINATION)
    if model_name == "payment_propensity":
        masked_cols = {
            col: expr(f"if({START} < '2020-08-01', {col}, NULL)") for col in event_cols
        }
        return warehouse.narrowed(subscriptions=subscriptions.withColumns(masked_cols))
    if model_name == "churn_risk":
        masked_cols = {
            col: expr(f"if({col} < '2021-05-01', {col}, NULL)") for col in event_cols
        }
        return warehouse.narrowed(
            subscriptions=subscriptions.withColumns(masked_cols),
            subscription_transactions=transactions.where("dim_date_key < 20210501"),
        )
    earlier_sessions = warehouse.web_sessions.where("date_aest < '2020-08-01'")
    return warehouse.narrowed(
        signups=warehouse.signups.join(earlier_sessions, "sessionid", "semi")
    )


@pytest.mark.parametrize("name", OUTCOMES)
def test_scores_have_no_target_leakage(spark, small_dir, name):
    warehouse = Warehouse.open(spark, small_dir)
    full_result = QUERIES[name](spark, warehouse).toArrow()
    masked_result = QUERIES[name](spark, remove_future_data(warehouse, name)).toArrow()
    assert any(full_result[1].to_pylist()) and not any(masked_result[1].to_pylist())
    assert_same_rows(masked_result.select([0, 2]), full_result.select([0, 2]))


def test_model_trained_on_single_class_still_scores(spark, tables):
    source_dir = tables(
        subscriptions=[
            make_subscription(1, "2020-01-01"),
            make_subscription(2, "2021-01-01"),
        ]
    )
    scored_df = QUERIES["payment_propensity"](spark, source_dir)
    assert scored_df.collect() == [(2, False, pytest.approx(1 / 3))]


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    result = QUERIES["session_forecast"](spark, large_dir).toArrow().to_pandas()
    naive = run_sql(large_dir, render_sql_definition("naive_forecast")).to_pandas()
    assert (
        abs(result.forecast - result.actual).sum()
        < 0.9 * abs(naive.forecast - naive.actual).sum()
    )
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.1)


def test_forecast_covers_known_countries_and_ignores_future_rows(spark, data_dir):
    forecast = QUERIES["session_forecast"]
    warehouse = Warehouse.open(spark, data_dir)
    earlier_sessions = warehouse.web_sessions.where("date_aest < '2021-07-04'")
    history = warehouse.narrowed(web_sessions=earlier_sessions)
    full_result = forecast(spark, warehouse)
    naive = run_sql(data_dir, render_sql_definition("naive_forecast"))
    assert_same_rows(full_result.drop("forecast"), naive.drop_columns("forecast"))
    assert_same_rows(
        full_result.drop("actual"), forecast(spark, history).drop("actual")
    )


def test_segments_are_compact_and_assign_visitors_to_nearest_centroid(spark, data_dir):
    visitors = QUERIES["visitor_segments"](spark, data_dir).toArrow()
    expected_features = run_sql(data_dir, render_sql_definition("visitor_habits"))
    assert_same_rows(visitors.drop_columns("segment"), expected_features)
    points = np.log1p(visitors.select([1, 2, 3]).to_pandas().to_numpy(float))
    labels = visitors["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.32 * points.var(
        axis=0
    ).sum() * len(points)


@pytest.mark.parametrize(("different", "used"), [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tables, different, used
):
    days = [date(2019, 1, 1)] * 500 + [date(2019, 1, 1 + n) for n in range(different)]
    sessions = [
        session(f"s{n}", str(day), visitor=f"v{n}") for n, day in enumerate(days)
    ]
    visitors = QUERIES["visitor_segments"](spark, tables(web_sessions=sessions))
    assert {row.segment for row in visitors.collect()} == set(range(used))


def reference_signup_probability(transition_counts, removed_channel=None):
    """Compute the signup probability by iterating the Markov chain until it converges."""
    outgoing_counts = Counter()
    for (source, _), frequency in transition_counts.items():
        outgoing_counts[source] += frequency
    transient_probs = {"(start)": 1.0}
    signup_prob = 0.0
    while sum(transient_probs.values()) > 1e-14:
        next_probs = defaultdict(float)
        for (source, target), frequency in transition_counts.items():
            next_probs[target] += (
                transient_probs.get(source, 0) * frequency / outgoing_counts[source]
            )
        signup_prob += next_probs["(signup)"]
        transient_probs = {
            state: next_probs[state]
            for state in outgoing_counts
            if state != removed_channel
        }
    return signup_prob


def test_removal_effects_match_reference_markov_chain(spark, data_dir, as_if_large):
    transition_counts = Counter()
    touch_counts = Counter()
    for channels, converted in fetch_sql_rows(
        data_dir, render_sql_definition("visitor_journeys")
    ):
        transition_counts.update(
            pairwise(["(start)", *channels, "(signup)" if converted else "(loss)"])
        )
        touch_counts.update(channels)
    rows = journeys.channel_removal_attribution(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(touch_counts.items())
    base_prob = reference_signup_probability(transition_counts)
    for row in rows:
        removal_prob = reference_signup_probability(transition_counts, row.channel)
        assert row[2:] == pytest.approx(
            (base_prob, removal_prob, 1 - removal_prob / base_prob), abs=1e-10
        )


def test_removal_effect_is_null_without_signups(spark, tables):
    source_dir = tables(
        web_sessions=[session("s")], session_channels=[channel_row("s")]
    )
    assert journeys.channel_removal_attribution(spark, source_dir).collect() == [
        ("Email", 1, 0, 0, None)
    ]


def test_start_allocation_matches_row_by_row_reference(spark, data_dir):
    starts = fetch_sql_rows(data_dir, render_sql_definition("located_starts"))
    weights = known_counts = Counter(start for start in starts if None not in start)
    candidate_cells = [
        [
            cell
            for cell in known_counts
            if all(value in (None, label) for value, label in zip(start, cell))
        ]
        for start in starts
    ]
    for _ in range(20):
        allocated = defaultdict(float)
        for cells in candidate_cells:
            for cell in cells:
                allocated[cell] += weights[cell] / sum(
                    weights[other] for other in cells
                )
        weights = allocated
    rows = QUERIES["unattributed_start_allocation"](spark, data_dir).collect()
    expected = [
        (*cell, known_counts[cell], pytest.approx(weights[cell]))
        for cell in sorted(known_counts)
    ]
    assert sorted(rows) == expected


def test_trial_effect_controls_for_growth_and_seasonality(spark, tables):
    """Each spring, traffic doubles and conversion rises 50%. The trial lifts only Email."""
    weeks = {"2020-01-06": (100, 20, 20), "2020-03-02": (200, 60, 60)}
    weeks |= {"2021-01-04": (400, 80, 80), "2021-03-01": (800, 480, 240)}
    sessions = []
    channel_rows = []
    records = []
    ids = count()
    for start, (num_sessions, *payer_counts) in weeks.items():
        late_payment_date = str(date.fromisoformat(start) + timedelta(days=46))
        for key, (channel, num_payers) in enumerate(
            zip(["Email", "Social"], payer_counts), start=1
        ):
            for session_id in [f"s{next(ids)}" for _ in range(num_sessions)]:
                sessions += [session(session_id, start)] * 2
                channel_rows.append(channel_row(session_id, channel))
            records += [
                make_subscription(next(ids), start, paid=start, channel=key)
                for _ in range(num_payers)
            ]
            records += [
                make_subscription(
                    next(ids), start, paid=late_payment_date, channel=key
                ),
                records[-1],
            ]
    records.append(
        make_subscription(next(ids), "2021-03-01", paid="2021-03-01", channel=None)
    )
    source_dir = tables(
        web_sessions=sessions, session_channels=channel_rows, subscriptions=records
    )

    by_channel = {
        row.channel: row for row in trial_launch_effect(spark, source_dir).collect()
    }
    assert (
        by_channel["Email"].effect,
        by_channel["Email"].relative_effect,
    ) == pytest.approx((240, 1))
    assert by_channel["Social"].effect == pytest.approx(0, abs=1e-9)
    assert by_channel["Email"].effect_low > 0 > by_channel["Social"].effect_low
    assert (by_channel[None].paying_after, by_channel[None].effect) == (1, None)


def test_trial_effect_requires_one_week_of_matured_trials(spark, small_dir):
    with pytest.raises(ValueError, match="no week of trials"):
        trial_launch_effect(spark, small_dir, run_day=date(2021, 3, 1))
