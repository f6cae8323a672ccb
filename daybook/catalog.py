"""Query registry. Each query takes a SparkSession and a source folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.analytics.agreements import (
    active_subscriptions_daily,
    agreement_spans,
    cohort_retention,
    monthly_churn,
    survival_curve,
)
from daybook.analytics.anomalies import traffic_anomalies
from daybook.analytics.comparisons import (
    monthly_funnel,
    period_to_date_scorecard,
    trailing_measures,
    year_end_projection,
    yoy_daily_comparison,
)
from daybook.analytics.conversion import (
    coupon_effectiveness,
    days_to_first_payment,
    trial_conversion_cohorts,
)
from daybook.analytics.identity import visitor_identity_groups
from daybook.analytics.marketing import signup_touch_attribution, top_campaigns
from daybook.analytics.plan_moves import plan_change_matrix, winback_gaps
from daybook.analytics.robots import approx_heavy_visitors, robot_session_share
from daybook.analytics.rollup import visitor_rollup
from daybook.analytics.sketches import (
    approx_channel_overlap,
    approx_lifetime_quantiles,
    approx_visitor_rollup,
)
from daybook.analytics.starts import starts_cube, yoy_top_movers
from daybook.analytics.visitors import new_and_returning_visitors, rolling_visitors
from daybook.audits.columns import source_validation
from daybook.audits.keys import orphan_references, repeated_keys
from daybook.audits.loads import late_arrival_profile, load_gaps
from daybook.audits.records import (
    invoice_timing_audit,
    platform_move_duplicates,
    subscription_timeline_faults,
)
from daybook.audits.report_gaps import (
    repeat_inflation,
    report_reconciliation,
    signup_fanout_audit,
    start_exclusion_reasons,
    termination_undercount,
)
from daybook.audits.traffic_labels import attribution_coverage, slice_label_mismatches
from daybook.jobs.backfill import daily_report_backfill
from daybook.jobs.publish import daily_report_publish
from daybook.jobs.refresh import daily_report_refresh
from daybook.jobs.session_load import session_load_quarantine
from daybook.models.allocation import unattributed_start_allocation
from daybook.models.churn import churn_risk
from daybook.models.customer_value import customer_value_forecast
from daybook.models.forecast import session_forecast
from daybook.models.journeys import channel_removal_attribution
from daybook.models.payment import payment_propensity
from daybook.models.segments import visitor_segments
from daybook.models.signup import signup_propensity
from daybook.models.trial_effect import trial_launch_effect
from daybook.plans.coupons import coupon_invoices
from daybook.plans.daily import daily_report
from daybook.plans.daily_subscriptions import (
    daily_first_payments,
    daily_starts,
    daily_terminations,
)
from daybook.plans.daily_traffic import daily_sessions, daily_signups
from daybook.plans.draft import (
    draft_first_payments,
    draft_report,
    draft_report_with_starts,
    draft_sessions,
    draft_signups,
    draft_starts,
    draft_subscriptions,
    draft_terminations,
)
from daybook.plans.sessions import session_base
from daybook.plans.subscriptions import latest_recurring_record, subscription_labels
from daybook.revenue.accounts import customer_accounts, signup_to_payment_funnel
from daybook.revenue.billing_health import (
    failed_payment_recovery,
    invoice_source_mismatches,
)
from daybook.revenue.coverage import billing_gaps_and_overlaps
from daybook.revenue.ledger import revenue_month_close
from daybook.revenue.movements import net_revenue_retention, recurring_revenue_movements
from daybook.streaming.attribution import SignupAttribution, stream_signup_attribution
from daybook.streaming.counts import (
    DailySessions,
    HourlySignups,
    stream_daily_sessions,
    stream_signups_yoy,
)
from daybook.streaming.dedup import SessionDedup, stream_session_dedup
from daybook.streaming.job import StreamJob
from daybook.streaming.spells import VisitorSpells, stream_visitor_spells
from daybook.streaming.upserts import (
    FirstCoupons,
    Terminations,
    stream_first_coupon_upsert,
    stream_terminations,
)

_QUERY_FUNCTIONS = (
    # The daily and draft reports and their component queries
    daily_report,
    draft_report,
    draft_report_with_starts,
    coupon_invoices,
    subscription_labels,
    latest_recurring_record,
    session_base,
    daily_sessions,
    daily_signups,
    daily_starts,
    daily_first_payments,
    daily_terminations,
    draft_subscriptions,
    draft_first_payments,
    draft_starts,
    draft_sessions,
    draft_signups,
    draft_terminations,
    # Jobs that persist their results
    daily_report_publish,
    daily_report_refresh,
    daily_report_backfill,
    session_load_quarantine,
    # Audits
    source_validation,
    repeated_keys,
    orphan_references,
    signup_fanout_audit,
    termination_undercount,
    report_reconciliation,
    start_exclusion_reasons,
    subscription_timeline_faults,
    attribution_coverage,
    slice_label_mismatches,
    late_arrival_profile,
    platform_move_duplicates,
    invoice_timing_audit,
    repeat_inflation,
    load_gaps,
    # Analytics
    yoy_daily_comparison,
    period_to_date_scorecard,
    year_end_projection,
    yoy_top_movers,
    trailing_measures,
    monthly_funnel,
    starts_cube,
    agreement_spans,
    active_subscriptions_daily,
    monthly_churn,
    cohort_retention,
    survival_curve,
    trial_conversion_cohorts,
    coupon_effectiveness,
    days_to_first_payment,
    plan_change_matrix,
    approx_lifetime_quantiles,
    visitor_rollup,
    rolling_visitors,
    new_and_returning_visitors,
    traffic_anomalies,
    top_campaigns,
    signup_touch_attribution,
    approx_visitor_rollup,
    approx_channel_overlap,
    approx_heavy_visitors,
    visitor_identity_groups,
    winback_gaps,
    robot_session_share,
    # Revenue
    revenue_month_close,
    customer_accounts,
    recurring_revenue_movements,
    signup_to_payment_funnel,
    billing_gaps_and_overlaps,
    net_revenue_retention,
    failed_payment_recovery,
    invoice_source_mismatches,
    # Models
    channel_removal_attribution,
    unattributed_start_allocation,
    payment_propensity,
    churn_risk,
    signup_propensity,
    session_forecast,
    visitor_segments,
    trial_launch_effect,
    customer_value_forecast,
    # Streams
    stream_daily_sessions,
    stream_session_dedup,
    stream_signup_attribution,
    stream_signups_yoy,
    stream_first_coupon_upsert,
    stream_terminations,
    stream_visitor_spells,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}

_STREAM_JOBS = (
    DailySessions,
    SessionDedup,
    SignupAttribution,
    HourlySignups,
    FirstCoupons,
    Terminations,
    VisitorSpells,
)

# The streaming jobs behind the `stream_` queries, for running them continuously.
STREAMS: dict[str, type[StreamJob]] = {job.name: job for job in _STREAM_JOBS}
