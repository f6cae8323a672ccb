"""Effect of the free trial launch on the number of paying subscriptions.

Uses difference-in-differences on paying subscriptions per session. The counterfactual is each
channel's pre-launch conversion rate, adjusted for seasonality. The seasonal factor is the change in
conversion rate across all channels between the same weeks a year earlier. The trial is assumed to
have no effect on session volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)

from daybook.functions.dates import day_of
from daybook.functions.labels import (
    TRIAL_LAUNCH,
    days_to_pay,
    is_free_trial,
    is_new_subscription,
)
from daybook.functions.measures import sum_if
from daybook.operators.expansion import union_measures
from daybook.plans.sessions import attributions, join_sessions
from daybook.plans.subscriptions import deduplicate_records, with_one_channel
from daybook.report_calendar import (
    ONE_DAY,
    PINNED_RUN_DAY,
    WEEKDAY_ALIGNED_YEAR,
    DayRange,
)
from daybook.sources.schemas import START, TRAFFIC_TABLES
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Source, Warehouse

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96
# Longer windows would overlap the prior-year windows.
MAX_WEEKS = 26
FUNNEL_MEASURES = ("sessions", "signups", "trials", "paying")


def get_comparison_windows(run_day: date, horizon_days: int) -> dict[str, DayRange]:
    """Return the pre- and post-launch windows and their prior-year equivalents.

    All four span the same number of whole weeks, limited so that every subscription's payment
    horizon has elapsed by `run_day`.
    """
    weeks = min(((run_day - TRIAL_LAUNCH).days - horizon_days) // 7, MAX_WEEKS)
    if weeks < 1:
        raise ValueError(
            f"by {run_day}, no week of trials has had {horizon_days} days to pay"
        )
    post_launch = DayRange(
        TRIAL_LAUNCH, TRIAL_LAUNCH + timedelta(weeks=weeks) - ONE_DAY
    )
    windows = {
        "before": post_launch.shifted(-timedelta(weeks=weeks)),
        "after": post_launch,
    }
    return windows | {
        f"{name}_ly": period.shifted(-WEEKDAY_ALIGNED_YEAR)
        for name, period in windows.items()
    }


def _count_funnel_by_channel(
    warehouse: Warehouse, windows: dict[str, DayRange], horizon_days: int
) -> DataFrame:
    """Return one row per channel, with a column for each of `FUNNEL_MEASURES` in each window."""

    def filter_to_windows(df: DataFrame, day: Column) -> DataFrame:
        window_name = coalesce(
            *(when(period.holds(day), name) for name, period in windows.items())
        )
        return df.withColumn("window", window_name).filter(isnotnull("window"))

    sessions_df = filter_to_windows(
        warehouse.web_sessions.filter(isnotnull("sessionid")), col("date_aest")
    )
    signups_df = filter_to_windows(warehouse.signups, day_of("signup_date"))
    traffic_df = (
        union_measures(
            [sessions_df.withColumn("sessions", lit(1)), signups_df], ["sessions"]
        )
        .groupBy("sessionid", "window")
        .agg(
            F.max("sessions").alias("sessions"),
            count_distinct("user_id").alias("signups"),
        )
        .transform(join_sessions, attributions(warehouse, ["channel"]), warehouse)
    )
    starts_df = deduplicate_records(
        filter_to_windows(
            warehouse.subscriptions.filter(is_new_subscription()), day_of(START)
        ),
        "window",
        "dim_channel_key",
        when(is_free_trial(), 1).otherwise(0).alias("trials"),
        when(days_to_pay().between(0, horizon_days), 1).otherwise(0).alias("paying"),
    )
    agg_exprs = [
        sum_if(col("window") == window, measure).alias(f"{measure}_{window}")
        for measure in FUNNEL_MEASURES
        for window in windows
    ]
    facts_df = union_measures(
        [traffic_df, with_one_channel(starts_df, warehouse)], FUNNEL_MEASURES
    )
    return facts_df.groupBy("channel").agg(*agg_exprs)


def _estimate_seasonality(funnel_df: DataFrame) -> tuple[float, float]:
    """Return last year's overall after/before conversion ratio and the variance of its log."""
    columns = (
        "paying_before_ly",
        "sessions_before_ly",
        "paying_after_ly",
        "sessions_after_ly",
    )
    totals = funnel_df.agg(*map(F.sum, columns)).first()
    if not all(totals):
        return 1.0, 0.0
    paying_before, sessions_before, paying_after, sessions_after = totals
    seasonal_factor = (paying_after / sessions_after) / (
        paying_before / sessions_before
    )
    return seasonal_factor, 1 / paying_before + 1 / paying_after


def trial_launch_effect(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    horizon_days: int = 45,
) -> DataFrame:
    """Estimate incremental paying subscriptions per channel, with a 95% confidence interval.

    A subscription is paying if it paid more than $1 within `horizon_days` of its start. Estimates
    are null for channels with no paying subscriptions or no sessions in the pre-launch window.
    """
    warehouse = Warehouse.open(spark, source).check(
        *TRAFFIC_TABLES, "subscriptions", "channels"
    )
    windows = get_comparison_windows(run_day, horizon_days)
    funnel_df = materialize(
        _count_funnel_by_channel(warehouse, windows, horizon_days), "trial-counts"
    )
    seasonal_factor, seasonal_variance = _estimate_seasonality(funnel_df)
    conversion_before = try_divide(nullifzero("paying_before"), "sessions_before")
    expected = col("sessions_after") * conversion_before * seasonal_factor
    effect = col("paying_after") - expected
    # Assume Poisson variance for the observed count and the counts used in the counterfactual.
    relative_variance = try_divide(lit(1), "paying_before") + seasonal_variance
    margin = Z_95 * sqrt(col("paying_after") + expected**2 * relative_variance)
    return funnel_df.filter("paying_before + paying_after + trials_after > 0").select(
        "channel",
        lit(windows["after"].length).alias("window_days"),
        *(
            f"{measure}_{window}"
            for measure in ("sessions", "signups")
            for window in ("before", "after")
        ),
        col("trials_after").alias("trials"),
        "paying_before",
        "paying_after",
        expected.alias("expected_paying"),
        effect.alias("effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        try_divide(effect, expected).alias("relative_effect"),
    )
