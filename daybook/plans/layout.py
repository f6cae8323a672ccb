"""Report key and measure columns, and the mapping of dates to the two report periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from daybook.functions.dates import add_one_year
from daybook.operators.expansion import Role
from daybook.sources.schemas import CHANNEL_LABELS

# Period labels of the daily report and of the draft report.
CURRENT_YEAR = "Current Year"
LAST_YEAR = "Last Year"
DRAFT_CURRENT, DRAFT_LAST = "C", "L"

TRAFFIC_DIMENSIONS = (*CHANNEL_LABELS, "geonetwork_country")
SUBSCRIPTION_DIMENSIONS = (
    *TRAFFIC_DIMENSIONS,
    "initial_plan",
    "coupon_type_first_invoice",
    "has_paying_subscription",
)
TRAFFIC_KEYS = ("period", "calendar_date", *TRAFFIC_DIMENSIONS)
REPORT_KEYS = ("period", "calendar_date", *SUBSCRIPTION_DIMENSIONS)

LAST_YEAR_SUFFIX = "_ly"


def last_year_names(*measures: str) -> tuple[str, ...]:
    return tuple(name + LAST_YEAR_SUFFIX for name in measures)


TRAFFIC_MEASURES = ("sessions", "visitors", "signups")
START_MEASURES = (
    "first_subs",
    "return_subs",
    "total_subs",
    "first_subs_annual",
    "return_subs_annual",
    "total_subs_annual",
)
PAYMENT_MEASURES = tuple(f"{name}_payment" for name in START_MEASURES)
BASE_MEASURES = (*TRAFFIC_MEASURES, *START_MEASURES, *PAYMENT_MEASURES, "terminations")

# Measures used in summaries. They are additive across days and dimensions and are never null.
HEADLINE_MEASURES = (
    "sessions",
    "signups",
    "total_subs",
    "total_subs_payment",
    "terminations",
)
# Measures whose deltas a refresh reports for every changed row.
DELTA_MEASURES = (*TRAFFIC_MEASURES, "total_subs", "total_subs_payment", "terminations")

_SUBSCRIPTION_COLUMNS = (
    *START_MEASURES,
    *last_year_names(*START_MEASURES),
    *PAYMENT_MEASURES,
    *last_year_names(*PAYMENT_MEASURES),
)

# Both reports have the same 32 measures, each in the column order that its consumers rely on.
DAILY_MEASURES = (
    *TRAFFIC_MEASURES,
    *last_year_names("signups"),
    *_SUBSCRIPTION_COLUMNS,
    "terminations",
    *last_year_names("terminations", "sessions", "visitors"),
)
DRAFT_MEASURES = (
    *TRAFFIC_MEASURES,
    "terminations",
    *last_year_names(*TRAFFIC_MEASURES, "terminations"),
    *_SUBSCRIPTION_COLUMNS,
)


def period_roles(
    day: Column, in_current: Column, in_last_year: Column, **extra: Column
) -> list[Role]:
    """Return the daily report's `fan_out` roles: on the row's own date, and one year later."""
    return [
        (in_current, {"period": lit(CURRENT_YEAR), "calendar_date": day, **extra}),
        (
            in_last_year,
            {"period": lit(LAST_YEAR), "calendar_date": add_one_year(day), **extra},
        ),
    ]


def measures_by_period(columns: Sequence[str], last_year_label: str) -> list[Column]:
    """Map base measures to the report columns of each row's period, setting the others to 0."""
    is_last_year = col("period") == last_year_label
    is_current = ~is_last_year
    return [
        when(
            is_last_year if name.endswith(LAST_YEAR_SUFFIX) else is_current,
            col(name.removesuffix(LAST_YEAR_SUFFIX)),
        )
        .otherwise(0)
        .alias(name)
        for name in columns
    ]
