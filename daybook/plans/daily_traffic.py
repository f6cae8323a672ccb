"""Traffic metrics for the daily report: sessions, visitors and signups.

Sessions and signups are converted to weighted fact rows with a common schema. They then share one
attribution join and one aggregation, whose result is reused for both periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    last_day,
    lit,
    when,
)

from daybook.functions.dates import day_of
from daybook.functions.measures import sums
from daybook.operators.expansion import fan_out, union_measures
from daybook.plans.layout import TRAFFIC_KEYS, TRAFFIC_DIMENSIONS, period_roles
from daybook.plans.sessions import (
    left_join_weight,
    restrict_channels_to_sessions,
    attributions,
    is_tracked,
    join_sessions,
    filter_by_sessions,
)
from daybook.report_calendar import ONE_DAY, PINNED_RUN_DAY, ReportCalendar
from daybook.sources.schemas import CHANNEL_LABELS, SESSION_TABLES, TRAFFIC_TABLES
from daybook.sources.warehouse import Source, Warehouse

# Predicate on the event date, for callers that need only part of the report.
DayFilter = Callable[[Column], Column]

WEIGHTS = ("sessions", "signups")
DAY_GRAIN = ("day", "pooled", *TRAFFIC_DIMENSIONS)


def session_facts(
    warehouse: Warehouse, calendar: ReportCalendar, wanted: DayFilter = isnotnull
) -> DataFrame:
    """Return reportable session rows with their `day`, country, visitor and `sessions` weight.

    A row with a null session id has weight 0 but still counts toward visitors. The window's upper
    bound applies only to the tracker's `date_key`, so a few rows are dated on the run day.
    """
    day = col("date_aest")
    in_report = is_tracked(calendar) & (day >= calendar.current.first) & wanted(day)
    return warehouse.web_sessions.filter(in_report).select(
        "sessionid",
        day.alias("day"),
        "geonetwork_country",
        "fullvisitorid",
        isnotnull("sessionid").cast("long").alias("sessions"),
    )


def signup_facts(
    warehouse: Warehouse, calendar: ReportCalendar, wanted: DayFilter = isnotnull
) -> DataFrame:
    """Return reportable signups by session, `day` and country, with a `signups` weight.

    A signup counts once per tracked row of its session. Both sides are aggregated before the join,
    so a placeholder id has one row per day on the left and one per country on the right.
    """
    day = day_of("signup_date")
    signups = warehouse.signups.filter(calendar.current.holds(day) & wanted(day))
    per_day = signups.groupBy("sessionid", day.alias("day")).agg(
        count("*").alias("signup_rows")
    )
    tracked = warehouse.narrowed(
        web_sessions=warehouse.web_sessions.filter(is_tracked(calendar))
    )
    per_country = (
        filter_by_sessions(tracked, "web_sessions", signups)
        .groupBy("sessionid", "geonetwork_country")
        .agg(count("*").alias("session_rows"))
    )
    weight = col("signup_rows") * left_join_weight("session_rows")
    return per_day.join(per_country, "sessionid", "left").select(
        "sessionid", "day", "geonetwork_country", weight.alias("signups")
    )


def with_attributions(
    facts: DataFrame, warehouse: Warehouse, labels: Sequence[str] = CHANNEL_LABELS
) -> DataFrame:
    """Join facts to their session's attributions and multiply their weights by `channel_rows`.

    A single task produces all signup facts of a placeholder id, so they are salted by day and
    country.
    """
    salt_columns = ("day", "geonetwork_country")
    joined = join_sessions(
        facts, attributions(warehouse, labels), warehouse, apart=salt_columns
    )
    multiplier = left_join_weight("channel_rows")
    weights = {
        name: col(name) * multiplier for name in WEIGHTS if name in facts.columns
    }
    return joined.withColumns(weights).drop("sessionid", "channel_rows")


def build_traffic_facts(
    warehouse: Warehouse,
    calendar: ReportCalendar,
    labels: Sequence[str],
    wanted: DayFilter,
) -> DataFrame:
    """Union session and signup facts and add the given attribution levels."""
    fact_dfs = [
        build(warehouse, calendar, wanted) for build in (session_facts, signup_facts)
    ]
    return with_attributions(union_measures(fact_dfs, WEIGHTS), warehouse, labels)


def aggregate_periods(
    facts: DataFrame, calendar: ReportCalendar, *measures: Column
) -> DataFrame:
    """Aggregate traffic facts by period, report date and traffic dimensions.

    Each day is aggregated once and reused for both periods. The exception is 28 and 29 February
    of a leap year: both map to 28 February a year later, where a visitor seen on both days must
    count once, so their facts are also aggregated together as one pooled day.
    """
    per_day = (
        with_pooled_leap_days(facts, [calendar]).groupBy(*DAY_GRAIN).agg(*measures)
    )
    return expand_to_periods(per_day, calendar)


def with_pooled_leap_days(
    facts: DataFrame, calendars: Sequence[ReportCalendar]
) -> DataFrame:
    """Add `pooled` copies of leap-year 28 and 29 February facts, dated 29 February."""
    day = col("day")
    needs_pooling = _is_pooled_day(calendars)
    roles = [
        (lit(True), {"day": day, "pooled": lit(False)}),
        (
            needs_pooling,
            {"day": when(needs_pooling, last_day(day)), "pooled": lit(True)},
        ),
    ]
    return fan_out(facts, roles)


def expand_to_periods(per_day: DataFrame, calendar: ReportCalendar) -> DataFrame:
    """Expand measures at `DAY_GRAIN` to one row per applicable period, keyed by `TRAFFIC_KEYS`."""
    day, pooled = col("day"), col("pooled")
    in_last_year = calendar.last_year.holds(day) & (
        pooled == _is_pooled_day([calendar])
    )
    expanded = fan_out(per_day, period_roles(day, ~pooled, in_last_year))
    return expanded.select(*TRAFFIC_KEYS, *per_day.columns[len(DAY_GRAIN) :])


def _is_pooled_day(calendars: Sequence[ReportCalendar]) -> Column:
    leap_days = sorted(
        {day for calendar in calendars for day in calendar.last_year.leap_days()}
    )
    return col("day").isin(
        [*leap_days, *(leap_day - ONE_DAY for leap_day in leap_days)]
    )


def _visitor_count() -> Column:
    return count_distinct("fullvisitorid").alias("visitors")


def build_traffic_rows(
    warehouse: Warehouse, calendar: ReportCalendar, wanted: DayFilter
) -> DataFrame:
    """Count sessions, visitors and signups by period, report date and traffic dimensions."""
    facts = build_traffic_facts(warehouse, calendar, CHANNEL_LABELS, wanted)
    return aggregate_periods(facts, calendar, *sums(WEIGHTS), _visitor_count())


def daily_sessions(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count sessions and distinct visitors by day, channel and country, for both periods."""
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES)
    calendar = ReportCalendar(run_day)
    facts = with_attributions(session_facts(warehouse, calendar), warehouse)
    return aggregate_periods(facts, calendar, *sums(["sessions"]), _visitor_count())


def daily_signups(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Count signups by day and by their session's channel and country, for both periods."""
    warehouse = Warehouse.open(spark, source).check(*TRAFFIC_TABLES)
    calendar = ReportCalendar(run_day)
    signups = signup_facts(warehouse, calendar)
    facts = with_attributions(
        signups, restrict_channels_to_sessions(warehouse, warehouse.signups)
    )
    return aggregate_periods(facts, calendar, *sums(["signups"]))
