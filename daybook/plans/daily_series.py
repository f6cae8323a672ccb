"""Build daily reports for multiple run days in a single pass over the sources.

Every row has a `runs` bitmask with one bit set for each run day that includes it. Joins and
aggregations run once and are materialized as intermediate tables, with one row per day and segment
and one set of measures per run day. Each report is then selected from those tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bitwise_not,
    coalesce,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from daybook.functions.dates import day_of
from daybook.functions.labels import first_invoice_offer, payment_status
from daybook.functions.measures import sum_if
from daybook.operators.expansion import any_role, fan_out, union_measures
from daybook.operators.skew import join_lookup, salted_join
from daybook.plans.coupons import classify_coupons, invoice_sort_key
from daybook.plans.daily import union_report_rows
from daybook.plans.daily_subscriptions import (
    event_counts,
    get_records_with_terminations,
    build_report_roles,
    derive_report_measures,
    join_lookups,
)
from daybook.plans.daily_traffic import (
    DAY_GRAIN,
    WEIGHTS,
    expand_to_periods,
    with_pooled_leap_days,
)
from daybook.plans.layout import (
    REPORT_KEYS,
    SUBSCRIPTION_DIMENSIONS,
    TRAFFIC_DIMENSIONS,
)
from daybook.plans.sessions import (
    left_join_weight,
    attributions,
    is_tracked,
    join_sessions,
    filter_by_sessions,
)
from daybook.report_calendar import ReportCalendar
from daybook.session import SPARSE_ROW_SETTINGS, temporary_defaults
from daybook.sources.schemas import CHANNEL_LABELS, SUBSCRIPTION_KEY
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse, loaded_since


class ReportSeries:
    """Materialized report aggregates for a few run days, valid within the `scratch_scope`.

    With `as_loaded`, each report uses only the rows that were loaded before its run day.
    """

    def __init__(
        self, warehouse: Warehouse, run_days: Iterable[date], as_loaded: bool = False
    ) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse.check()
        self._calendars = [ReportCalendar(day) for day in sorted(set(run_days))]
        self._numbers = range(len(self._calendars))
        self._known = _run_bitmask(
            ~loaded_since(calendar.run_day) if as_loaded else lit(True)
            for calendar in self._calendars
        )
        # Sorting by dimension improves compression, both here and downstream in each report.
        traffic = self._traffic_counts().sortWithinPartitions(
            *TRAFFIC_DIMENSIONS, "day"
        )
        self._traffic = materialize(traffic, "traffic")
        events = self._event_counts().sortWithinPartitions(
            *SUBSCRIPTION_DIMENSIONS, "calendar_date"
        )
        with temporary_defaults(self.spark, SPARSE_ROW_SETTINGS):
            self._events = materialize(events, "events")

    def report_rows(self, calendar: ReportCalendar) -> DataFrame:
        """Return the 42-column report for one of the run days, with one row per key."""
        run_index = self._calendars.index(calendar)
        traffic = self._traffic.filter(_is_in_run(run_index)).select(
            *DAY_GRAIN, f"run_{run_index}.*"
        )
        events = self._events.select(*REPORT_KEYS, f"run_{run_index}.*").filter(
            F.col("events") > 0
        )
        return union_report_rows(
            expand_to_periods(traffic, calendar),
            derive_report_measures(events),
            calendar,
        )

    def _tracked(self) -> Column:
        return self._known.bitwiseAND(_run_bitmask(map(is_tracked, self._calendars)))

    def _session_facts(self) -> DataFrame:
        day = F.col("date_aest")
        period_mask = _run_bitmask(
            day >= calendar.current.first for calendar in self._calendars
        )
        return _with_run_bitmask(
            self._warehouse.web_sessions, self._tracked(), period_mask
        ).select(
            "sessionid",
            day.alias("day"),
            "geonetwork_country",
            "fullvisitorid",
            "runs",
            isnotnull("sessionid").cast("long").alias("sessions"),
        )

    def _signup_facts(self) -> DataFrame:
        warehouse = self._warehouse
        day = day_of("signup_date")
        period_mask = _run_bitmask(
            calendar.current.holds(day) for calendar in self._calendars
        )
        signups = _with_run_bitmask(warehouse.signups, self._known, period_mask)
        signup_counts = signups.groupBy("sessionid", day.alias("day"), "runs").agg(
            count("*").alias("signups")
        )
        tracked = _with_run_bitmask(warehouse.web_sessions, self._tracked())
        signup_sessions = filter_by_sessions(
            warehouse.narrowed(web_sessions=tracked), "web_sessions", signups
        )
        session_counts = (
            warehouse.narrowed(web_sessions=signup_sessions)
            .by_key("web_sessions", "sessionid")
            .groupBy("sessionid", "geonetwork_country", "runs")
            .agg(count("*").alias("session_rows"))
        )
        joined = signup_counts.join(
            _prepare_match_counts(session_counts, "session_rows"), "sessionid", "left"
        )
        return _resolve_matches_per_run(joined, ["geonetwork_country"], ["signups"])

    def _traffic_facts(self) -> DataFrame:
        warehouse = self._warehouse
        facts = union_measures([self._session_facts(), self._signup_facts()], WEIGHTS)
        loaded_channels = _with_run_bitmask(warehouse.session_channels, self._known)
        labels = attributions(
            warehouse.narrowed(session_channels=loaded_channels),
            [*CHANNEL_LABELS, "runs"],
        )
        matches = _prepare_match_counts(labels, "channel_rows")
        joined = join_sessions(
            facts, matches, warehouse, apart=("day", "geonetwork_country")
        )
        return _resolve_matches_per_run(joined, CHANNEL_LABELS, WEIGHTS)

    def _traffic_counts(self) -> DataFrame:
        combined_mask = bit_or("runs").alias("runs")
        weight_sums = [
            sum_if(_is_in_run(run_index), name).alias(f"{name}_{run_index}")
            for run_index in self._numbers
            for name in WEIGHTS
        ]
        measure_structs = [
            struct(
                *(F.sum(f"{name}_{run_index}").alias(name) for name in WEIGHTS),
                count_if(_is_in_run(run_index) & isnotnull("fullvisitorid")).alias(
                    "visitors"
                ),
            ).alias(f"run_{run_index}")
            for run_index in self._numbers
        ]
        facts = with_pooled_leap_days(self._traffic_facts(), self._calendars)
        visitor_totals = facts.groupBy(*DAY_GRAIN, "fullvisitorid").agg(
            combined_mask, *weight_sums
        )
        return visitor_totals.groupBy(*DAY_GRAIN).agg(combined_mask, *measure_structs)

    def _with_labels(self, records: DataFrame) -> DataFrame:
        """Label records, emitting one row per first-invoice offer with its `offer_runs` bitmask.

        A late-arriving invoice can change the offer between run days.
        """
        warehouse = self._warehouse
        coupons = classify_coupons(warehouse.coupons)
        invoices = join_lookup(warehouse.transactions, coupons, "dim_coupon_key")
        first_coupon_aggs = [
            F.min(when(_is_in_run(run_index), invoice_sort_key())).coupon_type.alias(
                f"type_{run_index}"
            )
            for run_index in self._numbers
        ]
        first_coupons = (
            _with_run_bitmask(invoices, self._known)
            .groupBy(SUBSCRIPTION_KEY)
            .agg(*first_coupon_aggs)
        )
        hot_keys = warehouse.hot_keys("subscriptions", SUBSCRIPTION_KEY)
        type_cols = [F.col(f"type_{run_index}") for run_index in self._numbers]
        offers = [
            struct(
                col.alias("type"),
                _run_bitmask(map(col.eqNullSafe, type_cols)).alias("offer_runs"),
            )
            for col in type_cols
        ]
        labels = {
            "coupon_type_first_invoice": first_invoice_offer(F.col("type")),
            "has_paying_subscription": payment_status(),
        }
        joined = salted_join(records, first_coupons, SUBSCRIPTION_KEY, "left", hot_keys)
        return joined.select("*", inline(array_distinct(array(*offers)))).withColumns(
            labels
        )

    def _event_counts(self) -> DataFrame:
        roles_by_run = [build_report_roles(calendar) for calendar in self._calendars]
        # A role sets the same columns on every run day; only its condition differs.
        roles = [
            (
                lit(True),
                variants[0][1]
                | {"runs": _run_bitmask(condition for condition, _ in variants)},
            )
            for variants in zip(*roles_by_run)
        ]
        records = get_records_with_terminations(self._warehouse).filter(
            _run_bitmask(map(any_role, roles_by_run)) != 0
        )
        enriched = join_lookups(self._with_labels(records), self._warehouse)
        events = _with_run_bitmask(
            fan_out(enriched, roles), F.col("runs"), F.col("offer_runs")
        )
        event_cols = {
            f"run_{i}": when(_is_in_run(i), F.col("event")) for i in self._numbers
        }
        measure_structs = [
            struct(*event_counts(name)).alias(name) for name in event_cols
        ]
        return (
            events.withColumns(event_cols).groupBy(*REPORT_KEYS).agg(*measure_structs)
        )


def _run_bitmask(conditions: Iterable[Column]) -> Column:
    """Return a bitmask with bit i set when the i-th condition is true."""
    return sum(
        when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )


def _is_in_run(run_index: int) -> Column:
    return F.col("runs").bitwiseAND(1 << run_index) != 0


def _with_run_bitmask(
    df: DataFrame, run_mask: Column, filter_mask: Column | int = -1
) -> DataFrame:
    """Set `runs` to the bitwise AND of both masks and drop rows that belong to no run."""
    return df.withColumn("runs", run_mask.bitwiseAND(filter_mask)).filter(
        F.col("runs") != 0
    )


def _prepare_match_counts(counts: DataFrame, count_col: str) -> DataFrame:
    """Prepare counts by session ID, labels and runs for a left join and `_resolve_matches_per_run`.

    A row included in one run is included in all later runs, so a session's earliest row covers
    every run in which the session has a match. `matched_runs` is set on that row only.
    """
    row_number = F.row_number().over(
        Window.partitionBy("sessionid").orderBy(desc("runs"))
    )
    annotated = counts.withColumn("matched_runs", when(row_number == 1, F.col("runs")))
    return annotated.withColumnsRenamed({"runs": "match_runs", count_col: "match_rows"})


def _resolve_matches_per_run(
    joined: DataFrame, labels: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Apply left join semantics per run: a fact with no match yet counts once, with null labels."""
    run_mask = F.col("runs")
    matched_cols = {
        "runs": coalesce(run_mask.bitwiseAND(F.col("match_runs")), run_mask),
        **{name: F.col(name) for name in labels},
        **{name: F.col(name) * left_join_weight("match_rows") for name in weights},
    }
    unmatched_cols = {
        "runs": run_mask.bitwiseAND(bitwise_not("matched_runs")),
        **{name: lit(None).cast("string") for name in labels},
        **{name: F.col(name) for name in weights},
    }
    roles = [(cols["runs"] != 0, cols) for cols in (matched_cols, unmatched_cols)]
    return fan_out(joined, roles).drop("match_runs", "match_rows", "matched_runs")
