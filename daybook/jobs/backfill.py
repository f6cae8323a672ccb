"""Backfill point-in-time snapshots of the daily report for past run days."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from daybook.functions.measures import sums
from daybook.jobs.publish import StoredReport, publish_report
from daybook.operators.expansion import union_tables
from daybook.plans.daily import merge_period_measures
from daybook.plans.daily_series import ReportSeries
from daybook.plans.layout import HEADLINE_MEASURES
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.sources.scratch import create_scratch_folder, scratch_scope
from daybook.sources.warehouse import Source, Warehouse

# Both sides of a year boundary, where every report window shifts, plus the pinned run day.
DEFAULT_RUN_DAYS = (date(2020, 12, 31), date(2021, 1, 1), PINNED_RUN_DAY)

# Maximum number of snapshots that share one source scan. Each one widens the rows of that scan.
MAX_CONCURRENT_SNAPSHOTS = 3


def backfill_snapshots(
    warehouse: Warehouse, folder: str, run_days: Iterable[date]
) -> DataFrame:
    """Write one snapshot per run day from the rows loaded before it, and return their union.

    Each snapshot is committed independently to `<folder>/run_day=<day>`. A rerun skips the
    committed snapshots and rebuilds the rest.
    """
    paths = {day: f"{folder}/run_day={day}" for day in sorted(set(run_days))}
    if not paths:
        raise ValueError("a backfill needs at least one run day")
    spark = warehouse.check().spark
    reports = {day: StoredReport(spark, path) for day, path in paths.items()}
    missing_days = [day for day in reports if not reports[day].exists()]
    for batch_start in range(0, len(missing_days), MAX_CONCURRENT_SNAPSHOTS):
        batch_days = missing_days[batch_start : batch_start + MAX_CONCURRENT_SNAPSHOTS]
        with scratch_scope():
            series = ReportSeries(warehouse, batch_days, as_loaded=True)
            for day in batch_days:
                publish_report(warehouse.loaded_before(day), paths[day], day, series)
    return union_tables(
        reports[day].read().withColumn("run_day", lit(day)) for day in reports
    )


def snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """Return the row count, date range and headline measures for each snapshot and period."""
    return (
        merge_period_measures(snapshots)
        .groupBy("run_day", "period")
        .agg(
            count("*").alias("report_rows"),
            F.min("calendar_date").alias("min_calendar_date"),
            F.max("calendar_date").alias("max_calendar_date"),
            *sums(HEADLINE_MEASURES),
        )
    )


def daily_report_backfill(
    spark: SparkSession,
    source: Source,
    run_days: Iterable[date] = DEFAULT_RUN_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """Backfill the report for past run days and return the totals for each snapshot."""
    folder = folder or create_scratch_folder(spark, "snapshots")
    return snapshot_totals(
        backfill_snapshots(Warehouse.open(spark, source), folder, run_days)
    )
