"""Publish the daily report as files for dashboards."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from daybook.functions.dates import month_key, month_of
from daybook.functions.measures import sums
from daybook.plans.daily import merge_period_measures, report_rows
from daybook.plans.daily_series import ReportSeries
from daybook.plans.layout import CURRENT_YEAR, HEADLINE_MEASURES, LAST_YEAR
from daybook.report_calendar import ONE_DAY, PINNED_RUN_DAY, ReportCalendar
from daybook.session import (
    SMALL_PARTITION_SETTINGS,
    SPARSE_ROW_SETTINGS,
    temporary_defaults,
)
from daybook.sources.scratch import create_scratch_folder, scratch_scope
from daybook.sources.versioned import Partition, VersionedTable
from daybook.sources.warehouse import Source, Warehouse


class StoredReport(VersionedTable):
    """The persisted daily report, partitioned by period and month and tagged with its run day.

    A refresh does not rewrite unchanged months, so the authoritative `last_date` comes from the
    commit metadata rather than the data files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, partition_by=["period", "month"])

    def calendar(self) -> ReportCalendar:
        return ReportCalendar(date.fromisoformat(self.properties()["run_day"]))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        df = super().read(partitions).drop("month")
        return df.withColumn("last_date", lit(self.calendar().last_date))

    def store(
        self,
        report: DataFrame,
        calendar: ReportCalendar,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite all or the given partitions. Readers see the old version until the commit."""
        df = report.withColumn("month", report_month()).hint(
            "rebalance", "period", "month"
        )
        properties = {
            "run_day": str(calendar.run_day),
            "last_date": str(calendar.last_date),
        }
        with temporary_defaults(
            self._spark, SMALL_PARTITION_SETTINGS | SPARSE_ROW_SETTINGS
        ):
            if partitions is None:
                self.replace(df, **properties)
            else:
                self.replace_partitions(df, partitions, **properties)

    def expose(self, view: str) -> None:
        """Create or replace a permanent catalog view over the latest version for SQL clients."""
        columns = self.read().columns
        root = self._data.uri()
        if not (folders := self._folders()):
            raise FileNotFoundError(
                f"the stored report is empty, so {view} is left as it was"
            )
        selects = []
        for period in (CURRENT_YEAR, LAST_YEAR):
            literals = {
                "last_date": f"DATE '{self.calendar().last_date}'",
                "period": f"'{period}'",
            }
            projection = ", ".join(
                f"{literals.get(name, name)} AS {name}" for name in columns
            )
            if paths := ",".join(
                folder for folder in folders if f"/period={period}/" in folder
            ):
                selects.append(
                    f"SELECT {projection} FROM parquet.`{root.replace('`', '``')}/{{{paths}}}`"
                )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}"
        )


def report_month() -> Column:
    return month_key("calendar_date")


def publish_report(
    warehouse: Warehouse,
    folder: str,
    run_day: date | None = None,
    series: ReportSeries | None = None,
) -> StoredReport:
    """Build the report for a run day (default: today) and overwrite any existing report.

    Pass a `series` that includes the run day to reuse its counts and avoid another warehouse scan.
    """
    calendar = ReportCalendar.on(run_day)
    table = StoredReport(warehouse.spark, folder)
    report = (
        series.report_rows(calendar) if series else report_rows(warehouse, calendar)
    )
    table.store(report, calendar)
    return table


def control_totals(report: DataFrame) -> DataFrame:
    """Return row counts and headline measures per period and month for dashboard reconciliation."""
    month = month_of("calendar_date").alias("calendar_month")
    return (
        merge_period_measures(report)
        .groupBy("last_date", "period", month)
        .agg(count("*").alias("report_rows"), *sums(HEADLINE_MEASURES))
    )


def daily_report_publish(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Publish the report for two consecutive run days and return the final control totals."""
    warehouse = Warehouse.open(spark, source)
    folder = folder or create_scratch_folder(spark, "report")
    with scratch_scope():
        series = ReportSeries(warehouse, [run_day - ONE_DAY, run_day])
        publish_report(warehouse, folder, run_day - ONE_DAY, series)
        table = publish_report(warehouse, folder, run_day, series)
    table.expire(grace=timedelta(0))
    return control_totals(table.read())
