"""Month-end close: a persisted ledger of billed and recognized revenue.

Each close uses the latest version of each invoice loaded by the end of that month. Late-arriving
versions are posted in their load month as adjustments to the amounts already posted, so closed
months are immutable. Any number of months can be closed in a single pass over the invoices.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
)

from daybook.functions.dates import day_of, month_from_number, month_key, month_number
from daybook.functions.measures import sums
from daybook.operators.series import fill_missing_months, running_sum
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.revenue.invoices import (
    prorate_cents,
    invoice_rejection_reason,
    get_latest_versions,
    service_days,
)
from daybook.session import SMALL_PARTITION_SETTINGS, temporary_defaults
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Source, Warehouse

AMOUNT_COLUMNS = ("billed_cents", "recognized_cents", "catch_up_cents")


def _load_month(min_month: int) -> Column:
    return greatest(month_number(day_of("loaded_at")), lit(min_month))


def _cents_recognized_before(month: Column) -> Column:
    elapsed_days = datediff(month_from_number(month), "service_start")
    return prorate_cents(greatest(lit(0), least(elapsed_days, service_days())))


def build_ledger_entries(
    invoices: DataFrame, opening_month: int, months: range
) -> DataFrame:
    """Build ledger entries per invoice and month, rolling earlier activity into `opening_month`.

    A version is posted in the month it becomes the latest (`since`), accrues revenue while it is
    current, and is reversed in the month it is superseded (`until`). `catch_up_cents` is the part
    of the change in recognized revenue that relates to service days before the entry's month.
    """
    invoice_window = Window.partitionBy("invoice_id").orderBy("since")
    month = col("month")
    since = col("since")
    until = col("until")
    loaded_invoices = invoices.filter(_load_month(opening_month) < months.stop)
    effective_versions = (
        get_latest_versions(loaded_invoices, _load_month(opening_month).alias("since"))
        .withColumn("newest", F.max("version").over(invoice_window))
        .filter("version = newest")
        .withColumn("until", lead(since, default=months.stop).over(invoice_window))
        .filter("is_paid")
    )
    last_accrual_month = greatest(since, least(month_number("service_end"), until))
    posting_month = explode(
        array_union(sequence(since, last_accrual_month), array(until))
    )
    is_current = (month < until).cast("int")
    was_current = (month > since).cast("int")
    amounts = [
        (is_current - was_current) * col("amount_cents"),
        is_current * _cents_recognized_before(month + 1)
        - was_current * _cents_recognized_before(month),
        (is_current - was_current) * _cents_recognized_before(month),
    ]
    return (
        effective_versions.withColumn("month", posting_month)
        .filter(month.between(months[0], months[-1]))
        .groupBy("invoice_id", "month")
        .agg(
            *(
                F.sum(amount).alias(name)
                for name, amount in zip(AMOUNT_COLUMNS, amounts)
            )
        )
        .filter(" OR ".join(f"{name} != 0" for name in AMOUNT_COLUMNS))
    )


class Ledger:
    """A revenue ledger with `entries` for closed months and a `quarantine` for invalid rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.entries = VersionedTable(
            spark, f"{folder}/entries", partition_by=["month"]
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", partition_by=["month"]
        )

    def close(self, warehouse: Warehouse, run_day: date | None = None) -> None:
        """Close all open months that have ended by `run_day` (default: today).

        Each table tracks its own progress, so an interrupted run is safe to retry. A new ledger
        opens one month before the first month of the daily report.
        """
        finished_months = ReportCalendar.on(run_day).finished_months
        opening_month = self.quarantine.properties().get(
            "opening", finished_months[0] - 1
        )
        invoices = warehouse.invoices
        if months := self._open_months(self.quarantine, opening_month, finished_months):
            checked_invoices = invoices.withColumns(
                {
                    "reason": invoice_rejection_reason(),
                    "month": _load_month(opening_month),
                }
            )
            should_quarantine = isnotnull("reason") & col("month").between(
                months[0], months[-1]
            )
            self._book(
                self.quarantine,
                checked_invoices.filter(should_quarantine),
                opening_month,
                months,
            )
        if months := self._open_months(self.entries, opening_month, finished_months):
            self._book(
                self.entries,
                build_ledger_entries(invoices, opening_month, months),
                opening_month,
                months,
            )

    def totals(self) -> DataFrame:
        """Return totals and deferred revenue for each closed month after the opening month."""
        properties = self.entries.properties()
        months = range(properties["opening"] + 1, properties["first_open"])
        by_month = self.entries.read().groupBy(
            month_number("calendar_month").alias("month")
        )
        deferred_change = col("billed_cents") - col("recognized_cents")
        return (
            fill_missing_months(by_month.agg(*sums(AMOUNT_COLUMNS)), months)
            .withColumn("deferred_cents", running_sum(deferred_change, [], "month"))
            .filter(col("month") >= months.start)
            .select(
                month_from_number("month").alias("calendar_month"),
                *AMOUNT_COLUMNS,
                "deferred_cents",
            )
        )

    @staticmethod
    def _open_months(
        table: VersionedTable, opening_month: int, finished_months: range
    ) -> range:
        return range(
            table.properties().get("first_open", opening_month), finished_months.stop
        )

    def _book(
        self, table: VersionedTable, df: DataFrame, opening_month: int, months: range
    ) -> None:
        month_start = month_from_number("month")
        output_df = df.withColumns(
            {"calendar_month": month_start, "month": month_key(month_start)}
        )
        with temporary_defaults(self._spark, SMALL_PARTITION_SETTINGS):
            table.append(
                output_df.hint("rebalance", "month"),
                opening=opening_month,
                first_open=months.stop,
            )


def revenue_month_close(
    spark: SparkSession,
    source: Source,
    run_day: date = PINNED_RUN_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Close all finished months in the ledger and return billed, recognized and deferred revenue."""
    ledger = Ledger(spark, folder or create_scratch_folder(spark, "ledger"))
    ledger.close(Warehouse.open(spark, source), run_day)
    return ledger.totals()
