"""Failure recovery tests for the ledger and accounts table, and value forecast backtests."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from daybook.definitions import render_sql_definition
from daybook.models.customer_value import customer_value_forecast
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.revenue.accounts import publish_accounts
from daybook.revenue.ledger import Ledger
from daybook.sources.schemas import START, TERMINATION
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql, fetch_sql_rows
from tests.rows import append_source_file, make_invoice_version
from tests.stopping import stopped_at_commit


def test_incremental_close_with_failed_commit_matches_full_close(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.open(spark, awkward_dir)
    ledger = Ledger(spark, str(tmp_path))
    ledger.close(warehouse, date(2021, 2, 15))
    initial_paths = ledger.entries.live_paths()
    with stopped_at_commit("entries/commits"):
        ledger.close(warehouse, PINNED_RUN_DAY)
    for _ in range(2):
        ledger.close(warehouse, PINNED_RUN_DAY)
    assert_same_rows(
        ledger.totals(),
        run_sql(awkward_dir, render_sql_definition("revenue_month_close")),
    )
    assert set(initial_paths) < set(ledger.entries.live_paths())
    loaded_df = warehouse.invoices.filter("loaded_at < '2021-08-01'")
    invalid_df = loaded_df.filter(
        "(amount_cents >= 0 AND service_end > service_start) IS NOT TRUE"
    )
    assert_same_rows(ledger.quarantine.read().select(invalid_df.columns), invalid_df)


def test_late_invoice_posts_catch_up_and_invalid_rows_are_quarantined_with_reason(
    spark, tables, tmp_path
):
    invalid_cases = [
        ("2021-03-31", None),
        ("2021-03-31", -1),
        ("2021-03-01", 5),
        (None, 5),
    ]
    data_dir = tables(
        invoices=[
            make_invoice_version(invoice_id, 1, "2021-03-01", *case)
            for invoice_id, case in enumerate(invalid_cases)
        ]
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.close(Warehouse.open(spark, data_dir), date(2021, 4, 1))
    append_source_file(
        data_dir,
        "invoices",
        [
            make_invoice_version(
                9, 1, "2021-03-22", "2021-04-21", 100, loaded="2021-04-05"
            )
        ],
    )
    ledger.close(Warehouse.open(spark, data_dir), date(2021, 5, 1))
    assert ledger.totals().filter("billed_cents <> 0").collect() == [
        (date(2021, 4, 1), 100, 100, 33, 0)
    ]
    reason_counts = Counter(row.reason for row in ledger.quarantine.read().collect())
    assert reason_counts == {
        "missing_amount": 1,
        "negative_amount": 1,
        "no_service_days": 2,
    }


def test_failed_publish_preserves_previous_accounts_version(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.open(spark, awkward_dir)
    publish_accounts(warehouse, str(tmp_path), PINNED_RUN_DAY)
    with stopped_at_commit("commits"):
        publish_accounts(warehouse, str(tmp_path))
    accounts_df = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(
        accounts_df, run_sql(awkward_dir, render_sql_definition("customer_accounts"))
    )


def test_value_forecast_approximates_actual_total_and_identifies_top_customers(
    spark, large_dir
):
    rows = sorted(customer_value_forecast(spark, large_dir).collect())
    actuals_sql = f"""
        SELECT user_id, coalesce(sum(amount_cents), 0)::BIGINT
        FROM (SELECT DISTINCT * FROM subscription_owners) LEFT JOIN (
            FROM ({render_sql_definition("paid_invoices")})
            WHERE service_start BETWEEN '2020-08-01' AND '2021-07-31'
        ) USING (dim_subscription_key)
        WHERE user_id IN (
            SELECT user_id FROM subscription_owners JOIN subscriptions USING (dim_subscription_key)
            WHERE {START} < '2020-08-01'
        )
        GROUP BY ALL ORDER BY ALL
    """
    assert [row[:2] for row in rows] == fetch_sql_rows(large_dir, actuals_sql)
    actual_total = sum(row.actual_cents for row in rows)
    top_quintile = sorted(rows, key=lambda row: -row.forecast_cents)[: len(rows) // 5]
    assert min(row.forecast_cents for row in rows) >= 0
    assert sum(row.forecast_cents for row in rows) == pytest.approx(
        actual_total, rel=0.2
    )
    assert sum(row.actual_cents for row in top_quintile) >= 0.55 * actual_total


def test_value_forecast_has_no_future_data_leakage(spark, medium_dir):
    warehouse = Warehouse.open(spark, medium_dir)
    cutoff = lit(str(datetime(2020, 8, 1)))
    subscriptions_df = warehouse.subscriptions.filter(col(START) < cutoff)
    as_of_warehouse = warehouse.narrowed(
        invoices=warehouse.invoices.filter(col("loaded_at") < cutoff),
        subscriptions=subscriptions_df.withColumn(
            TERMINATION, when(col(TERMINATION) < cutoff, col(TERMINATION))
        ),
    )
    forecasts = (
        customer_value_forecast(spark, source).drop("actual_cents")
        for source in (warehouse, as_of_warehouse)
    )
    assert_same_rows(*forecasts)
