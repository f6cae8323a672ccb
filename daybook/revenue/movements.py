"""Monthly recurring revenue (MRR) and its month-over-month movements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    first,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from daybook.functions.dates import month_from_number, month_number
from daybook.functions.measures import sum_if, sums
from daybook.operators.expansion import fan_out
from daybook.operators.series import fill_missing_months, running_sum
from daybook.report_calendar import PINNED_RUN_DAY, ReportCalendar
from daybook.revenue.invoices import prorate_cents, paid_invoices, with_owner
from daybook.sources.schemas import SUBSCRIPTION_KEY
from daybook.sources.warehouse import Source, Warehouse

CUSTOMER_KEYS = ["user_id", "unowned_key"]
MOVEMENT_TYPES = ("new", "expansion", "contraction", "churn", "comeback")


def compute_mrr_movements(warehouse: Warehouse) -> DataFrame:
    """Return each non-zero MRR `change` and its movement type (`kind`) by customer and `month`.

    An invoice contributes its 30-day rate at every month end in its service period. This yields
    two deltas regardless of duration, so even a large customer has at most one row per month. A
    subscription without an owner is treated as a separate customer.
    """
    monthly_rate = prorate_cents(lit(30))
    always = lit(True)
    boundaries = [
        (always, {"month": month_number("service_start"), "change": monthly_rate}),
        (always, {"month": month_number("service_end"), "change": -monthly_rate}),
    ]
    by_key_month = fan_out(paid_invoices(warehouse.invoices), boundaries).groupBy(
        SUBSCRIPTION_KEY, "month"
    )
    unowned_key = when(isnull("user_id"), col(SUBSCRIPTION_KEY)).alias("unowned_key")
    change = col("change")
    mrr = running_sum(change, CUSTOMER_KEYS, "month")
    movement_type = (
        when(
            row_number().over(Window.partitionBy(CUSTOMER_KEYS).orderBy("month")) == 1,
            "new",
        )
        .when(mrr == change, "comeback")
        .when(mrr == 0, "churn")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    return (
        with_owner(
            by_key_month.agg(*sums(["change"])).filter(change != 0), warehouse, "left"
        )
        .groupBy("user_id", unowned_key, "month")
        .agg(*sums(["change"]))
        .filter(change != 0)
        .withColumn("kind", movement_type)
    )


def recurring_revenue_movements(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return MRR by month with new, expansion, contraction, churn and reactivation movements."""
    warehouse = Warehouse.open(spark, source).check("invoices", "subscription_owners")
    months = ReportCalendar(run_day).finished_months
    movement_type = col("kind")
    net_adds = count_if(movement_type.isin("new", "comeback")) - count_if(
        movement_type == "churn"
    )
    monthly_movements = (
        compute_mrr_movements(warehouse)
        .groupBy("month")
        .agg(
            *sums(["change"]),
            net_adds.alias("joined"),
            *(
                sum_if(movement_type == name, "change").alias(f"{name}_cents")
                for name in MOVEMENT_TYPES
            ),
        )
    )
    totals = {name: running_sum(name, [], "month") for name in ("change", "joined")}
    return (
        fill_missing_months(monthly_movements, months)
        .withColumns(
            {"closing_cents": totals["change"], "paying_customers": totals["joined"]}
        )
        .filter(col("month").between(months[0], months[-1]))
        .select(
            month_from_number("month").alias("calendar_month"),
            (col("closing_cents") - col("change")).alias("opening_cents"),
            *(f"{name}_cents" for name in MOVEMENT_TYPES),
            "closing_cents",
            "paying_customers",
        )
    )


def net_revenue_retention(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return each monthly customer cohort's MRR over time, relative to its first month.

    Includes expansion and reactivation, so unlike agreement retention it can exceed 1.
    """
    warehouse = Warehouse.open(spark, source).check("invoices", "subscription_owners")
    end_month = ReportCalendar(run_day).finished_months.stop
    first_month = F.min("month").over(
        Window.partitionBy(CUSTOMER_KEYS).orderBy("month")
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return (
        compute_mrr_movements(warehouse)
        .withColumn("cohort", first_month)
        .filter(col("month") < end_month)
        .groupBy("cohort", "month")
        .agg(*sums(["change"]))
        .withColumns(
            {
                "first_cents": first("change").over(cohort_window),
                "recurring_cents": F.sum("change").over(cohort_window),
                "until": lead("month", default=end_month).over(cohort_window),
            }
        )
        .withColumn("month", explode(sequence("month", col("until") - 1)))
        .select(
            month_from_number("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "recurring_cents",
            (col("recurring_cents") / col("first_cents")).alias("retention"),
        )
    )
