"""Detect billing gaps and overlaps: active subscription days with zero or multiple paid invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    equal_null,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from daybook.functions.dates import day_of
from daybook.operators.expansion import fan_out, union_tables
from daybook.report_calendar import PINNED_RUN_DAY
from daybook.revenue.invoices import paid_invoices
from daybook.sources.schemas import START, SUBSCRIPTION_KEY, TERMINATION
from daybook.sources.warehouse import Source, Warehouse


def _spans_to_deltas(
    spans: DataFrame, start: Column, end: Column, delta_col: str
) -> DataFrame:
    """Emit +1 on the start `day` and -1 on the exclusive end `day` of each non-empty span."""
    boundaries = [
        (start < end, {"day": day, delta_col: lit(delta)})
        for day, delta in ((start, 1), (end, -1))
    ]
    return fan_out(spans, boundaries).select(SUBSCRIPTION_KEY, "day", delta_col)


def billing_gaps_and_overlaps(
    spark: SparkSession, source: Source, run_day: date = PINNED_RUN_DAY
) -> DataFrame:
    """Return the date ranges in which an active subscription was unpaid or paid more than once.

    Uses a sweep line over span boundaries to count overlapping invoices without exploding spans
    into days. Each key sorts one row per boundary date, regardless of how many invoices it has.
    """
    warehouse = Warehouse.open(spark, source).check("subscriptions", "invoices")
    subscription_span = day_of(START), least(day_of(TERMINATION), lit(run_day))
    service_span = col("service_start"), col("service_end")
    deltas = [
        _spans_to_deltas(warehouse.subscriptions, *subscription_span, "runs"),
        _spans_to_deltas(paid_invoices(warehouse.invoices), *service_span, "cover"),
    ]
    window = Window.partitionBy(SUBSCRIPTION_KEY).orderBy("day")
    coverage = col("cover")
    fault = when(
        col("runs") == 1, when(coverage == 0, "unpaid").when(coverage > 1, "paid_twice")
    )
    return (
        union_tables(deltas)
        .groupBy(SUBSCRIPTION_KEY, "day")
        # Use max so that duplicate subscription records count once.
        .agg(
            F.max("runs").alias("runs"),
            coalesce(F.sum(coverage), lit(0)).alias("cover"),
        )
        .withColumns({name: F.sum(name).over(window) for name in ("runs", "cover")})
        .withColumns(
            {"fault": fault, "last_day": date_sub(lead("day").over(window), 1)}
        )
        .withColumn("opens", ~equal_null("fault", lag("fault").over(window)))
        .withColumn("first_day", F.max(when(col("opens"), col("day"))).over(window))
        .filter(isnotnull("fault"))
        .groupBy(SUBSCRIPTION_KEY, "first_day", "fault")
        .agg(F.max("last_day").alias("last_day"), F.max(coverage).alias("max_cover"))
        .select(SUBSCRIPTION_KEY, "first_day", "last_day", "fault", "max_cover")
    )
