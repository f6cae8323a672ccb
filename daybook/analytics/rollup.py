"""Exact distinct session and visitor counts for every calendar period, using one large shuffle.

Each id gets a bitmask per year and grain, with a bit set for every period in which it was active.
Masks are partially aggregated with bitwise OR before the shuffle, so all four grains share one row
and even a bot reduces to one row per year and country. A period belongs to the year in which it
starts, and its bit position is the index of the seven-day block that contains its start date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    date_add,
    dayofyear,
    explode,
    getbit,
    grouping,
    isnotnull,
    lit,
    make_date,
    posexplode,
    sequence,
    trunc,
    when,
    year,
)

from daybook.functions.dates import CALENDAR_GRAINS
from daybook.functions.measures import sum_if
from daybook.sources.warehouse import Source, Warehouse

BLOCK_DAYS, BLOCKS_PER_YEAR = 7, 53
DISTINCT_ID_COLUMNS = {"sessions": "sessionid", "visitors": "fullvisitorid"}
GEO_COLUMNS = ("all_countries", "geonetwork_country")


def _span_bit(grain: str) -> Column:
    period_start = trunc("date_aest", grain)
    block_index = ((dayofyear(period_start) - 1) / BLOCK_DAYS).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), block_index)
    return when(year(period_start) == col("year"), bit)


def _span_start() -> Column:
    """Recover the period's start date by truncating the block's last day to the grain.

    No period is shorter than a block, so it always contains the last day of its starting block.
    """
    year_start = make_date("year", lit(1), lit(1))
    block_end = date_add(year_start, (col("block") + 1) * BLOCK_DAYS - 1)
    return call_function("trunc", block_end, col("grain"))


def _build_activity_bitmasks(sessions: DataFrame) -> DataFrame:
    """Build activity bitmasks per `kind`, `id` and `year`, by country and across all countries."""
    years = sequence(year(trunc("date_aest", "week")), year("date_aest"))
    global_keys = ["kind", "id", "year"]
    country_keys = [*global_keys, "geonetwork_country"]
    return (
        sessions.withColumn("year", explode(years))
        .withColumns({f"{grain}s": _span_bit(grain) for grain in CALENDAR_GRAINS})
        .select(
            "*", posexplode(array(*DISTINCT_ID_COLUMNS.values())).alias("kind", "id")
        )
        .groupingSets([country_keys, global_keys], *country_keys)
        .agg(
            (grouping("geonetwork_country") == 1).alias("all_countries"),
            array(*(bit_or(f"{grain}s") for grain in CALENDAR_GRAINS)).alias("masks"),
        )
    )


def visitor_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct sessions and visitors per week, month, quarter and year.

    Returns both per-country and overall counts.
    """
    sessions = Warehouse.open(spark, source).web_sessions.filter(isnotnull("date_aest"))
    id_kind = col("kind")
    return (
        _build_activity_bitmasks(sessions)
        .select("*", posexplode("masks").alias("grain", "mask"))
        .groupBy(id_kind, *GEO_COLUMNS, "year", "grain", "mask")
        .agg(count("id").alias("ids"))
        .withColumn("block", explode(sequence(lit(0), lit(BLOCKS_PER_YEAR - 1))))
        .filter(getbit("mask", "block") == 1)
        .withColumn("grain", lit(list(CALENDAR_GRAINS))[col("grain")])
        .groupBy("grain", _span_start().alias("span_start"), *GEO_COLUMNS)
        .agg(
            *(
                sum_if(id_kind == index, "ids").alias(name)
                for index, name in enumerate(DISTINCT_ID_COLUMNS)
            )
        )
    )
