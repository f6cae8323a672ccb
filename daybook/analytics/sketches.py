"""Approximate analytics using bounded-size sketches to avoid shuffling every visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
    xxhash64,
    year,
)

from daybook.analytics.visitors import filter_valid_visits
from daybook.functions.dates import day_of, month_of
from daybook.operators.expansion import fan_out
from daybook.operators.skew import deal_out
from daybook.plans.sessions import attributions, join_sessions, get_known_channels
from daybook.plans.subscriptions import deduplicate_records
from daybook.sources.schemas import SESSION_TABLES, START, TERMINATION
from daybook.sources.scratch import materialize, create_scratch_folder
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Source, Warehouse

# A HyperLogLog sketch of 2^13 registers takes up to 8 KB and has a standard error of 1.2%.
HLL_PRECISION = 13
# A theta sketch of 2^14 hashes takes up to 256 KB and has a standard error of 0.8%.
THETA_PRECISION = 14
# Tiles per side of the square grid that partitions the channel self-join.
GRID_SIZE = 16
_TILE_COLUMNS = ["row", "column"]
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
QUANTILE_PERCENTS = (10, 25, 50, 75, 90)


def approx_lifetime_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lifetime quantiles, in days, of terminated records per start year and plan."""
    lifetime = datediff(day_of(TERMINATION), day_of(START))
    terminated = Warehouse.open(spark, source).subscriptions.filter(lifetime >= 0)
    records = deduplicate_records(
        terminated,
        year(START).alias("start_year"),
        "initial_plan",
        lifetime.alias("days"),
    )
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantile_map = map_from_arrays(
        lit(list(QUANTILE_PERCENTS)),
        percentile_approx("days", probabilities, QUANTILE_ACCURACY),
    )
    return (
        records.groupBy("start_year", "initial_plan")
        .agg(count("*").alias("record_count"), quantile_map.alias("quantiles"))
        .select("*", explode("quantiles").alias("quantile_percent", "lifetime_days"))
        .select(
            "start_year",
            "initial_plan",
            "quantile_percent",
            "record_count",
            "lifetime_days",
        )
    )


def _visitor_sketch_key() -> Column:
    """Hash the visitor id for use in sketches, which would otherwise ignore empty strings."""
    return xxhash64("fullvisitorid")


def daily_visitor_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of visitors per `calendar_date` and channel."""
    channels = attributions(warehouse.check(*SESSION_TABLES), ["channel"])
    return (
        join_sessions(filter_valid_visits(warehouse.web_sessions), channels, warehouse)
        .groupBy(col("date_aest").alias("calendar_date"), "channel")
        .agg(hll_sketch_agg(_visitor_sketch_key(), HLL_PRECISION).alias("sketch"))
    )


def visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per month and year, by channel and across all channels."""
    monthly_sketches = sketches.groupBy(
        month_of("calendar_date").alias("month"), "channel"
    ).agg(hll_union_agg("sketch").alias("sketch"))
    rollup_levels = [
        (
            lit(True),
            {
                "grain": lit(grain),
                "span_start": trunc("month", grain),
                "all_channels": lit(all_channels),
                "channel": when(lit(not all_channels), col("channel")),
            },
        )
        for grain in ("month", "year")
        for all_channels in (False, True)
    ]
    return (
        fan_out(monthly_sketches, rollup_levels)
        .groupBy("grain", "span_start", "all_channels", "channel")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def approx_visitor_rollup(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Store daily sketches per channel and merge them into monthly and yearly visitor estimates."""
    sketch_table = VersionedTable(
        spark, folder or create_scratch_folder(spark, "visitor-sketches")
    )
    sketch_table.replace(daily_visitor_sketches(Warehouse.open(spark, source)))
    return visitors_from_sketches(sketch_table.read())


def approx_channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of channels.

    Each channel's audience is first aggregated into a theta sketch, so only sketches are paired.
    """
    warehouse = Warehouse.open(spark, source).check(*SESSION_TABLES)
    visits = warehouse.web_sessions.filter(isnotnull("fullvisitorid"))
    sketches = (
        join_sessions(visits, get_known_channels(warehouse), warehouse, "inner")
        .groupBy("channel")
        .agg(theta_sketch_agg(_visitor_sketch_key(), THETA_PRECISION).alias("sketch"))
        .transform(materialize, "audiences")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", THETA_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        _replicate_to_tiles(
            sketches.toDF("channel_a", "a"), "channel_a", "row", "column"
        )
        .join(
            _replicate_to_tiles(
                sketches.toDF("channel_b", "b"), "channel_b", "column", "row"
            ),
            _TILE_COLUMNS,
        )
        .filter(col("channel_a") < col("channel_b"))
        .select(
            "channel_a",
            "channel_b",
            union_size.alias("either_visitors"),
            least(intersection_size, union_size).alias("shared_visitors"),
        )
    )


def _replicate_to_tiles(
    sketches: DataFrame, channel_col: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Replicate each sketch across its grid row or column, so each pair joins in a single tile."""
    bucket = pmod(F.hash(channel_col), lit(GRID_SIZE))
    replicated = sketches.withColumns(
        {hash_axis: bucket, replica_axis: explode(lit(list(range(GRID_SIZE))))}
    )
    return deal_out(replicated, *_TILE_COLUMNS)
