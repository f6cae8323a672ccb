"""Tests that skew-aware operators match Spark built-ins and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    lag,
    spark_partition_id,
    struct,
)

from daybook.functions.dates import date_from_key
from daybook.operators import expansion, skew
from daybook.operators.components import connected_components
from daybook.operators.ranking import flag_first_row, with_row_number, with_previous_row
from daybook.operators.series import fill_missing_days
from daybook.operators.skew import find_hot_keys, join_lookup, salted_join
from daybook.report_calendar import DayRange
from daybook.session import temporary_defaults
from tests.comparing import assert_same_rows, get_physical_plan

NUM_ROWS = 6_000
HOT_KEYS = {0: 32, None: 16}


@pytest.fixture
def skewed(spark):
    """Yield a 24-partition DataFrame in which half the keys are 0 and a quarter are null."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 + id % 997 END AS key"
    )
    df = spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        key_expr, "id", "nullif(id % 5, 0) AS value"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_defaults(spark, no_coalesce_conf):
        yield df


def largest_task_share(df):
    counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(counts.values()) / counts.total()


def test_hot_keys_get_salt_buckets_proportional_to_frequency(skewed, as_if_large):
    assert find_hot_keys(skewed, "key") == HOT_KEYS
    assert find_hot_keys(skewed, "id") == {}


@pytest.mark.parametrize("hot", [HOT_KEYS, {None: 16}, {0: 32}, {}])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how, hot):
    right_df = spark.range(1_500).selectExpr(
        "nullif(id % 500, 7) AS key", "id AS partner"
    )
    assert_same_rows(
        salted_join(skewed, right_df, "key", how, hot),
        skewed.join(right_df, "key", how),
    )


def test_salted_join_reduces_partition_skew(spark, skewed, as_if_large):
    right_df = spark.range(500).toDF("key")
    assert largest_task_share(skewed.join(right_df, "key", "left")) > 0.5
    assert (
        largest_task_share(salted_join(skewed, right_df, "key", "left", HOT_KEYS))
        < 0.25
    )


def test_hot_key_detection_uses_full_composite_key(skewed, as_if_large):
    assert find_hot_keys(skewed, ["key", "id"]) == {}
    join_keys = ["key", "value"]
    hot_keys = find_hot_keys(skewed, join_keys)
    right_df = skewed.groupBy(*join_keys).count()
    assert len(hot_keys) == 10
    assert_same_rows(
        salted_join(skewed, right_df, join_keys, "left", hot_keys),
        skewed.join(right_df, join_keys, "left"),
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, "key", "full", HOT_KEYS)


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    small_df, large_df = (spark.range(size).toDF("key") for size in (100, 1_000))
    assert "Broadcast" in get_physical_plan(join_lookup(skewed, small_df, "key"))
    assert "Broadcast" not in get_physical_plan(join_lookup(skewed, large_df, "key"))


def test_flag_first_row_flags_exactly_one_tied_row(skewed):
    df = skewed.drop("id")
    order = [desc_nulls_last("value")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    flagged_df = flag_first_row(df, ["key"], order, "first", HOT_KEYS)
    assert_same_rows(flagged_df, df.withColumn("first", row_number == 1))
    assert largest_task_share(flagged_df) < 0.25


def test_row_numbers_are_consecutive_for_hot_keys(skewed, monkeypatch):
    monkeypatch.setattr(expansion, "COPIES_PER_CHUNK", 70)
    df = skewed.drop("id")
    order = [asc_nulls_last("value")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    numbered_df = with_row_number(df, "key", order, "number", HOT_KEYS)
    assert_same_rows(numbered_df, df.withColumn("number", row_number.cast("long")))
    assert largest_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("direction", [asc, desc])
def test_previous_row_matches_lag_across_partition_boundaries(skewed, direction):
    order = [direction("value"), direction("id")]
    lag_col = lag(struct("id", "value")).over(Window.partitionBy("key").orderBy(*order))
    lagged_df = with_previous_row(skewed, "key", order, ["id", "value"], HOT_KEYS)
    assert sorted(lagged_df.collect(), key=repr) == sorted(
        skewed.withColumn("previous", lag_col).collect(), key=repr
    )
    assert largest_task_share(lagged_df) < 0.35


def test_missing_days_are_filled_with_zero(spark):
    df = spark.createDataFrame(
        [(date(2020, 2, 28), None, 5), (date(2020, 3, 1), None, 7)],
        "calendar_date date, channel string, sessions long",
    )
    date_range = DayRange(date(2020, 2, 27), date(2020, 3, 2))
    filled = (
        fill_missing_days(df, ["channel"], date_range, ["sessions"])
        .orderBy("calendar_date")
        .collect()
    )
    assert filled == [
        (day, None, count) for day, count in zip(date_range.days(), [0, 5, 0, 7, 0])
    ]


def test_date_from_key_parses_valid_keys_and_nulls_invalid_keys(spark):
    valid = {20200229: "2020-02-29", 10000101: "1000-01-01", 99991231: "9999-12-31"}
    invalid = [
        None,
        -1,
        0,
        9991231,
        20210229,
        19000229,
        20211301,
        20210100,
        2**31 - 1,
        -(2**31),
    ]
    keys_df = spark.createDataFrame([(key,) for key in [*valid, *invalid]], "key int")
    parsed = keys_df.select("key", date_from_key(col("key")).cast("string")).collect()
    assert dict(parsed) == valid | dict.fromkeys(invalid)


def test_connected_components_merges_chains_and_hubs_across_batches(spark, as_if_large):
    ordered = [f"o{n:04d}" for n in range(300)]
    shuffled = Random(1).sample([f"s{n}" for n in range(300)], 300)
    spokes = [f"h{n}" for n in range(300)]
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("", "0"),
        ("0", ""),
        ("00", "00"),
    ]
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        nodes_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    components = (
        nodes_df.groupBy("component").agg(collect_list("node").alias("nodes")).collect()
    )
    expected = [ordered, shuffled, [*spokes, "hub"], ["", "0"], ["00"]]
    assert sorted(sorted(row.nodes) for row in components) == sorted(
        map(sorted, expected)
    )
