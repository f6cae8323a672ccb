"""Skew-tolerant joins for data with hot keys, such as placeholder values."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    grouping,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Lookup tables up to this size on disk are broadcast.
BROADCAST_BYTES = 8 * 1024 * 1024
# Spark reads a file below this size in one task anyway, so hot key detection is skipped.
SMALL_TABLE_BYTES = 4 * 1024 * 1024
# Fraction of rows sampled to estimate key frequencies.
PROBE_FRACTION = 0.001
# Keys with fewer rows than this are never salted.
HOT_KEY_ROWS = 50_000
# Salt buckets are sized so that this many add up to an average task.
SALT_BUCKETS_PER_TASK = 8
# Keys beyond this limit each hold under 0.1% of the rows and are treated as regular keys.
MAX_HOT_KEYS = 1_000

# One or more key columns.
Keys = str | Sequence[str]
# Maps each hot key value, including null, to its number of salt buckets.
HotKeys = Mapping[Any, int]
Transform = Callable[[DataFrame], DataFrame]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def deal_out(rows: DataFrame, *by: str | Column) -> DataFrame:
    """Repartition small but compute-heavy data, such as replicated rows, across all tasks.

    The explicit partition count stops adaptive query execution (AQE) from coalescing partitions
    based on their compressed size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *by)


def find_hot_keys(rows: DataFrame, on: Keys) -> HotKeys:
    """Find key values with too many rows for one task and return their salt bucket counts.

    The result affects only partitioning, never query output, so an estimate is sufficient. The
    total is about `SALT_BUCKETS_PER_TASK` buckets per task, regardless of the skew.
    """
    if estimate_size_bytes(rows) < SMALL_TABLE_BYTES:
        return {}
    counts = (
        rows.select(_key_expr(on).alias("key"))
        .sample(PROBE_FRACTION, seed=0)
        .rollup("key")
        .agg(grouping("key").alias("is_total"), count("*").alias("seen"))
        .filter(col("seen") >= HOT_KEY_ROWS * PROBE_FRACTION)
        .orderBy(desc("is_total"), desc("seen"))
        .take(1 + MAX_HOT_KEYS)
    )
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows)
    bucket_counts = {
        row.key: ceil(total_buckets * row.seen / counts[0].seen) for row in counts[1:]
    }
    return {
        key: num_buckets
        for key, num_buckets in bucket_counts.items()
        if num_buckets > 1
    }


def drop_null_key(hot: HotKeys) -> HotKeys:
    return {key: num_buckets for key, num_buckets in hot.items() if key is not None}


def is_hot_key(on: Keys, hot: Collection) -> Column:
    """Return a predicate for whether a row's key is in `hot`. Never evaluates to null."""
    key_expr = _key_expr(on)
    is_non_null_hot_key = key_expr.isin([key for key in hot if key is not None])
    return when(key_expr.isNull(), None in hot).otherwise(is_non_null_hot_key)


def route_hot_keys(
    rows: DataFrame, on: Keys, hot: HotKeys, regular_fn: Transform, hot_fn: Transform
) -> DataFrame:
    """Apply `hot_fn` to rows with hot keys and `regular_fn` to the rest, then union the results."""
    if not hot:
        return regular_fn(rows)
    is_hot = is_hot_key(on, hot)
    return regular_fn(rows.filter(~is_hot)).unionByName(hot_fn(rows.filter(is_hot)))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    how: str,
    hot: HotKeys,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Join like `rows.join(other, on, how)`, salting hot keys to distribute them across tasks.

    `other` should have few rows per key; only its hot key rows are replicated, once per salt
    bucket. The salt is derived from the input partition ID, which also distributes exact duplicates
    and is deterministic across task retries. If `rows` is already partitioned by the join key, each
    key is in a single partition, so pass distinguishing columns in `apart` to hash into the salt.

    AQE alone is not enough: it does not split a skewed join that reads from an aggregation or
    whose output partitioning is reused downstream.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of unmatched rows")
    join_keys = _as_list(on)
    if how in ("inner", "left_semi"):
        rows = rows.filter(isnotnull(join_keys[0]))
        hot = drop_null_key(hot)
    if not hot:
        return rows.join(other, join_keys, how)
    if not drop_null_key(hot):
        return _join_with_salted_nulls(rows, other, join_keys[0], how)
    num_buckets = _salt_bucket_count(on, hot)
    salt_source = (
        F.hash(*apart, spark_partition_id()) if apart else spark_partition_id()
    )
    salted = rows.withColumn("_salt", pmod(salt_source, num_buckets))
    if apart:
        salted = deal_out(salted, *join_keys, "_salt")
    salt_values = explode(sequence(lit(0), num_buckets - 1))
    replicated = other.filter(isnotnull(join_keys[0])).withColumn("_salt", salt_values)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small on disk or a salted join if not."""
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), _as_list(on), how)
    return salted_join(rows, lookup, on, how, find_hot_keys(rows, on))


def _join_with_salted_nulls(
    rows: DataFrame, other: DataFrame, key: str, how: str
) -> DataFrame:
    """Join with null keys salted, which is safe as they never match. `other` keeps its partitioning."""
    null_salt = spark_partition_id().cast(rows.schema[key].dataType)
    join_condition = isnotnull(key) & (col("_key") == col("_other_key"))
    return (
        rows.withColumn("_key", coalesce(key, null_salt))
        .join(other.withColumnRenamed(key, "_other_key"), join_condition, how)
        .drop("_key", "_other_key")
    )


def _salt_bucket_count(on: Keys, hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
    key_expr = _key_expr(on)
    non_null_hot = drop_null_key(hot)
    bucket_map = map_from_arrays(
        lit(list(non_null_hot)), lit(list(non_null_hot.values()))
    )
    num_buckets = when(key_expr.isNull(), hot.get(None)).otherwise(
        element_at(bucket_map, key_expr)
    )
    return when(is_hot_key(on, hot), num_buckets).otherwise(1)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_expr(on: Keys) -> Column:
    """Return the key as one column. Composite keys are hashed; a collision only adds salting."""
    keys = _as_list(on)
    return col(keys[0]) if len(keys) == 1 else xxhash64(*keys)


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
