"""Skew-tolerant window functions.

A window sorts each group in a single task. These operators do that only for non-skewed keys. Keys
in `hot` use a multi-stage plan that gives the same result without sending all their rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from daybook.operators.expansion import repeat_rows
from daybook.operators.series import running_sum
from daybook.operators.skew import HotKeys, deal_out, route_hot_keys


def _row_number(
    partition_by: Sequence[str | Column], order_by: Sequence[Column]
) -> Column:
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the `rank` column.

    Spark applies the limit within each input partition before the shuffle, so a group's task
    receives at most `n` rows per input partition.
    """
    return df.withColumn(rank, _row_number(keys, order_by)).filter(col(rank) <= n)


def flag_first_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    flag_col: str,
    hot: HotKeys,
) -> DataFrame:
    """Add `flag_col`, true for exactly one first row per group. Null keys are grouped together.

    For hot keys, the first row of each input partition is selected as a candidate. The candidates
    are then ranked in a separate bucket to find the overall first row.
    """

    def handle_regular_keys(subset: DataFrame) -> DataFrame:
        return subset.withColumn(flag_col, _row_number(keys, order_by) == 1)

    def handle_hot_keys(subset: DataFrame) -> DataFrame:
        bucket = col("_piece")
        is_candidate = col("_leader")
        is_first_in_bucket = _row_number([*keys, bucket], order_by) == 1
        return (
            subset.withColumn("_piece", spark_partition_id())
            .transform(deal_out, *keys, bucket)
            .withColumn("_leader", is_first_in_bucket)
            .withColumn("_piece", when(~is_candidate, bucket))
            .transform(deal_out, *keys, bucket)
            .withColumn(flag_col, is_candidate & is_first_in_bucket)
            .drop("_piece", "_leader")
        )

    return route_hot_keys(df, keys, hot, handle_regular_keys, handle_hot_keys)


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str, hot: HotKeys
) -> DataFrame:
    """Number the rows of each key from 1. Best suited to data with few distinct rows per key.

    For hot keys, duplicate rows are aggregated into counts and expanded again afterwards, so only
    distinct rows are sorted.
    """

    def handle_regular_keys(subset: DataFrame) -> DataFrame:
        return subset.withColumn(output_col, _row_number([key], order_by).cast("long"))

    def handle_hot_keys(subset: DataFrame) -> DataFrame:
        counts = subset.groupBy(*subset.columns).agg(count("*").alias("_copies"))
        cumulative_counts = counts.withColumn(
            "_last", running_sum("_copies", [key], *order_by)
        )
        return repeat_rows(cumulative_counts, "_copies", [key, "_last"]).select(
            *subset.columns, (col("_last") - col("copy_index")).alias(output_col)
        )

    return route_hot_keys(df, key, hot, handle_regular_keys, handle_hot_keys)


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    lag_cols: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `lag_cols`; null for a key's first row.

    `order_by` must have no ties within a key. Hot keys are range-partitioned into buckets of
    roughly equal size. The lag is computed within each bucket, and only the first and last rows of
    each bucket share a second window to resolve it across bucket boundaries.
    """

    def lag_struct(offset: int, *extra_keys: Column) -> Column:
        window = Window.partitionBy(key, *extra_keys).orderBy(*order_by)
        return lag(struct(*lag_cols), offset).over(window)

    def handle_regular_keys(subset: DataFrame) -> DataFrame:
        return subset.withColumn("previous", lag_struct(1))

    def handle_hot_keys(subset: DataFrame) -> DataFrame:
        bucket = col("_piece")
        is_interior = isnotnull("previous") & isnotnull("_next")
        return (
            subset.repartitionByRange(asc(key), *order_by)
            .withColumn("_piece", spark_partition_id())
            .withColumns(
                {"previous": lag_struct(1, bucket), "_next": lag_struct(-1, bucket)}
            )
            .withColumn(
                "previous",
                coalesce("previous", lag_struct(1, when(is_interior, bucket))),
            )
            .drop("_piece", "_next")
        )

    return route_hot_keys(df, key, hot, handle_regular_keys, handle_hot_keys)
