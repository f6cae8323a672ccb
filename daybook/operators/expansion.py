"""Operators that explode rows and union tables with different measures."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from daybook.operators.skew import deal_out

# A condition and the columns to set on rows that satisfy it.
Role = tuple[Column, dict[str, Column]]

# Maximum number of copies of a row generated in one chunk.
COPIES_PER_CHUNK = 50_000


def fan_out(rows: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Emit each row once for every role whose condition it satisfies.

    Equivalent to a union of filtered selects, but scans the input only once. All roles must set
    the same columns in the same order; these replace input columns of the same name.
    """
    role_structs = [
        struct(
            condition.alias("_applies"),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for condition, exprs in roles
    ]
    base_cols = [name for name in rows.columns if name not in roles[0][1]]
    return (
        rows.select(*base_cols, inline(array(*role_structs)))
        .filter("_applies")
        .drop("_applies")
    )


def any_role(roles: Sequence[Role]) -> Column:
    """Return a predicate for the rows `fan_out` would keep, to filter before expensive joins."""
    return reduce(operator.or_, (condition for condition, _ in roles))


def repeat_rows(rows: DataFrame, copies: str, identity: Sequence[str]) -> DataFrame:
    """Replicate each row by its positive `copies` column, adding a zero-based `copy_index`.

    This is the inverse of `groupBy().count()`. Rows are split into chunks and repartitioned by the
    `identity` columns and chunk offset before replication, so a very large count cannot overload
    a single array or task.
    """
    last_index = col(copies) - 1
    chunk_starts = sequence(lit(0), last_index, lit(COPIES_PER_CHUNK))
    chunks = deal_out(
        rows.withColumn("_from", explode(chunk_starts)), *identity, "_from"
    )
    indexes = sequence(
        "_from", least(col("_from") + (COPIES_PER_CHUNK - 1), last_index)
    )
    return chunks.withColumn("copy_index", explode(indexes)).drop("_from", copies)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_measures(tables: Iterable[DataFrame], measures: Sequence[str]) -> DataFrame:
    """Union tables like `union_tables`, but fill missing measure columns with 0."""
    zero = lit(0).cast("long")
    return union_tables(
        table.withColumns(
            {name: zero for name in measures if name not in table.columns}
        )
        for table in tables
    )
