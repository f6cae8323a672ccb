"""Column helpers for aggregating and comparing measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def sums(col_names: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows that match a condition, or return 0 if none match."""
    return F.sum(when(condition, col(col_name)).otherwise(0))


def growth(current_col: str, previous_col: str) -> Column:
    """Return the relative change between two columns, or null if the previous value is 0."""
    return try_divide(col(current_col) - col(previous_col), col(previous_col))
