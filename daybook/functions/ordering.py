"""Sort keys for selecting a row with `min` or `max` over a struct."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull


def nulls_last_sort_key(col_name: str) -> list[Column]:
    """Return struct fields that sort by a column in ascending order with nulls last."""
    return [isnull(col_name).alias(f"{col_name}_is_null"), col(col_name)]
