"""Column-level profiling of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DateType, IntegralType, StructField

from daybook.functions.dates import date_from_key
from daybook.functions.measures import sum_if
from daybook.operators.expansion import union_tables
from daybook.sources.schemas import REPORT_TABLES, SCHEMAS
from daybook.sources.warehouse import Source, Warehouse

DATE_KEY_COLUMNS = ("date_key", "dim_date_key")

# All source columns. During the shuffle, each column is identified by its index in this list.
_COLUMNS = [(table, field) for table in REPORT_TABLES for field in SCHEMAS[table]]

# Names and types of the unpivoted value columns, which can hold every source type losslessly.
_SLOT_TYPES = {"text": "string", "number": "bigint", "moment": "timestamp_ntz"}


def _to_typed_cell(column_index: int, field: StructField) -> Column:
    """Build a struct with the column's value in the slot for its type and null in the others."""
    value, sql_type = field.name, field.dataType.simpleString()
    if isinstance(field.dataType, DateType):
        value, sql_type = f"unix_date({value})", "bigint"
    elif isinstance(field.dataType, IntegralType | BooleanType):
        sql_type = "bigint"
    slots = (
        f"CAST({value if slot_type == sql_type else 'NULL'} AS {slot_type}) AS {slot}"
        for slot, slot_type in _SLOT_TYPES.items()
    )
    return expr(f"struct({column_index} AS place, {', '.join(slots)}, 1L AS rows)")


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the eight table schemas and count null, distinct and invalid values per column.

    Invalid values are blank strings and date keys that are not valid dates. Each table is scanned
    once and all columns share one aggregation by value, so each distinct value is checked once.
    """
    warehouse = Warehouse.open(spark, source).check()
    cell_dfs = [
        spark.range(len(_COLUMNS)).selectExpr("CAST(id AS INT) AS place", "0L AS rows")
    ]
    for name in REPORT_TABLES:
        cells = [
            _to_typed_cell(_COLUMNS.index((name, field)), field)
            for field in SCHEMAS[name]
        ]
        cell_dfs.append(warehouse.table(name).select(inline(array(*cells))))
    counts = (
        union_tables(cell_dfs)
        .groupBy("place", *_SLOT_TYPES)
        .agg(F.sum("rows").alias("rows"))
    )

    column_index = col("place")
    number = col("number")
    table_name = lit([table for table, _ in _COLUMNS])[column_index]
    column_name = lit([field.name for _, field in _COLUMNS])[column_index]
    is_null = isnull("text") & number.isNull() & isnull("moment")
    is_invalid = when(
        column_name.isin(*DATE_KEY_COLUMNS),
        number.isNotNull() & date_from_key(number.try_cast("int")).isNull(),
    ).otherwise(trim("text") == "")
    profile = counts.groupBy("place").agg(
        F.sum("rows").alias("row_count"),
        sum_if(is_null, "rows").alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        sum_if(is_invalid, "rows").alias("invalid_count"),
    )
    name_cols = (table_name.alias("table_name"), column_name.alias("column_name"))
    return profile.select(*name_cols, "*").drop("place")
