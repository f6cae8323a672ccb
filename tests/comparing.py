"""Helpers for comparing Spark results with DuckDB or other Spark results, as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook.sources.schemas import SCHEMAS
from daybook.sources.warehouse import table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, statement))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(first: float | None, second: float | None) -> bool:
    if first is None or second is None:
        return first is second
    return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_counts, expected_counts = (
            Counter(_to_tuples(table.select(exact_columns)))
            for table in (actual, expected)
        )
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        raise AssertionError(
            f"{len(extra)} rows too many, such as {extra[:3]}; "
            f"{len(missing)} missing, such as {missing[:3]}"
        )
    for name in float_columns:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [pair for pair in pairs if not _is_close(*pair)]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
