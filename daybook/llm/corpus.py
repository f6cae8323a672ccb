"""Helpers to read documents, materialize intermediate tables and join results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from daybook.session import temporary_defaults
from daybook.sources.scratch import create_scratch_folder, scratch_scope

# Composite document key for intermediate tables. The hash distinguishes texts that share an id.
KEY = ["doc_id", "text_key"]
KEY_SCHEMA = "doc_id long, text_key long"

_WRITE_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Keep row groups small: writers buffer a whole one on the heap, and readers cannot split one.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_bytes() -> Column:
    """Return the `text` column as raw bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_with_key(docs: DataFrame, *cols: Column) -> DataFrame:
    """Select the document `KEY` columns followed by `cols`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), *cols
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(isnotnull("doc_id"))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame, findings: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Left join `value_col` from `findings` as `output_col`. Expects at most one row per `KEY`."""
    docs = docs.drop(output_col)
    left_key, right_id, right_key = (
        unique_column_name(docs, f"_{suffix}") for suffix in ("own", "id", "key")
    )
    findings = findings.select(*KEY, value_col).toDF(right_id, right_key, output_col)
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_key) == col(right_key)
    )
    return (
        docs.withColumn(left_key, _text_key())
        .join(findings.hint("merge"), join_condition, "left")
        .drop(left_key, right_id, right_key)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to the shared scratch folder so that it survives executor loss."""
    return materialize_and_clean_up(df.sparkSession, label, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it created."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope():
        df = build_df()
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    with temporary_defaults(df.sparkSession, _WRITE_CONF):
        df.write.mode(mode).option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed, to a lookup table that grows with the corpus.

    Adaptive query execution splits skewed join partitions only if both sides read directly from a
    shuffle. An aggregation result does not, so the lookup table is materialized first.
    """
    return df.join(store(lookup, "lookup").hint("merge"), on, how)


def _text_key() -> Column:
    """Hash the text: 32 bits suffice within an id, but the unbounded null-id group needs 64."""
    return when(isnull("doc_id"), xxhash64(text_bytes())).otherwise(
        F.hash(text_bytes())
    )
