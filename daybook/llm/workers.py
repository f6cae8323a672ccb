"""Helpers for running the operators' vectorized code in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from daybook.llm.corpus import write_table
from daybook.shipping import ship_package
from daybook.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Block = TypeVar("Block")

# The vectorized code uses tens of bytes per input byte, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_package(spark)


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_fn, schema)


def scan_query_blocks(
    queries: DataFrame,
    n_blocks: int,
    build_fn: Callable[[pa.Table], Block],
    scan_fn: Callable[[Broadcast[Block]], DataFrame],
) -> DataFrame:
    """Evaluate a query set of any size against all rows, broadcasting one block at a time.

    The caller chooses `n_blocks` from the measured size of the queries, which should be distinct.
    Each scan's result is written to scratch storage before the next block is loaded into memory.
    """
    spark = queries.sparkSession
    path = f"{create_scratch_folder(spark, 'scans')}/rows"
    n_blocks = max(n_blocks, 1)
    for block_index in range(n_blocks):
        block_df = queries.filter(
            pmod(xxhash64(*queries.columns), lit(n_blocks)) == block_index
        )
        broadcast_block = spark.sparkContext.broadcast(
            build_fn(block_df.toArrow().combine_chunks())
        )
        result_df = scan_fn(broadcast_block)
        write_table(result_df, path, "append")
        broadcast_block.destroy()
    return spark.read.schema(result_df.schema).parquet(path)
