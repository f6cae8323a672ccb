"""Token files: a corpus's token ids in document order, compressed with a single Huffman code.

A token file folder contains:

- `shards/`: files range-partitioned and sorted by `doc_id`. Each record has a document's `doc_id`,
  its `n_tokens`, its encoded `bits`, the bit-offset `checkpoints` of its blocks, its `shard`, and
  its token `offset` within the shard. Records are stored as Parquet, so a shard can be split among
  readers and a range of documents can be read independently.
- `manifest.json`: the code lengths, the block size and each shard's starting token offset.
  It is written last, so a missing manifest indicates an incomplete write.
"""

from __future__ import annotations

import json
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, spark_partition_id

from daybook.llm import corpus
from daybook.llm.huffman import HuffmanCode, compute_code_lengths
from daybook.llm.ragged import (
    binary_array,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
)
from daybook.llm.workers import Batches, map_batches, prepare_workers
from daybook.sources.files import HadoopPath
from daybook.sources.scratch import create_scratch_folder, scratch_scope

FORMAT = "huffman-tokens/1"
# Cap the shard count to bound the manifest and its broadcast. Past the cap, shards grow instead.
MAX_SHARDS = 1 << 18
_ENCODED_SCHEMA = "doc_id long, n_tokens long, bits binary, checkpoints array<long>"
_RECORD_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset long"


def write_token_files(
    df: DataFrame,
    path: str,
    vocabulary_size: int = 1 << 16,
    end_id: int | None = None,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    shard_tokens: int = 1 << 23,
) -> None:
    """Write each row's `ids`, followed by `end_id` if given, to a new folder.

    Null token ids are skipped. Rows with a null `doc_id` sort first, rows with the same `doc_id`
    are adjacent, and other columns are not written. Empty input produces a valid folder with no
    records. An out-of-vocabulary id fails the write, because it could not be read back.
    """
    spark = df.sparkSession
    folder = HadoopPath(df.sparkSession, path)
    dtype = np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")
    prepare_workers(spark)

    @arrow_udf("binary")
    def pack_ids_udf(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_values(id_lists)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
            raise ValueError(f"ids must lie in a vocabulary of {vocabulary_size}")
        return binary_array(ids.astype(dtype).view(np.uint8), offsets * dtype.itemsize)

    with scratch_scope():
        encoded_path = f"{create_scratch_folder(spark, 'coded-tokens')}/rows"
        with scratch_scope():
            packed_df = df.select(
                col("doc_id").cast("long"), pack_ids_udf("ids").alias("ids")
            )
            packed_df = corpus.store(packed_df, "token-ids")
            counts = _collect_token_counts(packed_df, dtype, vocabulary_size)
            code = HuffmanCode(
                compute_code_lengths(counts, max_code_bits), block_tokens
            )
            encode_fn = partial(
                _encode_batches, kind=dtype, code=spark.sparkContext.broadcast(code)
            )
            corpus.write_table(
                map_batches(packed_df, encode_fn, _ENCODED_SCHEMA), encoded_path
            )
        n_shards = min(max(ceil(counts.sum() / shard_tokens), 1), MAX_SHARDS)
        records_df = _sort_into_shards(
            spark.read.schema(_ENCODED_SCHEMA).parquet(encoded_path), n_shards
        )
        corpus.write_table(records_df, (folder / "shards").path)
    shard_sizes = sorted(
        _records(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = accumulate((size for _, size in shard_sizes), initial=0)
    manifest = {
        "format": FORMAT,
        "block_tokens": block_tokens,
        "code_lengths": code.lengths.tolist(),
        "shard_starts": [
            [shard, start] for (shard, _), start in zip(shard_sizes, shard_starts)
        ],
    }
    (folder / "manifest.json").create_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    folder = HadoopPath(spark, path)
    manifest = json.loads((folder / "manifest.json").read_text())
    if manifest["format"] != FORMAT:
        raise ValueError(f"{path} holds {manifest['format']}, not {FORMAT}")
    prepare_workers(spark)
    code_lengths = np.array(manifest["code_lengths"], np.uint8)
    code = spark.sparkContext.broadcast(
        HuffmanCode(code_lengths, manifest["block_tokens"])
    )

    @arrow_udf("array<int>")
    def decode_udf(
        bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array
    ) -> pa.Array:
        return code.value.decode(bits, checkpoints, n_tokens.to_numpy())

    shard_ids, shard_starts = (
        np.array(manifest["shard_starts"], np.int64).reshape(-1, 2).T
    )
    shard_starts_df = spark.createDataFrame(
        pa.table({"shard": shard_ids, "shard_start": shard_starts})
    )
    return (
        _records(spark, folder)
        .join(broadcast(shard_starts_df), "shard")
        .select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            "n_tokens",
            decode_udf("bits", "checkpoints", "n_tokens").alias("ids"),
        )
    )


def _sort_into_shards(encoded_df: DataFrame, n_shards: int) -> DataFrame:
    """Range-partition and sort. Keying on the source partition lets duplicate rows span shards."""
    sort_keys = ["doc_id", crc32("bits"), "source"]
    partitioned_df = encoded_df.withColumn(
        "source", spark_partition_id()
    ).repartitionByRange(n_shards, *sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    return map_batches(sorted_df.drop("source"), _add_offsets, _RECORD_SCHEMA)


def _records(spark: SparkSession, folder: HadoopPath) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet((folder / "shards").path)


def _collect_token_counts(
    packed_df: DataFrame, kind: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count token ids within each partition, then collect one total per id to the driver."""

    def count_tokens(batches: Batches) -> Batches:
        partial_counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            partial_counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(kind), minlength=vocabulary_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    partial_counts_df = map_batches(
        packed_df.select("ids"), count_tokens, "id long, seen long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _encode_batches(
    batches: Batches, kind: np.dtype, code: Broadcast[HuffmanCode]
) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        offsets //= kind.itemsize
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            *code.value.encode(data.view(kind), offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "bits", "checkpoints"])


def _add_offsets(batches: Batches) -> Batches:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
