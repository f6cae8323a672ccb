"""Queries that run each operator on a directory of corpus tables with production settings.

The operators return texts, spans, ids and files. These queries return one summary row per document
or search result, using checksums where the full output would be as large as the corpus.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    col,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from daybook.llm import bpe
from daybook.llm.corpus import read_table, text_bytes
from daybook.llm.decontamination import find_leaks
from daybook.llm.licenses import scan_licenses
from daybook.llm.lines import remove_repeated_lines
from daybook.llm.pii import pseudonymise
from daybook.llm.ragged import flatten_values
from daybook.llm.repeats import remove_repeated_substrings
from daybook.llm.search import quantise, top_k
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.token_files import read_token_files, write_token_files
from daybook.llm.tokenizer import tokenize
from daybook.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from daybook.sources.scratch import create_scratch_folder

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.daybook.pseudonym.secret"
_PROCESS_SECRET = secrets.token_hex()
END_OF_DOCUMENT = 1

# DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document counts and an output checksum."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=200
    )
    n_bytes = length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_model(spark, data_dir).score(docs, "score")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with item ids and minimum word edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document of its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replacement spans.

    The secret is read from `SECRET_CONF_KEY` in the session config. If it is unset, a random secret
    is used, so pseudonyms are consistent only within this process and cannot be reversed.
    """
    secret = spark.conf.get(SECRET_CONF_KEY, None) or _PROCESS_SECRET
    rewritten = pseudonymise(read_table(spark, data_dir, "documents"), secret)
    return rewritten.select(
        "doc_id", "text", size("pii").cast("long").alias("n_replaced"), "pii"
    )


def bpe_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokens = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents")))
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their line numbers."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (size("licenses") > 0).alias("has_license"),
        sort_array(array_distinct("licenses.license")).alias("license_ids"),
        col("licenses").alias("matches"),
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the blocks of lines duplicated from an earlier document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    folder = folder or create_scratch_folder(spark, "token-files")
    tokens = tokenize(read_table(spark, data_dir, "documents"))
    write_token_files(tokens, folder, end_id=END_OF_DOCUMENT)
    checksum = arrow_udf(_ids_crc32, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _is_held_out() -> Column:
    return F.crc32(col("doc_id").cast("string")) % 3 == 1


def _ids_sha256(lists: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(ids).hexdigest() for ids in _iter_little_endian_ids(lists)], pa.string()
    )


def _ids_crc32(lists: pa.Array) -> pa.Array:
    return pa.array([crc32(ids) for ids in _iter_little_endian_ids(lists)], pa.int64())


def _iter_little_endian_ids(lists: pa.Array) -> Iterator[np.ndarray]:
    ids, offsets = flatten_values(lists)
    ids = ids.astype("<u4")
    return (ids[start:end] for start, end in zip(offsets, offsets[1:]))
