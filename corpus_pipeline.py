"""Five-stage preprocessing pipeline that turns raw documents into token ids.

Every stage takes the Spark session, the previous stage's output and the directory containing the
`documents`, `labels` and `benchmark` tables. All but the last preserve their input columns,
including any extra ones. Null text is treated as empty, rows with a null id are never considered
duplicates, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from daybook.llm import bpe
from daybook.llm.corpus import read_table, materialize_and_clean_up, unique_column_name
from daybook.llm.decontamination import drop_contaminated
from daybook.llm.lines import remove_repeated_lines
from daybook.llm.queries import toxicity_model
from daybook.llm.simhash import drop_near_duplicates


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document and recompute `n_chars` for changed rows.

    No rows are dropped, even if they are duplicates or end up empty.
    """
    removed_count_col = unique_column_name(docs, "removed_lines")
    cleaned = remove_repeated_lines(docs, count_column=removed_count_col)
    if "n_chars" in docs.columns:
        n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(
            col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.drop(removed_count_col)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning `doc_id`, `n_tokens`, `ids` and `decoded`."""
    tokens = bpe.decode(bpe.encode(docs))
    return tokens.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("bpe_round_trip", bpe_round_trip),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
