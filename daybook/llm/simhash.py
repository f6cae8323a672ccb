"""Near-duplicate document grouping with SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // 2 bits in one of their two halves
(Norouzi, Punjani and Fleet, 2012). Each half is therefore indexed in a table, each fingerprint
probes the small Hamming ball around its own halves, and the candidates are verified on all 64 bits.
No matching pair is missed. Fingerprints are deduplicated before matching, so each is processed
once regardless of how many documents share it.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from daybook.llm import corpus
from daybook.llm.workers import Batches, map_batches, prepare_workers
from daybook.operators.components import connected_components, find_min_reachable_nodes

SHINGLE_SEED = 42
_SEGMENTS, _SEGMENT_BITS = 2, 32
_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` (long) and `component_id` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 hashes of the text's shingles; a text with too few words forms
    a single shingle. Fingerprints within `max_distance` bits share an edge, and `component_id` is
    the minimum `doc_id` in the row's connected component, including its own.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows each
    produce an output row. A row with a null id gets its fingerprint and a null component.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    grouped_df = _with_components(fingerprints_df, max_distance, tile_rows)
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group, plus all rows with a null id."""

    def select_representatives() -> DataFrame:
        fingerprints_df = _compute_fingerprints(
            corpus.drop_null_ids(docs), shingle_words
        )
        min_id_rows_df = _with_components(
            fingerprints_df, max_distance, tile_rows
        ).filter("doc_id = component_id")
        return min_id_rows_df.groupBy("doc_id", "component").agg(
            F.min("text_key").alias("text_key"), count("*").alias("rows")
        )

    representatives_df = corpus.materialize_and_clean_up(
        docs.sparkSession, "group-firsts", select_representatives
    )
    component_col = corpus.unique_column_name(docs, "component")
    deduplicated_df = corpus.join_findings(
        docs, representatives_df, "component", component_col
    ).filter(isnotnull(component_col))
    # This second shuffle of the texts is only needed when the input has duplicate ids.
    if not representatives_df.filter("rows > 1").isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates([component_col])
    return deduplicated_df.drop(component_col).union(docs.filter(isnull("doc_id")))


def find_fingerprint_pairs(
    fingerprints_df: DataFrame, max_distance: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Return pairs `a`, `b` of distinct `fingerprint` values within `max_distance` bits.

    Each pair appears once or twice. To mitigate skew, large buckets are salted into tiles of about
    `tile_rows` entries by `tile_rows` probes, which spreads a large cluster over many tasks.
    """
    entries_df = _hamming_ball_buckets(fingerprints_df, 0)
    probes_df = _hamming_ball_buckets(fingerprints_df, max_distance // _SEGMENTS)
    bucket_sizes_df = probes_df.groupBy("bucket").agg(
        count_if("is_entry").alias("entries"), count("*").alias("probes")
    )
    # Every entry probes its own bucket, so a bucket with a single probe cannot produce a pair.
    candidate_buckets_df = bucket_sizes_df.filter("entries > 0 AND probes > 1")
    tile_count_cols = [
        ceil(col(side) / tile_rows).alias(side) for side in ("entries", "probes")
    ]
    tile_counts_df = corpus.store(
        candidate_buckets_df.select("bucket", *tile_count_cols), "buckets"
    ).hint("merge")

    def assign_tiles(
        df: DataFrame, salt_col: str, replica_col: str, output_col: str
    ) -> DataFrame:
        return df.join(tile_counts_df, "bucket").select(
            "bucket",
            pmod(xxhash64("fingerprint"), col(salt_col)).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
            col("fingerprint").alias(output_col),
            col("is_entry").alias(f"{output_col}_is_entry"),
        )

    candidate_pairs_df = assign_tiles(entries_df, "entries", "probes", "a").join(
        assign_tiles(probes_df, "probes", "entries", "b").hint("merge"),
        ["bucket", "entries", "probes"],
    )
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    is_self_or_reversed = col("b_is_entry") & (col("a") >= col("b"))
    return candidate_pairs_df.filter(is_within_distance & ~is_self_or_reversed).select(
        "a", "b"
    )


def _hamming_ball_buckets(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """List buckets within `radius` bits of each segment. Only the higher of two neighbours probes."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), distance)
    ]
    segment_keys = array(
        *(_segment_key(segment_index) for segment_index in range(_SEGMENTS))
    )
    return (
        fingerprints_df.select("fingerprint", explode(segment_keys).alias("own"))
        .withColumn("flip", explode(lit(flip_masks).cast("array<long>")))
        .withColumn("bucket", col("own").bitwiseXOR(col("flip")))
        .filter("bucket <= own")
        .select("fingerprint", "bucket", (col("flip") == 0).alias("is_entry"))
    )


def _segment_key(segment_index: int) -> Column:
    """Prefix a segment's bits with its index, so that all hash tables share one key column."""
    shifted = shiftrightunsigned("fingerprint", segment_index * _SEGMENT_BITS)
    return shifted.bitwiseAND((1 << _SEGMENT_BITS) - 1) + (
        segment_index << _SEGMENT_BITS
    )


def _with_components(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add a `component` label and the component's smallest id, `component_id`."""

    def label_components() -> DataFrame:
        distinct_df = (
            corpus.drop_null_ids(fingerprints_df)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"))
        )
        distinct_df = corpus.store(distinct_df, "distinct-fingerprints")
        edges_df = find_fingerprint_pairs(distinct_df, max_distance, tile_rows)
        forest_df = map_batches(edges_df, _spanning_forest, "a long, b long")
        components_df = connected_components(
            forest_df.select(*(F.hex(endpoint).alias(endpoint) for endpoint in "ab"))
        )
        members_df = distinct_df.withColumn("node", F.hex("fingerprint")).join(
            components_df, "node", "left"
        )
        members_df = members_df.withColumn("component", coalesce("component", "node"))
        component_ids_df = members_df.groupBy("component").agg(
            F.min("id").alias("component_id")
        )
        return corpus.skew_safe_join(members_df, component_ids_df, "component").drop(
            "node", "id"
        )

    labels_df = corpus.materialize_and_clean_up(
        fingerprints_df.sparkSession, "components", label_components
    )
    return fingerprints_df.join(
        labels_df.hint("merge"), "fingerprint", "left"
    ).withColumn("component_id", when(isnotnull("doc_id"), col("component_id")))


def _spanning_forest(batches: Batches) -> Batches:
    """Reduce each batch of edges to one edge per non-root node, preserving connectivity."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"].to_numpy(), batch["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_min_reachable_nodes(len(nodes), *np.split(node_indices, 2))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    fingerprints_df = corpus.select_with_key(
        docs, simhash_udf(corpus.text_bytes()).alias("fingerprint")
    )
    return corpus.store(fingerprints_df, "fingerprints")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hash_iter = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    hashes = np.fromiter(hash_iter, ">u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )
