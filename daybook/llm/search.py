"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Each task builds an inverted index over its partition. For each block of queries, it iterates over
the terms and accumulates their weighted postings into a dense score matrix. It selects the top k
with `np.partition` and merges them into its running top k, and Spark merges the per-task results.
Candidates are never shuffled, and none is pruned before it is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from daybook.llm import corpus
from daybook.llm.ragged import flatten_values, offsets_to_row_indices
from daybook.llm.workers import Batches, map_batches, scan_query_blocks

# Queries and candidates per score matrix, sized so that the matrix fits in the CPU cache.
_QUERY_ROWS, _CANDIDATE_ROWS = 128, 2048
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each `embedding` to a sparse row (`vec_id`, `terms`, `weights`) of floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    dense_df = embeddings.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"),
        transform(vector, lambda x: floor(x * scale)).alias("all"),
    )
    return dense_df.select(
        "vec_id",
        array_compact(transform("all", lambda x, term: when(x != 0, term))).alias(
            "terms"
        ),
        array_remove("all", lit(0).cast("long")).alias("weights"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_entries: int = 1 << 20
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs are sparse rows as produced by `quantise`: a `vec_id`, distinct integer `terms` and
    their integer `weights`. Missing terms have weight 0, so vector lengths may differ and an empty
    vector scores 0. Rows with a null anywhere in these columns, or with different numbers of terms
    and weights, are ignored.

    Ties are broken by ascending `vec_id`, and candidates with the query's own id are excluded.
    Duplicate candidate rows get consecutive ranks. Queries are deduplicated by id, keeping the
    maximum vector. Scores saturate at the 64-bit limits. A query with fewer than `k` candidates
    returns all of them.

    `block_entries` limits the total number of weights and results per broadcast block of queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    deduplicated_df = queries.groupBy("vec_id").agg(
        F.max(struct("terms", "weights")).alias("vector")
    )
    queries = corpus.store(deduplicated_df.select("vec_id", "vector.*"), "queries")
    total_entries = queries.select(F.sum(size("terms") + k)).first()[0] or 0

    def search_block(block: Broadcast[list[_InvertedIndex]]) -> DataFrame:
        search_fn = partial(_search_batches, block=block, k=k)
        return map_batches(
            candidates, search_fn, "query_id long, vec_id long, score long"
        )

    scored_df = scan_query_blocks(
        queries, ceil(total_entries / block_entries), _build_query_indexes, search_block
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = scored_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep sparse rows that have no nulls and exactly one weight per term."""
    has_no_nulls = forall("terms", isnotnull) & forall("weights", isnotnull)
    sizes_match = size("terms") == size("weights")
    return (
        df.select("vec_id", "terms", "weights")
        .dropna()
        .filter(has_no_nulls & sizes_match)
    )


@dataclass(frozen=True)
class _InvertedIndex:
    """Index over sparse rows sorted by id, mapping each term to its row indices and weights."""

    ids: np.ndarray
    by_term: dict[int, tuple[np.ndarray, np.ndarray]]
    max_norm: float

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _InvertedIndex:
        batch = batch.sort_by("vec_id")
        (terms, offsets), (weights, _) = flatten_values(batch["terms"]), flatten_values(
            batch["weights"]
        )
        rows = offsets_to_row_indices(offsets)
        order = terms.argsort(kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        postings = zip(
            np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:])
        )
        squared_norms = np.bincount(rows, weights.astype(float) ** 2, minlength=1)
        ids = batch["vec_id"].to_numpy().astype(np.int64)
        return cls(
            ids,
            dict(zip(unique_terms.tolist(), postings)),
            float(squared_norms.max()) ** 0.5,
        )


def _build_query_indexes(queries: pa.Table) -> list[_InvertedIndex]:
    return [
        _InvertedIndex.of(batch)
        for batch in queries.to_batches(_QUERY_ROWS)
        if len(batch)
    ]


def _search_batches(
    batches: Batches, block: Broadcast[list[_InvertedIndex]], k: int
) -> Batches:
    """Yield a partition's top k per query, tracked as 3 rows: query ids, candidate ids, scores."""
    top_results = [np.empty((3, 0), np.int64) for _ in block.value]
    for batch in batches:
        for start in range(0, len(batch), _CANDIDATE_ROWS):
            candidates = _InvertedIndex.of(batch.slice(start, _CANDIDATE_ROWS))
            for i, queries in enumerate(block.value):
                matches = _select_top_k(
                    queries.ids,
                    candidates.ids,
                    _compute_inner_products(queries, candidates),
                    k,
                )
                top_results[i] = _merge_top_k(np.hstack([top_results[i], matches]), k)
    for results in top_results:
        yield pa.record_batch(list(results), ["query_id", "vec_id", "score"])


def _compute_inner_products(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Compute all inner products, using the norms to pick the smallest overflow-safe dtype."""
    score_bound = 1.01 * queries.max_norm * candidates.max_norm
    int_types = (np.int16, np.int32, np.int64)
    dtype = next(
        (int_type for int_type in int_types if score_bound < np.iinfo(int_type).max),
        object,
    )
    n_candidates = len(candidates.ids)
    scores = np.zeros((len(queries.ids), n_candidates), dtype)
    for term in queries.by_term.keys() & candidates.by_term.keys():
        (rows, query_weights), (columns, candidate_weights) = (
            queries.by_term[term],
            candidates.by_term[term],
        )
        query_weights = query_weights.astype(dtype)[:, None]
        if 16 * len(columns) < n_candidates:
            scores[rows[:, None], columns] += query_weights * candidate_weights.astype(
                dtype
            )
        else:
            # Densify a long posting list once, then update each query's whole row.
            dense_weights = np.zeros(n_candidates, dtype)
            dense_weights[columns] = candidate_weights.astype(dtype)
            scores[rows] += query_weights * dense_weights
    return (
        scores.clip(_INT64_INFO.min + 1, _INT64_INFO.max).astype(np.int64)
        if dtype is object
        else scores
    )


def _select_top_k(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Select each query's top k, excluding self-matches. Ids ascend, so ties break leftmost."""
    is_self_match = query_ids[:, None] == candidate_ids
    scores[is_self_match] = np.iinfo(scores.dtype).min
    cutoff_index = max(len(candidate_ids) - k, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    rows, columns = np.divmod(
        np.flatnonzero((scores >= cutoff) & ~is_self_match), len(candidate_ids)
    )
    ties = np.flatnonzero(scores[rows, columns] == cutoff[rows, 0])
    excess_ties = ties[_rank_within_groups(rows[ties]) >= k]
    rows = np.delete(rows, excess_ties)
    columns = np.delete(columns, excess_ties)
    return np.stack([query_ids[rows], candidate_ids[columns], scores[rows, columns]])


def _merge_top_k(results: np.ndarray, k: int) -> np.ndarray:
    query_ids, candidate_ids, scores = results
    order = np.lexsort([candidate_ids, -scores, query_ids])
    return results.take(order[_rank_within_groups(query_ids[order]) < k], axis=1)


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
