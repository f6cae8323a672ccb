"""Test top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

from math import floor, inf, nan
from random import Random

import duckdb

from daybook.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from daybook.llm.search import quantise, top_k
from tests.comparing import assert_same_rows
from tests.llm.texts import table, with_clashing_columns

SPARSE_SCHEMA = "vec_id long, terms array<int>, weights array<long>"
DENSE_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        scored = [
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                vec_id,
            )
            for vec_id, *vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def test_ranks_sparse_vectors_with_ties_across_blocks(spark):
    rng, rows = Random(3), []
    for vec_id in rng.sample(range(5000), 5000):
        terms = [0, *rng.sample(range(1, 200), 4)] if vec_id % 3 else [0]
        rows.append(
            (vec_id, terms, [rng.randint(-3, 3) if vec_id % 3 else 3 for _ in terms])
        )
    actual_df = top_k(
        table(spark, rows[:150], SPARSE_SCHEMA),
        table(spark, rows, SPARSE_SCHEMA),
        5,
        600,
    )
    assert sorted(actual_df.collect()) == brute_force_top_k(rows[:150], rows, 5)


def test_handles_edge_case_dense_vectors(spark):
    valid = [
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [9.0, 1e6, 2.0]),
        (4, [-1e7]),
    ]
    invalid = [(5, None), (6, [1.0, None]), (7, [nan]), (8, [-inf]), (None, [1.0])]
    vectors = quantise(
        with_clashing_columns(table(spark, valid + invalid, DENSE_SCHEMA))
    )
    rows = [
        (n, range(len(vector)), [floor(64 * x) for x in vector]) for n, vector in valid
    ]
    assert sorted(top_k(vectors, vectors).collect()) == brute_force_top_k(
        rows[:1] + rows[2:], rows, 20
    )


def test_ignores_malformed_sparse_vectors(spark):
    valid = [(0, [0, 1], [2, 3]), (1, [1], [5]), (2, [], [])]
    invalid = [
        (0, [7, None], [1, 2]),
        (3, [0, 1], [1, None]),
        (4, [0], [1, 2]),
        (5, None, [1]),
    ]
    vectors = table(spark, invalid + valid, SPARSE_SCHEMA)
    assert sorted(top_k(vectors, vectors).collect()) == brute_force_top_k(
        valid, valid, 20
    )


def test_clamps_overflowing_scores_to_int64_max(spark):
    vectors = quantise(
        table(spark, [(0, [1e15]), (1, [1e15]), (2, [0.0])], DENSE_SCHEMA)
    )
    actual = top_k(vectors.filter("vec_id = 0"), vectors).collect()
    assert sorted(actual) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 0)]


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = table(spark, [], SPARSE_SCHEMA)
    single_row_df = table(spark, [(1, [0], [1])], SPARSE_SCHEMA)
    for queries, candidates in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries, candidates).collect() == []


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(nearest_vectors(spark, medium_dir), expected)
