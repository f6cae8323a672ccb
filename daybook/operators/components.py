"""Distributed connected components using iterative graph contraction.

Implements randomised contraction (Bögeholz, Brand and Todor, 2020), with each task merging all
locally connected nodes. Every level shrinks the graph by a constant fraction, even for long chains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, least, struct

from daybook.operators.skew import estimate_size_bytes, find_hot_keys, salted_join
from daybook.shipping import ship_package
from daybook.sources.scratch import materialize

# Approximate minimum input size per task. More edges per task means fewer contraction levels.
MIN_TASK_BYTES = 1024 * 1024

Batches = Iterator[pd.DataFrame]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges as string columns `a` and `b`.

    The label is one of the component's nodes. Each level is materialized to the shared scratch
    directory, which truncates the lineage and limits recomputation to one level on executor loss.
    """
    ship_package(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b"), "edges")
    parents_by_level = []
    for level in count():
        parents_df = materialize(_choose_parents(edges_df, level), "parents")
        parents_by_level.append(parents_df)
        contracted_df = _replace_with_parents(
            _replace_with_parents(edges_df, "a", parents_df, edges_df),
            "b",
            parents_df,
            edges_df,
        )
        non_loop_edges_df = contracted_df.where(col("a") != col("b"))
        undirected_df = non_loop_edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = materialize(undirected_df.distinct(), "edges")
        if edges_df.isEmpty():
            break
    labels_df = parents_by_level.pop()
    for parents_df in reversed(parents_by_level):
        labels_df = materialize(
            _replace_with_parents(parents_df, "parent", labels_df, parents_df), "labels"
        )
    return labels_df.withColumnRenamed("parent", "component")


def find_min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node, given one batch of edges."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _replace_with_parents(
    df: DataFrame, column: str, parents_df: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace nodes in `column` with their parents, if any.

    Hot keys (high-degree nodes) for the salted join are detected from `materialized_df`.
    """
    lookup_df = parents_df.select(
        col("node").alias(column), col("parent").alias("_parent")
    )
    joined_df = salted_join(
        df, lookup_df, column, "left", find_hot_keys(materialized_df, column)
    )
    return joined_df.withColumn(column, coalesce("_parent", column)).drop("_parent")


def _choose_parents(edges_df: DataFrame, level: int) -> DataFrame:
    """Assign each `node` a `parent` from the same component, usually shared with its neighbours."""
    bidirectional_edges = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    return (
        edges_df.select(inline(bidirectional_edges))
        .hint("rebalance", "node")
        .coalesce(estimate_size_bytes(edges_df) // MIN_TASK_BYTES + 1)
        .sortWithinPartitions("node")
        .mapInPandas(_make_batch_merger(level), "node string, parent string")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


def _make_batch_merger(level: int) -> Callable[[Batches], Batches]:
    """Return a `mapInPandas` function that finds each node's root within an Arrow batch of edges.

    The root is the reachable node with the lowest hash. The hash is seeded by `level`, so it is
    consistent across tasks and differs between levels.
    """

    def merge_batches(batches: Batches) -> Batches:
        for batch in batches:
            nodes = pd.Index(pd.concat([batch["node"], batch["neighbour"]]).unique())
            nodes = nodes[
                pd.util.hash_array(nodes.to_numpy(), hash_key=f"{level:016d}").argsort()
            ]
            left = nodes.get_indexer(batch["node"])
            right = nodes.get_indexer(batch["neighbour"])
            roots = find_min_reachable_nodes(len(nodes), left, right)
            source_indices = np.unique(left)
            yield pd.DataFrame(
                {"node": nodes[source_indices], "parent": nodes[roots[source_indices]]}
            )

    return merge_batches
