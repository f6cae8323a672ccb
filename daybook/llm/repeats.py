"""Exact substring deduplication using a depth-limited suffix sort.

To find repeated windows, suffixes only need to be sorted up to the window length: those still tied
at that depth are exactly the duplicates. The sort starts from the most significant digit:

1. The leading digit is the window's anchor (see `radix.find_anchor_runs`). Adjacent windows share
   it, so one row represents about 80 suffixes, and a unique anchor rules them all out.
2. The remaining runs are joined to their bytes. Identical segments are aggregated into one row with
   a count, so even a passage shared by a third of the corpus is sorted only once.
3. Segments are repartitioned by anchor, and each task runs the remaining passes over their bytes.
4. Skewed anchors with too many distinct segments repeat these steps with whole windows as anchors,
   which distributes them evenly.

Hashes only determine where a suffix is sorted. Duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    struct,
)

from daybook.llm import corpus
from daybook.llm.radix import find_anchor_runs, find_duplicate_suffixes
from daybook.llm.ragged import flatten_bytes, concat_ranges, find_true_runs
from daybook.llm.workers import Batches, map_batches

_ANCHOR_BYTES = 32
_SPAN_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_ARROW_TYPE = pa.struct(
    [("removed_spans", pa.list_(_SPAN_ARROW_TYPE)), ("kept", pa.binary())]
)
_REMOVAL_SPARK_TYPE = (
    "struct<removed_spans: array<struct<start: int, end: int>>, kept: binary>"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, max_segments: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches
    never cross document boundaries. Adds `removed_spans` (maximal end-exclusive byte ranges) and
    `kept` (the remaining bytes, as binary because a span can split a multi-byte character).

    Nothing is removed from null, empty or short texts, or from rows with a null id. Duplicate rows
    count as repeats of each other. `max_segments` limits the size of the group that one task sorts
    and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    value_cols = corpus.text_bytes().alias("bytes"), lit(1).cast("long").alias("copies")
    texts = corpus.select_with_key(corpus.drop_null_ids(docs), *value_cols)

    def build_doc_spans() -> DataFrame:
        spans = _find_repeated_spans(
            texts, corpus.KEY, window, min(_ANCHOR_BYTES, window), max_segments
        )
        sorted_spans = sort_array(collect_set(array("start", "end")))
        return spans.groupBy(corpus.KEY).agg(flatten(sorted_spans).alias("spans"))

    doc_spans = corpus.materialize_and_clean_up(
        docs.sparkSession, "repeats", build_doc_spans
    )
    temp_col = corpus.unique_column_name(docs, "cut")
    return (
        corpus.join_findings(docs, doc_spans, "spans", temp_col)
        .withColumn(
            temp_col,
            arrow_udf(_remove_spans, _REMOVAL_SPARK_TYPE)(
                corpus.text_bytes(), temp_col
            ),
        )
        .withColumns({name: col(temp_col)[name] for name in _REMOVAL_ARROW_TYPE.names})
        .drop(temp_col)
    )


def _find_repeated_spans(
    texts: DataFrame, key_cols: list[str], window: int, gram: int, max_segments: int
) -> DataFrame:
    """Return the `start` and `end` of byte spans that together cover all repeated windows."""
    segments = corpus.materialize_and_clean_up(
        texts.sparkSession,
        "segments",
        lambda: _find_candidate_segments(texts, key_cols, window, gram),
    )
    copy_counts = segments.groupBy("anchor", "digest", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = corpus.store(copy_counts, "distinct-segments")
    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = corpus.store(
        anchor_counts.filter(col("count") > max_segments), "crowded-anchors"
    )
    if gram == window or skewed_anchors.isEmpty():
        spans = _sort_suffixes(distinct_segments, window)
    else:
        unskewed, skewed = (
            distinct_segments.join(skewed_anchors, "anchor", how)
            for how in ("anti", "semi")
        )
        spans = _sort_suffixes(unskewed, window).unionByName(
            _find_repeated_spans(
                skewed.drop("anchor"), ["digest"], window, window, max_segments
            )
        )
    occurrences = corpus.skew_safe_join(
        segments.select("owner", "offset", "digest"), spans, "digest"
    )
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return occurrences.select("owner.*", *absolute_bounds)


def _find_candidate_segments(
    texts: DataFrame, key_cols: list[str], window: int, gram: int
) -> DataFrame:
    """Return the bytes of every run of windows whose anchor occurs more than once."""
    text_cols = [struct(*key_cols).alias("owner"), "bytes", "copies"]
    base_schema = (
        f"owner {texts.select(key_cols).schema.simpleString()}, offset int, anchor long"
    )
    split_fn = partial(_split_into_runs, window=window, gram=gram)
    runs = map_batches(
        texts.select(text_cols), split_fn, f"{base_schema}, windows int, seen long"
    )
    runs = corpus.store(
        runs.select("owner.*", "offset", "anchor", "windows", "seen"), "runs"
    )
    repeated_anchors = (
        runs.groupBy("anchor").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    )
    candidate_runs = (
        corpus.skew_safe_join(runs, repeated_anchors.select("anchor"), "anchor", "semi")
        .groupBy(key_cols)
        .agg(collect_set(struct("offset", "anchor", "windows")).alias("runs"))
    )
    candidate_texts = corpus.skew_safe_join(texts, candidate_runs, key_cols).select(
        *text_cols, "runs"
    )
    slice_fn = partial(_slice_segments, window=window)
    return map_batches(
        candidate_texts,
        slice_fn,
        f"{base_schema}, copies long, bytes binary, digest binary",
    )


def _split_into_runs(batches: Batches, window: int, gram: int) -> Batches:
    for batch in batches:
        runs = find_anchor_runs(*flatten_bytes(batch["bytes"]), window, gram)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(runs.texts),
                "offset": runs.offsets.astype(np.int32),
                "anchor": runs.anchors,
                "windows": runs.windows.astype(np.int32),
                "seen": batch["copies"].to_numpy()[runs.texts] * runs.occurrences,
            }
        )


def _slice_segments(batches: Batches, window: int) -> Batches:
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        rows = batch["runs"].value_parent_indices().to_numpy()
        runs = batch["runs"].flatten()
        starts = offsets[rows] + runs.field("offset").to_numpy()
        ends = starts + runs.field("windows").to_numpy() + window - 1
        content = data.tobytes()
        segments = [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digests = [blake2b(segment, digest_size=16).digest() for segment in segments]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(rows),
                "offset": runs.field("offset"),
                "anchor": runs.field("anchor"),
                "copies": batch["copies"].take(rows),
                "bytes": pa.array(segments, pa.binary()),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _sort_suffixes(segments: DataFrame, window: int) -> DataFrame:
    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    sort_fn = partial(_sort_batches, window=window)
    return map_batches(by_anchor, sort_fn, "digest binary, start int, end int")


def _sort_batches(batches: Batches, window: int) -> Batches:
    for batch in _rebatch_by_anchor(batches):
        data, offsets = flatten_bytes(batch["bytes"])
        n_windows = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        groups = np.unique(batch["anchor"].to_numpy(), return_inverse=True)[1]
        repeated = np.zeros(len(data), bool)
        repeated[suffixes] = np.repeat(batch["copies"].to_numpy() > 1, n_windows)
        repeated[
            find_duplicate_suffixes(data, suffixes, groups.repeat(n_windows), window)
        ] = True
        # Insert a False sentinel after each segment so runs cannot cross segment boundaries.
        starts, stops = find_true_runs(np.insert(repeated, offsets[1:], False))
        offsets = offsets + np.arange(len(offsets))
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "end": (stops - offsets[rows] + window - 1).astype(np.int32),
            }
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch input sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def _remove_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
    results = []
    for text, row_edges in zip(texts.to_pylist(), edges.to_pylist()):
        spans = list(_merge_spans(row_edges)) if row_edges else []
        bounds = [0, *(edge for span in spans for edge in span), len(text)]
        retained_parts = (
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        results.append((spans, b"".join(retained_parts)))
    return pa.array(results, _REMOVAL_ARROW_TYPE)


def _merge_spans(edges: list[int]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans, given as flat (start, end) pairs sorted by start."""
    merged_start, merged_end = edges[:2]
    for start, end in zip(edges[::2], edges[1::2]):
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    yield merged_start, merged_end
