"""Deduplicate blocks of lines that a document shares with an earlier one.

The result equals a patience diff against every earlier document, without comparing all pairs. A
line can only be part of a matching block if the other document contains the line's run: the line
itself or, for a blank or bracket line, the adjacent boundary between content and delimiter lines.

Each document is first aligned with the first occurrence of each of its runs, rarest run first,
which resolves nearly every line. Runs whose lines remain are then compared with the other earlier
documents that contain them (their holders), until the lines are deleted or no candidates are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    array_size,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc_nulls_last,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm import corpus
from daybook.llm.patience import find_matching_blocks
from daybook.llm.ragged import flatten_values, find_true_runs
from daybook.llm.workers import Batches, map_batches, prepare_workers

Spans = list[list[int]]

_SPANS_ARROW_TYPE = pa.list_(pa.list_(pa.int32()))
# A run's holders are hashed into buckets of about this size. A task keeps one bucket in memory.
_BUCKET_HOLDERS = 256
# Each pass over the unresolved runs multiplies the number of buckets searched by this factor.
_SEARCH_GROWTH_FACTOR = 16
# A line of only these characters has no content, and is only deleted along with adjacent content.
_DELIMITER_CHARS = " \t\r()[]{},;"


def remove_repeated_lines(
    docs: DataFrame,
    section_lines: int = 1024,
    count_column: str = "removed_lines",
) -> DataFrame:
    """Delete from each `text` the blocks that match a document with a smaller `doc_id`.

    Lines are split on line feeds, trimmed, and compared by a 64-bit hash. Matching blocks of any
    length are deleted, unless they contain only blank lines, brackets, commas and semicolons. The
    number of deleted lines is added as `count_column`.

    Blocks are matched against the original input. Duplicates within one document or id are kept;
    null and empty texts and rows with a null id are unchanged. If every line is deleted, the text
    becomes empty. Long texts are aligned in full, in sections of `section_lines` content lines.
    Sections overlap by one content line, so a block crossing a boundary is deleted on both sides.
    """

    def find_duplicate_blocks() -> DataFrame:
        sections = _split_into_sections(
            corpus.drop_null_ids(docs), section_lines
        ).distinct()
        aligned = _align_with_earlier_docs(corpus.store(sections, "sections"))
        start, end = (col("section.first") + col("span")[i] for i in (0, 1))
        blocks = aligned.select("section", explode("gone").alias("span")).select(
            "section.*", struct(start.alias("start"), end.alias("end")).alias("block")
        )
        return blocks.groupBy(corpus.KEY).agg(
            sort_array(collect_set("block")).alias("blocks")
        )

    duplicates = corpus.materialize_and_clean_up(
        docs.sparkSession, "line-blocks", find_duplicate_blocks
    )
    blocks_col, lines_col = (
        corpus.unique_column_name(docs, name) for name in ("blocks", "lines")
    )
    starts = col(blocks_col)["start"]
    ends = col(blocks_col)["end"]
    retained_slices = zip_with(
        array_prepend(ends, 0),
        array_append(starts, F.size(lines_col)),
        lambda start, end: F.slice(lines_col, start + 1, greatest(end - start, lit(0))),
    )
    removed_count = array_size(lines_col) - array_size(flatten(retained_slices))
    return (
        corpus.join_findings(docs, duplicates, "blocks", blocks_col)
        .withColumn(lines_col, when(isnotnull(blocks_col), _split_lines()))
        .withColumn(
            "text", coalesce(array_join(flatten(retained_slices), "\n"), "text")
        )
        .withColumn(count_column, coalesce(removed_count, lit(0)))
        .drop(blocks_col, lines_col)
    )


def _split_lines() -> Column:
    return split(corpus.valid_text(), "\n")


def _split_into_sections(docs: DataFrame, section_lines: int) -> DataFrame:
    """Return one row per `section`, keyed by document and first line, with its line `hashes` and
    a `content` flag per line."""
    hashes = transform("lines", lambda line: xxhash64(btrim(line, lit(" \t\r"))))
    content = transform("lines", lambda line: btrim(line, lit(_DELIMITER_CHARS)) != "")
    bounds = F.filter(
        _content_line_indices(), lambda _, i: (i > 0) & (i % section_lines == 0)
    )

    def build_section(first: Column, last: Column) -> Column:
        return struct(
            struct(*corpus.KEY, first.alias("first")).alias("section"),
            *(
                F.slice(c, first + 1, last - first + 1).alias(c)
                for c in ("hashes", "content")
            ),
        )

    sections = zip_with(
        array_prepend(bounds, 0),
        array_append(bounds, F.size("hashes") - 1),
        build_section,
    )
    return (
        corpus.select_with_key(docs, _split_lines().alias("lines"))
        .select(*corpus.KEY, hashes.alias("hashes"), content.alias("content"))
        .select(inline(sections))
        .filter(array_contains("content", True))
    )


def _content_line_indices() -> Column:
    return array_compact(
        transform("content", lambda has_content, i: when(has_content, i))
    )


def _hash_line_runs(sections: DataFrame) -> DataFrame:
    """Return each `run` hash and the `span` of lines that can only match sections with that run.

    The whole section also counts as a run, so an exact duplicate is resolved in one alignment.
    """

    def build_run(start: Column, num_lines: Column | int, *span: Column) -> Column:
        run_hash = xxhash64(F.slice("hashes", start + 1, num_lines))
        return struct(run_hash.alias("run"), array(*span).alias("span"))

    def build_line_runs(pos: Column, i: Column) -> Column:
        start = coalesce(get("places", i - 1) + 1, lit(0))
        end = coalesce(get("places", i + 1), size)
        return array(
            build_run(pos, 1, pos, pos + 1),
            when(start < pos, build_run(pos - 1, 2, start, pos)),
            when(pos + 1 < end, build_run(pos, 2, pos + 1, end)),
        )

    size = F.size("hashes")
    section_run = when(size > 1, build_run(lit(0), size, lit(0), size))
    runs = array_compact(
        array_append(flatten(transform("places", build_line_runs)), section_run)
    )
    return sections.withColumn("places", _content_line_indices()).select(
        "section", inline(runs)
    )


def _align_with_earlier_docs(sections: DataFrame) -> DataFrame:
    """Return each `section` sharing a run with an earlier document; `gone` lists deleted spans."""
    runs = _hash_line_runs(sections)
    first_section = F.min("section").alias("partner")
    holder_count = count("*").alias("holders")
    shared_runs = (
        runs.groupBy("run").agg(first_section, holder_count).filter("holders > 1")
    )
    occurrences = corpus.store(corpus.skew_safe_join(runs, shared_runs, "run"), "held")
    state = corpus.store(
        _align_with_first_occurrences(sections, occurrences), "aligned"
    )
    resolved = state.filter(F.size("runs") == 0)
    buckets_searched = 0
    while not (unresolved := state.filter(F.size("runs") > 0)).isEmpty():
        probes = range(
            buckets_searched, max(1, buckets_searched * _SEARCH_GROWTH_FACTOR)
        )
        state = corpus.store(
            _align_with_next_buckets(unresolved, sections, occurrences, probes),
            "aligned",
        )
        resolved = resolved.unionByName(state.filter(F.size("runs") == 0))
        buckets_searched = probes.stop
    return resolved


def _build_search_state(aligned: DataFrame, buckets_searched: int) -> DataFrame:
    """Filter each section's `runs` to those with remaining lines and unsearched buckets."""

    def is_unresolved(run: Column) -> Column:
        start, end = run["span"][0], run["span"][1]
        is_deleted = exists("gone", lambda span: (span[0] <= start) & (end <= span[1]))
        # With only two holders, one is this section and the other is the first occurrence.
        return (
            (run["holders"] > 2)
            & (_bucket_count(run["holders"]) > buckets_searched)
            & ~is_deleted
        )

    runs = F.filter("runs", is_unresolved).alias("runs")
    return aligned.select("section", "hashes", "content", "gone", runs)


def _bucket_count(holder_count: Column) -> Column:
    return ceil(holder_count / _BUCKET_HOLDERS)


def _align_with_first_occurrences(
    sections: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Align each section with the sections where its runs first occur, rarest run first."""
    prepare_workers(sections.sparkSession)

    @arrow_udf("array<array<int>>")
    def align_sections(
        line_hashes: pa.Array,
        content: pa.Array,
        shared_spans: pa.Array,
        partner_hashes: pa.Array,
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_pylist()
                for column in (line_hashes, content, shared_spans, partner_hashes)
            )
        )
        results = []
        for hashes, has_content, spans, partners in rows:
            section = _Section(hashes, has_content)
            for target_spans, partner in zip(spans, partners):
                section.align(target_spans, [partner])
            results.append(section.gone())
        return pa.array(results, _SPANS_ARROW_TYPE)

    runs = collect_set(struct("run", "holders", "span")).alias("runs")
    pairs = (
        occurrences.filter("partner.doc_id < section.doc_id")
        .groupBy("section", "partner")
        .agg(F.min("holders").alias("rarest"), runs)
    )
    partner_hashes = sections.select(col("section").alias("partner"), "hashes")
    partner = struct("rarest", "partner", "runs", "hashes")
    partners = (
        corpus.skew_safe_join(pairs, partner_hashes, "partner")
        .groupBy("section")
        .agg(sort_array(collect_list(partner)).alias("partners"))
    )
    shared_spans = transform("partners", lambda p: p["runs"]["span"])
    deleted_spans = align_sections("hashes", "content", shared_spans, "partners.hashes")
    paired = corpus.skew_safe_join(sections, partners, "section")
    return _build_search_state(
        paired.withColumns({"gone": deleted_spans, "runs": flatten("partners.runs")}), 0
    )


def _align_with_next_buckets(
    unresolved: DataFrame, sections: DataFrame, occurrences: DataFrame, probes: range
) -> DataFrame:
    """Align the sections with one more bucket of each unresolved run's holders per probe.

    Each section starts at its own hash bucket and wraps around, which reduces skew on common runs.
    """
    num_buckets = _bucket_count(col("holders"))
    section_hash = F.hash("section").cast("long")
    unresolved_runs = unresolved.select("section", inline("runs"))
    probe = explode(
        sequence(lit(probes.start), least(lit(probes.stop), num_buckets) - 1)
    )
    queries = (
        unresolved_runs.groupBy("section", "run", "holders")
        .agg(collect_set("span").alias("spans"))
        .withColumn("turn", probe)
        .select(
            "section",
            "run",
            pmod(section_hash + col("turn"), num_buckets).alias("bucket"),
            "spans",
        )
    )
    candidates = (
        corpus.skew_safe_join(
            occurrences, unresolved_runs.select("run").distinct(), "run"
        )
        .groupBy("section", "run", pmod(section_hash, num_buckets).alias("bucket"))
        .agg(count("*").alias("times"))
    )
    # Try the sections with the most occurrences of a run first, as they are likelier to match.
    bucketed = (
        candidates.unionByName(queries, allowMissingColumns=True)
        .join(sections.hint("merge"), "section")
        .repartition("run", "bucket")
        .sortWithinPartitions("run", "bucket", desc_nulls_last("times"))
    )
    schema = f"section {sections.schema['section'].dataType.simpleString()}, more array<array<int>>"
    matches = (
        map_batches(bucketed, _search_buckets, schema)
        .select("section", explode("more").alias("span"))
        .groupBy("section")
        .agg(collect_set("span").alias("more"))
    )
    all_spans = coalesce(concat("gone", "more"), "gone")
    deleted_spans = arrow_udf(_merge_spans, "array<array<int>>")(all_spans)
    joined = unresolved.join(matches.hint("merge"), "section", "left")
    return _build_search_state(joined.withColumn("gone", deleted_spans), probes.stop)


def _search_buckets(batches: Batches) -> Batches:
    """Align query rows (those with `spans`) with their bucket's candidates, which must be first."""
    current_bucket, candidates = None, []
    for batch in batches:
        hashes, offsets = flatten_values(batch["hashes"])
        columns = (
            batch["run"],
            batch["bucket"],
            batch["section"].field("doc_id"),
            batch["spans"],
        )
        results = []
        for row, (*bucket, doc_id, spans) in enumerate(
            zip(*(c.to_pylist() for c in columns))
        ):
            if bucket != current_bucket:
                current_bucket, candidates = bucket, []
            line_hashes = hashes[offsets[row] : offsets[row + 1]].tolist()
            if spans is None:
                candidates.append((doc_id, line_hashes))
                continue
            section = _Section(line_hashes, batch["content"][row].as_py())
            section.align(
                spans,
                (partner for partner_id, partner in candidates if partner_id < doc_id),
            )
            results.append(section.gone())
        queries = batch["section"].filter(batch["spans"].is_valid())
        yield pa.record_batch(
            {"section": queries, "more": pa.array(results, _SPANS_ARROW_TYPE)}
        )


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Return each row's spans in order, merging those that are adjacent or overlap."""
    merged = []
    for spans in lists.to_pylist():
        mask = np.zeros(max((end for _, end in spans), default=0), bool)
        for start, end in spans:
            mask[start:end] = True
        merged.append(list(zip(*find_true_runs(mask))))
    return pa.array(merged, _SPANS_ARROW_TYPE)


class _Section:
    """Tracks which of a section's lines have been deleted across successive alignments."""

    def __init__(self, hashes: list[int], content: list[bool]) -> None:
        self._hashes, self._content = hashes, content
        self._known = dict(zip(hashes, hashes))
        self._deleted = np.zeros(len(hashes), bool)
        self._outlines: set[tuple[int | None, ...]] = set()

    def align(self, spans: Spans, partners: Iterable[Sequence[int]]) -> None:
        """Delete the blocks shared with each partner, stopping once all `spans` are deleted."""
        if self._has_lost(spans):
            return
        for partner in partners:
            # Consecutive lines absent from this section align as one, so many partners deduplicate.
            pairs = pairwise([0, *map(self._known.get, partner)])
            signature = tuple(pair[1] for pair in pairs if pair != (None, None))
            if signature in self._outlines:
                continue
            self._outlines.add(signature)
            for block in find_matching_blocks(self._hashes, signature):
                if any(self._content[block.start : block.stop]):
                    self._deleted[block.start : block.stop] = True
            if self._has_lost(spans):
                return

    def gone(self) -> list[tuple[int, int]]:
        return list(zip(*find_true_runs(self._deleted)))

    def _has_lost(self, spans: Spans) -> bool:
        return all(self._deleted[start:end].all() for start, end in spans)
