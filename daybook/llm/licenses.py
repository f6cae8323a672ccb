"""Detect licences by the digest of their normalised text.

Normalisation folds case, removes punctuation, whitespace, list markers and copyright lines, and
unifies spelling variants. A licence therefore keeps its digest when it is rewrapped, placed in a
comment or given another copyright holder, but not when any of its terms change. Digests of entire
texts are joined against a catalogue, so merely mentioning a licence does not match.

A licence embedded in a document has no delimiters. A fixed-size hash filter therefore records the
prefixes and suffixes of long catalogue texts, and line ranges that match both are hashed too.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    inline_outer,
    sort_array,
    struct,
)

from daybook.llm import corpus
from daybook.llm.license_texts import RIGHTS_RESERVED, iter_license_texts
from daybook.llm.workers import prepare_workers
from daybook.operators.skew import join_lookup

# Spellings that the SPDX matching guidelines treat as equivalent. Applied after removing spaces.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*?(?:©|\(c\) ?\d{4}|copyright:? *(?:©|\(c\)|\d{4}|[<\[{]))"
)
# Matches the start of licence terms that follow the holder's name on a copyright line.
_LICENSE_TERMS_START = re.compile(
    r"(?<=\W )(?:(?:available|distributed|licen[cs]ed|released) under|spdx-license-identifier"
    r"|permission (?:is hereby|to use)|redistribution and use)\b"
)
# A list marker starts a line or, in a rewrapped list, a sentence. "v. 2" is not a marker.
_MARKER = r"(?!v\. ?\d)(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]"
_LIST_MARKER = re.compile(rf"[\W_]*{_MARKER} +(?=\S)")
_INNER_MARKER = re.compile(rf"[.:;](?<!\bv\.) +\(?{_MARKER}(?!\S)")
_COMMENT_LINE = re.compile(r"\s*(?:#|//|/?\*|--|;|%)")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")

# Prefix and suffix length in normalised characters. Each is taken from a window twice this size,
# since normalising the spelling can change the length.
_AFFIX_CHARS = 32
_LONG_TEXT_CHARS = 4 * _AFFIX_CHARS
_AFFIX_HASH_BUCKETS = 1 << 20

_ENTRY_ARROW_TYPE = pa.struct(
    {"digest": pa.binary(), "chars": pa.int32(), "marks": pa.list_(pa.int32())}
)
_ENTRY_SPARK_TYPE = "struct<digest: binary, chars: int, marks: array<int>>"
_SEGMENT_ARROW_TYPE = pa.struct(
    {"first_line": pa.int32(), "last_line": pa.int32(), "digest": pa.binary()}
)
_SEGMENTS_SPARK_TYPE = "array<struct<first_line: int, last_line: int, digest: binary>>"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the common permissive licences, standard headers, and one-sentence notices."""
    licenses, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Add a `licenses` column: each `license` found, with its 1-based `first_line` and `last_line`.

    Candidate segments are the whole document, each comment block, paragraph and line, and each
    line range with the prefix and suffix of a long catalogue text. If several matches of a licence
    end on the same line (e.g. with and without its title), only the longest is kept.

    `catalogue` has `license` and `text` columns and may be of any size; it replaces the built-in
    one. A text listed under several licences is reported for each.

    Null and empty texts never match, nor do catalogue rows with a null or without words. Duplicate
    rows and rows with a null id are scanned like any other.
    """
    prepare_workers(docs.sparkSession)
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    entry = arrow_udf(_build_catalogue_entries, _ENTRY_SPARK_TYPE)(
        corpus.valid_text()
    ).alias("entry")
    entries = catalogue.select("license", entry).select("license", "entry.*")
    known_digests = corpus.store(entries.distinct(), "license-digests").dropna()
    affix_filter = docs.sparkSession.sparkContext.broadcast(
        _AffixFilter.of(known_digests)
    )

    @arrow_udf(_SEGMENTS_SPARK_TYPE)
    def hash_segments(texts: pa.Array) -> pa.Array:
        by_text = [
            list(_iter_candidate_segments(text, affix_filter.value))
            for text in texts.to_pylist()
        ]
        return pa.array(by_text, pa.list_(_SEGMENT_ARROW_TYPE))

    segments = corpus.select_with_key(
        docs, hash_segments(corpus.valid_text()).alias("units")
    )
    match = struct("first_line", "last_line", "license")
    matches = (
        segments.select(*corpus.KEY, inline_outer("units"))
        .transform(join_lookup, known_digests.select("license", "digest"), "digest")
        .groupBy(*corpus.KEY, "license", "last_line")
        .agg(F.min("first_line").alias("first_line"))
        .groupBy(corpus.KEY)
        .agg(sort_array(collect_list(match)).alias("licenses"))
    )
    annotated = corpus.join_findings(
        docs, corpus.store(matches, "licenses"), "licenses", "licenses"
    )
    return annotated.withColumn("licenses", coalesce("licenses", array()))


@dataclass(frozen=True)
class _AffixFilter:
    """Hashed prefixes and suffixes of long catalogue texts. A collision only costs a digest."""

    is_marked: np.ndarray
    # Upper bound on the length of a catalogue text, in any spelling.
    reach: int

    @classmethod
    def of(cls, entries: DataFrame) -> _AffixFilter:
        affix_hashes = entries.select(explode("marks").alias("mark"), "chars")
        max_lengths = (
            affix_hashes.groupBy("mark").agg(F.max("chars").alias("chars")).toArrow()
        )
        is_marked = np.zeros(_AFFIX_HASH_BUCKETS, bool)
        is_marked[max_lengths["mark"].to_numpy()] = True
        return cls(is_marked, 2 * int(max_lengths["chars"].to_numpy().max(initial=0)))

    def runs(self, lines: list[str]) -> Iterator[range]:
        """Yield the ranges of normalised lines whose prefix and suffix match one catalogue text."""
        indices = [
            i
            for i, line in enumerate(lines)
            if line not in ("", _NORMALIZED_RIGHTS_RESERVED)
        ]
        offsets = list(accumulate((len(lines[i]) for i in indices), initial=0))
        text = _join_lines(lines)
        for first, start in enumerate(offsets[:-1]):
            if not self.is_marked[
                _hash_affixes(prefix := _normalized_prefix(text, start))
            ]:
                continue
            for stop in range(first + 1, bisect_right(offsets, start + self.reach)):
                if self.is_marked[
                    _hash_affixes(prefix + _normalized_suffix(text, offsets[stop]))
                ]:
                    yield range(indices[first], indices[stop - 1] + 1)


def _build_catalogue_entries(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_build_catalogue_entry(text) for text in texts.to_pylist()], _ENTRY_ARROW_TYPE
    )


def _build_catalogue_entry(text: str) -> tuple[bytes | None, int, list[int]]:
    lines = list(map(_normalize_line, text.split("\n")))
    joined = _join_lines(lines)
    prefix = _normalized_prefix(joined, 0)
    suffix = _normalized_suffix(joined, len(joined))
    affix_hashes = (
        [_hash_affixes(prefix), _hash_affixes(prefix + suffix)]
        if len(joined) >= _LONG_TEXT_CHARS
        else []
    )
    return _digest(lines) if any(lines) else None, len(joined), affix_hashes


def _iter_candidate_segments(
    text: str, affix_filter: _AffixFilter
) -> Iterator[tuple[int, int, bytes]]:
    raw_lines = text.split("\n")
    lines = list(map(_normalize_line, raw_lines))
    indices = range(len(raw_lines))
    groups = [indices, *([i] for i in indices), *affix_filter.runs(lines)]
    for predicate in (
        lambda i: bool(lines[i]),
        lambda i: bool(_COMMENT_LINE.match(raw_lines[i])),
    ):
        groups += [
            list(group)
            for is_segment, group in groupby(indices, predicate)
            if is_segment
        ]
    non_blank = ([i for i in group if lines[i]] for group in groups)
    for first, last in {(group[0], group[-1]) for group in non_blank if group}:
        yield first + 1, last + 1, _digest(lines[first : last + 1])


def _normalize_line(line: str) -> str:
    line = line.casefold()
    if _COPYRIGHT_LINE.match(line):
        line = _strip_copyright_holder(line)
    elif marker := _LIST_MARKER.match(line):
        line = line[marker.end() :]
    line = _INNER_MARKER.sub("", line)
    return _NOT_ALPHANUMERIC.sub("", line.replace("&", "and").replace(" ", ""))


def _strip_copyright_holder(line: str) -> str:
    """Strip the years and names from a copyright line, keeping any terms or rights notice."""
    if terms := _LICENSE_TERMS_START.search(line):
        return line[terms.start() :]
    return RIGHTS_RESERVED.casefold() if "all rights reserved" in line else ""


_NORMALIZED_RIGHTS_RESERVED = _normalize_line(RIGHTS_RESERVED)


def _digest(lines: list[str]) -> bytes:
    """Hash the lines, skipping "All rights reserved" as copyright text unless it stands alone."""
    return sha256(
        _normalize_spelling(_join_lines(lines) or _NORMALIZED_RIGHTS_RESERVED).encode()
    ).digest()


def _join_lines(lines: list[str]) -> str:
    return "".join(line for line in lines if line != _NORMALIZED_RIGHTS_RESERVED)


def _normalize_spelling(text: str) -> str:
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = text.replace(variant, canonical)
    return text


def _normalized_prefix(text: str, start: int) -> str:
    return _normalize_spelling(text[start : start + 2 * _AFFIX_CHARS])[:_AFFIX_CHARS]


def _normalized_suffix(text: str, end: int) -> str:
    return _normalize_spelling(text[max(end - 2 * _AFFIX_CHARS, 0) : end])[
        -_AFFIX_CHARS:
    ]


def _hash_affixes(affixes: str) -> int:
    return crc32(affixes.encode()) % _AFFIX_HASH_BUCKETS
