"""Test repeated-substring removal against a brute-force count of all sliding windows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.corpus import read_table
from daybook.llm.queries import repeated_passages
from daybook.llm.radix import find_duplicate_suffixes
from daybook.llm.repeats import remove_repeated_substrings
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and retained bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(substring for doc_windows in windows for substring in doc_windows)
    results = []
    for data, doc_windows in zip(encoded_texts, windows):
        mask = bytearray(len(data))
        for pos, substring in enumerate(doc_windows):
            if counts[substring] > 1:
                mask[pos : pos + window] = b"\x01" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), mask.__getitem__)
            if is_removed
        ]
        retained = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        results.append(([(run[0], run[-1] + 1) for run in runs], retained))
    return results


def assert_matches_brute_force(spark, texts, window, **options):
    rows = (
        remove_repeated_substrings(make_documents(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.removed_spans, row.kept) for row in rows
    ] == brute_force_remove_repeats(texts, window)


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes), st.integers(1, 12)
)
def test_radix_sort_returns_exactly_the_duplicate_windows_in_order(data, depth):
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    suffixes = np.arange(len(windows))
    duplicates = find_duplicate_suffixes(
        np.frombuffer(data, np.uint8), suffixes, 0 * suffixes, depth
    )
    assert [windows[pos] for pos in duplicates] == sorted(
        w for w in windows if windows.count(w) > 1
    )


def test_handles_boundaries_overlaps_and_long_texts(spark):
    passage = generate_text(90, "passage").encode("ascii", "ignore").decode()
    long_text = generate_text(60_000, "long")
    texts = [
        *(f"{n}{passage[:200]}{n}" for n in "12"),
        *(f"{n}{passage[201:400]}{n}" for n in "34"),
        passage[:100],
        passage[100:200],
        *("é" * 100, "a" * 201, "abc" * 3000),
        long_text + long_text[1000:1300],
        None,
        "",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("window", [1, 14, 40])
def test_handles_low_entropy_texts(spark, tiny_batches, window):
    rng = Random(window)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(150))) for _ in range(30)
    ]
    assert_matches_brute_force(spark, [*texts, "c"], window)


def test_handles_skewed_anchor_and_large_duplicate_group(spark, as_if_large):
    line = generate_text(25, "line")
    passage = generate_text(50, "passage")
    texts = [
        f"{generate_text(30, n)} {line if n % 2 else passage} {generate_text(30, -n)}"
        for n in range(1, 60)
    ]
    assert_matches_brute_force(
        spark, texts + [generate_text(80, "copy")] * 30, 200, max_segments=3
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a = generate_text(60, 1)
    text_b = generate_text(60, 2)
    docs = with_clashing_columns(
        make_documents(spark, [(1, text_a), (1, text_a), (1, text_b), (None, text_b)])
    )
    assert to_multiset(remove_repeated_substrings(docs), "doc_id", "kept", "cut") == {
        (1, b"", "theirs"): 2,
        (1, text_b.encode(), "theirs"): 1,
        (None, text_b.encode(), "theirs"): 1,
    }
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []


def test_repeated_passages_on_sample_corpus(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc, (spans, retained) in zip(
            docs, brute_force_remove_repeats([doc.text for doc in docs], 200)
        )
        for size in [len(doc.text.encode())]
    ]
    assert sorted(repeated_passages(spark, small_dir).collect()) == expected
