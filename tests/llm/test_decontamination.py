"""Test leak detection against a reference edit distance and check recall on injected copies."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.cgk import find_best_match
from daybook.llm.corpus import read_table
from daybook.llm.decontamination import drop_contaminated, find_leaks
from daybook.llm.queries import benchmark_leaks
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    table,
    values,
    with_clashing_columns,
    generate_words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(zip(row, range(len(row))))


def apply_random_edits(words: list[str], num_edits: int, rng: Random) -> list[str]:
    edited = list(words)
    for edit in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [[], [f"new{edit}"], [f"new{edit}", edited[pos]]]
        )
    return edited


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


def test_detects_copies_only_within_edit_distance_threshold(spark):
    rng = Random(4)
    items = [generate_words(size, f"item {size}") for size in (*range(10, 61, 2), 150)]
    extra_edits = [0] * 12 + [4]
    cases = [
        (n, len(item) // 5 + extra)
        for n, item in enumerate(items)
        for extra in extra_edits
    ]
    copies = [apply_random_edits(items[n], num_edits, rng) for n, num_edits in cases]
    texts = [
        generate_words(20, seed) + copy + generate_words(9, -seed)
        for seed, copy in enumerate(copies)
    ]
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    docs = make_documents(spark, map(" ".join, texts))
    actual = values(find_leaks(docs, benchmark, block_bytes=3000), "leaks")
    best_matches = [
        (n, *reference_edit_distance(items[n], text))
        for (n, _), text in zip(cases, texts)
    ]
    expected = [
        [leak] if leak[1] <= len(items[leak[0]]) // 5 else [] for leak in best_matches
    ]
    assert (
        all(leaks in ([], true_leaks) for leaks, true_leaks in zip(actual, expected))
        and [] in expected
    )
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected))


def test_detects_copies_in_any_format_position_or_length_but_not_across_documents(
    spark, tiny_batches
):
    item = generate_words(20, "item")
    texts = [
        " ".join(item),
        "!! | “".join(item).upper(),
        f"{generate_text(50_000, 'long')}\n{' '.join(item)}",
        "他说床前明月光疑是地上霜。",
        "well, Shibboleth!",
        " ".join(item[:10]),
        " ".join(item[10:]),
        " ".join(reversed(item)),
    ]
    items = [(7, " ".join(item)), (8, "床前明月光，疑是地上霜"), (9, "shibboleth")]
    actual = values(
        find_leaks(make_documents(spark, texts), table(spark, items, ITEM_SCHEMA)),
        "leaks",
    )
    assert actual[:5] == [
        [(7, 0, 20)],
        [(7, 0, 20)],
        [(7, 0, 50_020)],
        [(8, 0, 12)],
        [(9, 0, 2)],
    ]
    assert actual[5:] == [[], [], []]


@pytest.mark.parametrize("has_items", [True, False])
def test_handles_edge_case_rows_and_column_name_collisions(spark, has_items):
    item = generate_text(15, "item")
    items = (
        [(1, item), (1, item), (2, None), (3, "?!"), (None, "clean")]
        if has_items
        else []
    )
    clean = [(1, "clean"), (1, "clean"), (2, None), (3, "")]
    contaminated = [(1, item), (None, item)]
    docs = with_clashing_columns(make_documents(spark, clean + contaminated))
    benchmark = table(spark, items, ITEM_SCHEMA)
    actual_df = drop_contaminated(docs, benchmark)
    expected_df = make_documents(spark, clean if has_items else clean + contaminated)
    assert to_multiset(actual_df, *docs.columns) == to_multiset(
        with_clashing_columns(expected_df), *actual_df.columns
    )
    assert find_leaks(make_documents(spark, []), benchmark).collect() == []


def test_benchmark_leaks_on_sample_corpus(spark, medium_dir):
    items = sorted(read_table(spark, medium_dir, "benchmark").collect())
    texts = values(read_table(spark, medium_dir, "documents"), "text")
    expected = [[item.item_id for item in items if item.text in text] for text in texts]
    assert values(benchmark_leaks(spark, medium_dir), "item_ids") == expected and any(
        expected
    )
