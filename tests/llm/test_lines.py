"""Test line deduplication on handwritten cases and check its invariants on the sample corpus."""

from __future__ import annotations

from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.corpus import read_table
from daybook.llm.lines import remove_repeated_lines
from daybook.llm.patience import find_matching_blocks
from daybook.llm.queries import line_deduplicated_texts
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    values,
    with_clashing_columns,
)


def text(pattern: str) -> str:
    """Expand each character to a line: long if uppercase, empty if a dash, otherwise literal."""
    return "\n".join(
        generate_text(15, char) if char.isupper() else char.strip("-")
        for char in pattern
    )


def is_subsequence(candidate, sequence) -> bool:
    remaining = iter(sequence)
    return all(line in remaining for line in candidate)


def brute_force_deduplicate_lines(texts: list[str]) -> list[str]:
    docs = [doc_text.split("\n") for doc_text in texts]
    deduplicated = []
    for doc_index, lines in enumerate(docs):
        blocks = (
            block
            for earlier in docs[:doc_index]
            for block in find_matching_blocks(lines, earlier)
        )
        removed = {
            i
            for block in blocks
            if any(lines[n].strip("{}") for n in block)
            for i in block
        }
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduplicated


@settings(database=None, deadline=None)
@given(st.permutations(range(7)), st.permutations(range(2, 9)))
def test_finds_longest_common_subsequence_of_unique_lines(left, right):
    candidates = (
        candidate for size in range(8) for candidate in combinations(left, size)
    )
    lcs_length = max(
        len(candidate) for candidate in candidates if is_subsequence(candidate, right)
    )
    assert sum(map(len, find_matching_blocks(left, right))) == lcs_length


@settings(database=None, deadline=None)
@given(st.text("abcd", max_size=20), st.text("abcd", max_size=20))
def test_matching_blocks_appear_in_both_inputs_in_order(left, right):
    blocks = [
        left[block.start : block.stop] for block in find_matching_blocks(left, right)
    ]
    assert all(block in right for block in blocks) and is_subsequence(
        "".join(blocks), right
    )
    assert bool(blocks) == bool(set(left) & set(right))


def test_removes_matching_blocks_from_later_document(spark, tiny_batches):
    cases = [
        ("AB-}CD", "AB-}CD"),
        ("EB-}CF", "EF"),
        ("G}H", "G}H"),
        ("CDAI", "AI"),
        ("FJA", "J"),
        ("KLK", "KLK"),
        ("KLK", ""),
    ]
    actual_df = remove_repeated_lines(
        make_documents(spark, [text(before) for before, _ in cases])
    )
    assert values(actual_df, "text") == [text(after) for _, after in cases]
    assert values(actual_df, "removed_lines") == [
        len(before) - len(after) for before, after in cases
    ]


def test_matches_against_documents_with_only_previously_seen_lines(spark):
    menu = [f"entry {number} of the menu" for number in range(4)]
    texts = [
        *menu,
        text("AB"),
        text("BA"),
        text("BA"),
        *("\n".join([*menu, n]) for n in "12"),
    ]
    actual = values(remove_repeated_lines(make_documents(spark, texts)), "text")
    assert actual[6:] == ["", "1", "2"]


def test_removes_duplicates_when_first_occurrence_has_different_line_order(spark):
    texts = [text("AB"), *(text(f"B{n}A") for n in range(6))]
    actual = values(remove_repeated_lines(make_documents(spark, texts)), "text")
    assert actual[2:] == list("12345")
    assert actual == brute_force_deduplicate_lines(texts)


def test_matches_against_all_earlier_documents_across_buckets(
    spark, tiny_batches, monkeypatch
):
    monkeypatch.setattr("daybook.llm.lines._BUCKET_HOLDERS", 4)
    rng = Random(0)
    texts = [text(rng.choices("ABCDEF-}", k=rng.randint(1, 14))) for _ in range(150)]
    actual = values(remove_repeated_lines(make_documents(spark, texts)), "text")
    assert actual == brute_force_deduplicate_lines(texts)


def test_removes_short_blocks_but_keeps_isolated_blank_and_bracket_lines(spark):
    short_lines = ["All rights reserved.", "Read more", "A.", "* * *"]
    structural_lines = ["", "});"]
    texts = [
        f"before {n}\n{line}\nafter {n}"
        for n, line in enumerate((structural_lines + short_lines) * 2)
    ]
    actual = values(remove_repeated_lines(make_documents(spark, texts)), "text")
    assert actual == texts[:8] + [f"before {n}\nafter {n}" for n in range(8, 12)]


def test_removes_entire_block_across_section_boundaries(spark):
    texts = [text(pattern) for pattern in ("{AB-}C-}", "D{AB-}C-}E", "FG{AB-}H")]
    actual_df = remove_repeated_lines(make_documents(spark, texts), section_lines=2)
    assert values(actual_df, "text") == [texts[0], text("DE"), text("FGH")]
    assert values(actual_df, "removed_lines") == [0, 8, 5]


def test_removes_high_frequency_block_and_very_long_duplicate(spark, as_if_large):
    unique_lines = [generate_text(12, n) for n in range(3000)]
    texts = [f"{text('AB')}\n{line}" for line in unique_lines[:300]] + [
        "\r\n".join(unique_lines[300:])
    ]
    texts.append("\n".join(["first", *unique_lines[300:], "last"]))
    actual = values(
        remove_repeated_lines(make_documents(spark, texts), section_lines=100), "text"
    )
    assert actual == [texts[0], *unique_lines[1:300], texts[300], "first\nlast"]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    line = text("A")
    rows = [
        (1, line),
        (1, line),
        (2, line),
        (2, line),
        (2, "b"),
        (None, line),
        (3, None),
        (4, ""),
    ]
    actual_df = remove_repeated_lines(
        with_clashing_columns(make_documents(spark, rows))
    )
    expected = [(2, "") if row == (2, line) else row for row in rows]
    columns = ("doc_id", "text", "lines", "blocks")
    assert to_multiset(actual_df, *columns) == to_multiset(
        with_clashing_columns(make_documents(spark, expected)), *columns
    )
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_removes_duplicates_and_keeps_first_occurrences_in_sample_corpus(
    spark, medium_dir
):
    originals = values(read_table(spark, medium_dir, "documents"), "text")
    lines_seen, texts_seen = set(), set()
    for before, after in zip(
        originals, values(line_deduplicated_texts(spark, medium_dir), "text")
    ):
        lines = before.split("\n")
        assert is_subsequence(after.splitlines(), lines)
        assert is_subsequence(
            [line for line in lines if line.strip() not in lines_seen],
            after.split("\n"),
        )
        assert before not in texts_seen or len(before) < 80 or after == ""
        lines_seen.update(line.strip() for line in lines)
        texts_seen.add(before)
