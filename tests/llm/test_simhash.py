"""Test SimHash near-duplicate grouping against a brute-force comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64

from daybook.llm.corpus import read_table
from daybook.llm.queries import simhash_groups
from daybook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_pairs,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    table,
    values,
    with_clashing_columns,
    generate_words,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int]) -> list[int]:
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(("distance", "tile_rows"), [(3, 512), (3, 5), (1, 5), (5, 40)])
def test_index_finds_all_matching_pairs_in_dense_cluster(spark, distance, tile_rows):
    rng = Random(1)
    masks = (sum(1 << bit for bit in rng.sample(range(64), n % 6)) for n in range(200))
    fingerprints = {(0xF123_4567_89AB_CDEF ^ mask) - (1 << 63) for mask in masks}
    df = table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    actual = {
        frozenset(pair)
        for pair in find_fingerprint_pairs(df, distance, tile_rows).collect()
    }
    pairs = combinations(fingerprints, 2)
    assert actual == {
        frozenset(p) for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= distance
    }


def test_groups_incrementally_edited_texts_transitively(spark, tiny_batches):
    words = generate_words(1500, "drift")
    texts = [None, "", " \n", "One", "one", "É", "é", "a b c"]
    for edit in range(40):
        words[edit * 30] = f"changed{edit}"
        texts.append(" ".join(words))
    texts.append(generate_text(30_000, "long"))
    fingerprints = list(map(fingerprint, texts))
    groups = find_near_duplicate_groups(make_documents(spark, texts))
    assert [value % 2**64 for value in values(groups, "fingerprint")] == fingerprints
    assert values(groups, "component_id") == (
        labels := brute_force_components(fingerprints)
    )
    assert (
        max(
            (fp ^ fingerprints[label]).bit_count()
            for fp, label in zip(fingerprints, labels)
        )
        > 3
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_a),
        (None, text_a),
        (7, None),
        (8, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == {
        (3, text_a): 1,
        (3, text_b): 1,
        (None, text_a): 2,
        (7, None): 1,
    }
    groups = to_multiset(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == {(5, 3): 1, (3, 3): 3, (None, None): 2, (7, 7): 1, (8, 7): 1}
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_on_sample_corpus(spark, small_dir):
    fingerprints = list(
        map(fingerprint, values(read_table(spark, small_dir, "documents"), "text"))
    )
    expected = list(
        zip(
            range(len(fingerprints)),
            (f"{fp:016x}" for fp in fingerprints),
            brute_force_components(fingerprints),
        )
    )
    assert sorted(simhash_groups(spark, small_dir).collect()) == expected
