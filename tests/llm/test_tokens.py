"""Test BPE against the reference tokenizer on whole texts, and token file round trips."""

from __future__ import annotations

import heapq
import json
import os
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import bpe
from daybook.llm.corpus import read_table
from daybook.llm.huffman import HuffmanCode, compute_code_lengths
from daybook.llm.queries import bpe_checksums, token_file_index
from daybook.llm.ragged import flatten_values, list_array, pack_varints, unpack_varints
from daybook.llm.token_files import read_token_files, write_token_files
from daybook.llm.tokenizer import _WordCache, tokenize
from tests.llm.texts import (
    make_documents,
    generate_text,
    table,
    values,
    with_clashing_columns,
)

# Fragments whose boundaries could expose bugs in normalization, lowercasing or splitting.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85   　.,!?'sSaZ19_\x00́̌JΣİß漢🙂",
    *("'re", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "word", "</w>"),
]
TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"


def generate_edge_case_texts() -> list[str | None]:
    rng = Random(5)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
        for _ in range(400)
    ]
    return [*texts, None, "", generate_text(40_000, "long"), "x" * 20_000]


@pytest.mark.parametrize(
    ("file", "frequent_words"),
    [
        ("word_bpe_49k.json", 30),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 100_000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, file, frequent_words):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    docs = make_documents(spark, texts)
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    decoded_df = bpe.decode(bpe.encode(docs, path, frequent_words), path)
    assert values(decoded_df, "ids") == ids == values(tokenize(docs, path), "ids")
    assert values(decoded_df, "decoded") == tokenizer.decode_batch(
        ids, skip_special_tokens=False
    )


def test_encode_handles_edge_case_rows_and_column_name_collisions(
    spark, tokenizer, tiny_batches
):
    rows = [
        (1, "the one"),
        (1, "the one"),
        (1, "the other"),
        (None, "a b"),
        (None, "c"),
        (2, None),
    ]
    actual = bpe.encode(
        with_clashing_columns(make_documents(spark, rows)), frequent_words=1
    ).collect()
    assert len(actual) == len(rows) and {row.word_numbers for row in actual} == {
        "theirs"
    }
    assert all(row.ids == tokenizer.encode(row.text or "").ids for row in actual)
    assert bpe.decode(bpe.encode(make_documents(spark, []))).collect() == []


def test_word_cache_encodes_correctly_after_eviction(tokenizer, monkeypatch):
    monkeypatch.setattr("daybook.llm.tokenizer._MEMORY_BYTES", 2000)
    cache = _WordCache(tokenizer.to_str())
    for seed in range(10):
        distinct_words = sorted(set(generate_text(80, seed).split()))
        actual = cache.ids_of(pa.array(distinct_words, pa.binary())).to_pylist()
        assert actual == [
            encoding.ids for encoding in tokenizer.encode_batch(distinct_words)
        ]


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    df = table(
        spark, [(0, [0, None, 99_999, -1, 1]), (1, None), (2, [])], TOKEN_IDS_SCHEMA
    )
    assert values(bpe.decode(df), "decoded") == ['! "', "", ""]


def test_rejects_tokenizer_that_merges_across_word_boundaries(
    spark, tokenizer, tmp_path
):
    config = json.loads(tokenizer.to_str()) | {"pre_tokenizer": None}
    (tmp_path / "whole.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(make_documents(spark, ["text"]), str(tmp_path / "whole.json"))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**31 - 1))))
def test_varints_round_trip(rows):
    packed = pack_varints(*flatten_values(pa.array(rows, pa.list_(pa.int32()))))
    assert list_array(*unpack_varints(packed)).to_pylist() == rows


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6))
def test_length_limited_huffman_codes_are_optimal(counts):
    def total_bits(lengths):
        return sum(count * int(length) for count, length in zip(counts, lengths))

    candidates = product(range(1, 4), repeat=len(counts))
    min_bits = min(
        total_bits(lengths)
        for lengths in candidates
        if sum(2.0**-n for n in lengths) <= 1
    )
    assert total_bits(compute_code_lengths(np.array(counts), 3)) == min_bits
    heap, unconstrained_bits = sorted(counts), 0
    while len(heap) > 1:
        unconstrained_bits += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert total_bits(compute_code_lengths(np.array(counts), 18)) == unconstrained_bits


def test_huffman_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8), block_symbols=2)
    bits, checkpoints = code.encode(np.array([0, 1, 2, 4, 1]), np.array([0, 5]))
    assert bits.to_pylist() == [bytes([0b10_0_110_11, 0b1_0_000000])]
    assert checkpoints.to_pylist() == [[0, 3, 9]]
    assert code.decode(bits, pa.array([[3]]), np.array([2])).to_pylist() == [[2, 4]]


def test_token_files_store_ids_in_order_across_shards(spark, tmp_path, tiny_batches):
    rng = Random(2)
    sizes = [0, 1, 15, 16, 17, 70_000, *(rng.randrange(300) for _ in range(100))]
    ids = [
        [min(int(rng.paretovariate(0.5)), 99_999) for _ in range(size)]
        for size in sizes
    ]
    df = table(spark, rng.sample(list(enumerate(ids)), len(ids)), TOKEN_IDS_SCHEMA)
    limits = {"max_code_bits": 12, "block_tokens": 16, "shard_tokens": 20_000}
    write_token_files(df, str(tmp_path), vocabulary_size=100_000, **limits)
    expected = list(zip(range(len(ids)), accumulate(sizes, initial=0), sizes, ids))
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected
    shards = [pq.read_table(file) for file in sorted(tmp_path.glob("shards/*.parquet"))]
    assert len(shards) > 1
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == list(range(len(ids)))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(4, None)], [(4, 0, 1, [1])]),
        (
            [(2, [5]), (2, [5]), (None, [None])],
            [(None, 0, 1, [1]), (2, 1, 2, [5, 1]), (2, 3, 2, [5, 1])],
        ),
    ],
    ids=["no rows", "one symbol", "repeats and no id"],
)
def test_token_files_handle_edge_case_rows(spark, tmp_path, rows, expected):
    df = table(spark, rows, TOKEN_IDS_SCHEMA).selectExpr(
        "*", "1 AS bits", "2 AS shard", "3 AS source"
    )
    write_token_files(df, str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected


def test_out_of_vocabulary_id_raises_without_writing_manifest(spark, tmp_path):
    with pytest.raises(Exception, match="vocabulary"):
        write_token_files(
            table(spark, [(0, [70_000])], TOKEN_IDS_SCHEMA), str(tmp_path)
        )
    assert not (tmp_path / "manifest.json").exists()


def test_bpe_checksums_and_token_file_index_on_sample_corpus(
    spark, small_dir, tokenizer
):
    texts = values(read_table(spark, small_dir, "documents"), "text")
    expected_checksums = []
    expected_index = []
    offset = 0
    for doc_id, ids in enumerate(
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ):
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_checksums.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
        expected_index.append(
            (doc_id, offset, len(ids) + 1, crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert sorted(bpe_checksums(spark, small_dir).collect()) == expected_checksums
    assert sorted(token_file_index(spark, small_dir).collect()) == expected_index
