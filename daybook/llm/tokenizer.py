"""Pre-tokenize texts into words that a BPE tokenizer encodes independently, and encode them."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from daybook.llm import corpus
from daybook.llm.ragged import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
)
from daybook.llm.workers import prepare_workers

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# When a worker's word cache exceeds this size, the most recently added half is evicted.
_MEMORY_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 512
_PROBE_TEXT = (
    " It's  a \n\ttest, e.g. 1.5: Café!\r\n\r\ńΟΔΟΣ <|endoftext|> so... (ok)? a-b "
)

# Latin, Greek and Cyrillic letters that lowercase to a single letter regardless of position.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΤ-ώЀ-џ]+")
_IS_PUNCTUATION = bytes(byte in b'!"#$%&()*,-./:;?' for byte in range(256))

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a `tokenizers` file, defaulting to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR.

    Raises ValueError if the tokenizer merges across the word boundaries from `pre_tokenize`.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_file.read_text(encoding="utf-8")
    encoder = WordEncoder(definition)
    pre_tokenized_ids = encoder.encode(
        pre_tokenize(pa.array([_PROBE_TEXT]))[0].to_pylist()
    ).flatten()
    if pre_tokenized_ids != encoder.encode([_PROBE_TEXT.encode()]).flatten():
        raise ValueError(
            f"{tokenizer_file} does not encode words independently of each other"
        )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(definition)


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words losslessly, returning the words and each text's word offsets.

    A word includes its leading whitespace, and punctuation after a letter starts a new word. These
    boundaries are a subset of the tokenizer's own, so it still does all Unicode handling itself.
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == 32) | (data - np.uint8(9) <= 4)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    # Include Latin-1 letters, skipping the multiplication and division signs in the same range.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != 0xB7)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    # Every non-ASCII space has one of these as its penultimate byte and may merge with what follows.
    may_be_space = np.logical_or.reduce(
        [data[:-2] == byte for byte in b"\xc2\x80\x81\x9a"]
    )
    is_boundary[2:-1] &= ~(may_be_space & (data[1:-1] > 127))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets)


class WordEncoder:
    """Encodes lists of words, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark runs one worker per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separators = [
            (token.content, token_id)
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        ][:1]
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and t and t.endswith(suffix)) for t in tokens]
        )
        probe_words = [
            f"a{char}b" for char in map(chr, range(0x500)) if _PLAIN_WORD.match(char)
        ]
        self._has_shortcut = self._encode_plain(probe_words) == self._encode_any(
            probe_words
        )

    def encode(self, words: Sequence[bytes]) -> pa.Array:
        """Return a list of token ids for each word."""
        trimmed = [word.strip().decode() for word in words]
        use_fast_path = (
            np.array([*map(_PLAIN_WORD.fullmatch, trimmed)], bool) & self._has_shortcut
        )
        groups = [
            (
                self._encode_any,
                [word.decode() for word in compress(words, ~use_fast_path)],
            ),
            (self._encode_plain, list(compress(trimmed, use_fast_path))),
        ]
        chunks = [
            encode_fn(group_words[start : start + _WORDS_PER_CALL])
            for encode_fn, group_words in groups
            for start in range(0, len(group_words), _WORDS_PER_CALL)
        ]
        grouped_ids = pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
        return grouped_ids.take(use_fast_path.argsort(kind="stable").argsort())

    def _encode_plain(self, words: Sequence[str]) -> pa.Array:
        """Apply BPE merges directly to lowercased letter-only words, skipping the pre-tokenization
        that dominates runtime. Used only if it matches the full tokenizer on every plain letter.
        """
        text = " ".join(words).lower()
        symbols, _ = charmap_decode(text.encode(), "strict", BYTE_SYMBOLS)
        [ids] = _encode_texts(self._merger, [symbols.replace(BYTE_SYMBOLS[32], " ")])
        ids = np.array(ids, np.int32)
        return list_array(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))

    def _encode_any(self, words: Sequence[str]) -> pa.Array:
        """Encode any words, joined by a special token where possible to amortize call overhead."""
        for separator, separator_id in self._separators:
            ids = np.array(
                _encode_texts(self._tokenizer, [separator.join(words)])[0], np.int32
            )
            word_ends = np.append(np.flatnonzero(ids == separator_id), len(ids))
            if len(word_ends) == len(words):
                offsets = np.append(0, word_ends - np.arange(len(word_ends)))
                return list_array(ids[ids != separator_id], offsets)
        id_lists = _encode_texts(self._tokenizer, words)
        return list_array(
            np.fromiter(chain(*id_lists), np.int32),
            lengths_to_offsets(list(map(len, id_lists))),
        )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class _WordCache:
    """Caches encoded words in insertion order, which tends to put frequent words first."""

    def __init__(self, definition: str) -> None:
        self._encoder = WordEncoder(definition)
        self._words, self._ids = pa.array([], pa.binary()), self._encoder.encode([])

    def ids_of(self, unique_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = self._encoder.encode(new_words.to_numpy(zero_copy_only=False))
        self._words, self._ids = map(
            pa.concat_arrays, ([self._words, new_words], [self._ids, new_ids])
        )
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> _WordCache:
    return _WordCache(definition)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add each text's token `ids` without a shuffle. Each worker caches the words it encodes.

    The ids match those from `bpe.encode`, which instead encodes each word once per corpus.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("array<int>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        words, offsets = pre_tokenize(texts)
        words = words.dictionary_encode()
        ids = _get_worker_cache(definition.value).ids_of(words.dictionary)
        return concat_token_ids(ids.take(words.indices), offsets)

    return docs.withColumn("ids", tokenize_udf(corpus.valid_text()))


def concat_token_ids(ids_by_word: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate per-word token ids into one list per text."""
    ids, word_offsets = flatten_values(ids_by_word)
    return list_array(ids, word_offsets[offsets])
