"""BPE encoding and decoding using lookup tables of distinct words and token pieces.

Texts are pre-tokenized into words, and each distinct word is encoded once. The token ids are then
joined back by position. Word frequencies are heavily skewed, so the join is split: a bounded set
of the most frequent words is broadcast, and only the long tail, which has no hot keys, uses a
shuffle join. Each text is held as a compact list of word indices until its rare words are joined.
"""

from __future__ import annotations

import json
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    floor,
    length,
    log2,
    make_valid_utf8,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from daybook.llm import corpus
from daybook.llm.ragged import (
    flatten_values,
    list_array,
    pack_varints,
    unpack_varints,
    drop_nulls,
)
from daybook.llm.tokenizer import (
    BYTE_SYMBOLS,
    WordEncoder,
    pre_tokenize,
    concat_token_ids,
    broadcast_tokenizer,
)
from daybook.llm.workers import Batches, map_batches

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as in rows.
_MAX_FREQUENT_WORD_BYTES = 32
# Sentinel word index for rare words. Frequent words are indexed from 1.
_RARE_WORD_MARKER = 0


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, frequent_words: int = 1 << 18
) -> DataFrame:
    """Add an `ids` column with each full text's token ids, without adding special tokens.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are encoded
    normally. `frequent_words` limits how many words are broadcast and does not affect the result.
    """
    spark = docs.sparkSession
    texts = corpus.select_with_key(docs, corpus.valid_text().alias("text"))
    word_table = corpus.store(build_word_table(docs, tokenizer_path), "word-table")
    top_table = _select_frequent_words(word_table, frequent_words).toArrow()
    top_words = spark.sparkContext.broadcast(top_table["word"].combine_chunks())
    top_ids = spark.sparkContext.broadcast(
        list_array(*unpack_varints(top_table["ids"].combine_chunks()))
    )

    @arrow_udf("binary")
    def pack_word_indices(batch: pa.Array) -> pa.Array:
        words, offsets = pre_tokenize(batch)
        return pack_varints(_numbers(words, top_words.value), offsets)

    @arrow_udf("array<int>")
    def merge_token_ids(word_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        word_indices, offsets = unpack_varints(word_indices)
        rare_ids = list_array(*unpack_varints(rare_ids.flatten()))
        row_indices = word_indices - 1
        row_indices[word_indices == _RARE_WORD_MARKER] = len(top_ids.value) + np.arange(
            len(rare_ids)
        )
        return concat_token_ids(
            pa.concat_arrays([top_ids.value, rare_ids]).take(row_indices), offsets
        )

    rare_word_ids = corpus.materialize_and_clean_up(
        spark, "rare-ids", lambda: _get_rare_word_ids(texts, word_table, top_words)
    )
    indices_col = corpus.unique_column_name(docs, "word_numbers")
    docs = docs.withColumn(indices_col, pack_word_indices(corpus.valid_text()))
    with_rare_ids = corpus.join_findings(docs, rare_word_ids, "ids", "ids")
    return with_rare_ids.withColumn("ids", merge_token_ids(indices_col, "ids")).drop(
        indices_col
    )


def build_word_table(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each distinct `word` in the texts with its `count` and varint-packed token `ids`."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    batch_counts = map_batches(
        docs.select(corpus.valid_text()), _count_words, "word binary, count long"
    )
    word_counts = batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
    encode_fn = partial(_encode_words, definition=definition)
    return map_batches(word_counts, encode_fn, "word binary, count long, ids binary")


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `decoded` column with the text of each row's token `ids`, keeping special tokens.

    The ids are looked up map-side in a broadcast piece table, which preserves their order and
    avoids a shuffle. Null and unknown ids are skipped, and a row with no ids decodes to "".
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    piece_table = df.sparkSession.sparkContext.broadcast(
        _build_piece_table(definition.value)
    )

    @arrow_udf("binary")
    def decode_token_ids(id_lists: pa.Array) -> pa.Array:
        pieces, separator = piece_table.value
        ids, offsets = flatten_values(id_lists)
        matched_pieces = pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(pieces)))
        )
        return pc.binary_join(
            list_array(*drop_nulls(matched_pieces, offsets)), separator
        )

    return df.withColumn(
        "decoded", make_valid_utf8(decode_token_ids("ids").cast("string"))
    )


def _select_frequent_words(word_table: DataFrame, max_words: int) -> DataFrame:
    """Select up to `max_words` frequent short words. A histogram avoids a single-task sort."""
    short_words = word_table.filter(length("word") <= _MAX_FREQUENT_WORD_BYTES)
    frequency_bucket = floor(8 * log2("count"))
    histogram = sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    return short_words.filter(frequency_bucket.isin(top_buckets))


def _get_rare_word_ids(
    texts: DataFrame, word_table: DataFrame, top_words: Broadcast[pa.Array]
) -> DataFrame:
    """For each text with rare words, return their packed token `ids` ordered by position."""
    find_fn = partial(_find_rare_words, top_words=top_words)
    occurrences = map_batches(
        texts, find_fn, f"{corpus.KEY_SCHEMA}, position int, word binary"
    )
    joined = occurrences.join(word_table.hint("merge"), "word").select(
        *corpus.KEY, "position", "ids"
    )
    sorted_words = sort_array(collect_set(struct("position", "ids")))
    return (
        corpus.store(joined, "rare-words")
        .groupBy(corpus.KEY)
        .agg(sorted_words["ids"].alias("ids"))
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        counts = pre_tokenize(batch[0])[0].value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _encode_words(batches: Batches, definition: Broadcast[str]) -> Batches:
    encoder = WordEncoder(definition.value)
    for batch in batches:
        ids = encoder.encode(batch["word"].to_numpy(zero_copy_only=False))
        yield batch.append_column("ids", pack_varints(*flatten_values(ids)))


def _find_rare_words(batches: Batches, top_words: Broadcast[pa.Array]) -> Batches:
    """Yield rare word occurrences. Positions count only a text's rare words, to keep them small."""
    for batch in batches:
        words, offsets = pre_tokenize(batch["text"])
        rare_indices = np.flatnonzero(
            _numbers(words, top_words.value) == _RARE_WORD_MARKER
        )
        row_indices = offsets.searchsorted(rare_indices, "right") - 1
        positions = (
            np.arange(len(rare_indices))
            - rare_indices.searchsorted(offsets)[row_indices]
        )
        occurrences = batch.select(corpus.KEY).take(row_indices)
        occurrences = occurrences.append_column(
            "position", pa.array(positions, pa.int32())
        )
        yield occurrences.append_column("word", words.take(rare_indices))


def _numbers(words: pa.Array, top_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, top_words).fill_null(_RARE_WORD_MARKER - 1).to_numpy() + 1


def _build_piece_table(definition: str) -> tuple[pa.Array, bytes]:
    """Return the bytes for each token id and the separator used to join pieces."""
    tokenizer = Tokenizer.from_str(definition)
    decoder = json.loads(definition)["decoder"]
    tokens = [
        tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    if decoder is None:
        return pa.array(tokens, pa.binary()), b" "
    if decoder["type"] != "ByteLevel":
        raise ValueError(
            f"a {decoder['type']} decoder cannot be applied piece by piece"
        )
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
    pieces = [
        (
            bytes(map(symbol_to_byte.get, token))
            if token and symbol_to_byte.keys() >= set(token)
            else token
        )
        for token in tokens
    ]
    return pa.array(pieces, pa.binary()), b""
