"""Finding benchmark items in documents, also where some of their words were changed.

Items of about one length form a class. Every window of that length in a document is a possible
copy. Windows with too few of the class's word pairs provably are not, and are passed over. The
others are embedded by CGK walks and looked up by sampled coordinates (see `cgk`), and each item
found that way is verified by its exact edit distance. The benchmark comes to the documents in
broadcast blocks of bounded size, and if one block holds it, nothing is shuffled at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    octet_length,
    sort_array,
    struct,
)

from daybook.llm import corpus
from daybook.llm.cgk import WalkHashes, best_match, calibrated_hashes
from daybook.llm.ragged import offsets_of, ranges, scramble
from daybook.llm.terms import Words
from daybook.llm.workers import prepare_workers, scan_per_block

# The longest item of a class is at most this many times as long as the shortest.
_CLASS_RATIO = 1.2
# A walk loses its way among many edits, so a longer item is indexed in parts of at most this size.
_MAX_PART_WORDS = 64
# Embeddings of about this many symbols in all are held at once.
_EMBEDDED_SYMBOLS = 1 << 19
_LEAK = pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int32()})
_LEAKS_TYPE = "array<struct<item_id: long, edits: int, end_word: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Add `leaks`: the items (`item_id`, `text`) of the benchmark that each document holds.

    Texts are compared as words, without case or punctuation. A document holds an item if a passage
    is within `max_edit_rate` times the item's words, rounded down, in word edits. A leak gives the
    `item_id`, the fewest `edits`, and the `end_word` of the first such passage. Every leak is
    real, an unedited copy is always found, and one at the limit with a chance of at least `recall`.

    A text without words holds nothing, and an item without words or id is held by nothing.
    Repeated items count once. Repeated documents and those without an id are searched as any other.
    """
    if not (0 <= max_edit_rate <= 0.3 and 0 < recall < 1):
        raise ValueError(
            "the edit rate must be from 0 to 0.3, and the recall between 0 and 1"
        )
    items = benchmark.select(
        col("item_id").cast("long"), corpus.valid_text().alias("text")
    )
    items = corpus.store(items.dropna().distinct(), "benchmark")
    size = items.select(F.sum(octet_length("text"))).first()[0] or 0
    build = partial(_Index.of, rate=max_edit_rate, recall=recall)
    prepare_workers(docs.sparkSession)
    if size <= block_bytes:
        index = docs.sparkSession.sparkContext.broadcast(build(items.toArrow()))
        return docs.withColumn("leaks", _leaks(index))

    def scan(block: Broadcast[_Index]) -> DataFrame:
        found = corpus.keyed(docs, explode_outer(_leaks(block)).alias("leak"))
        return found.filter(isnotnull("leak"))

    leaks = (
        scan_per_block(items, ceil(size / block_bytes), build, scan)
        .groupBy(*corpus.KEY, "leak.item_id")
        .agg(F.min("leak").alias("leak"))
        .groupBy(corpus.KEY)
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    found = corpus.attach(docs, corpus.store(leaks, "leaks"), "leaks", "leaks")
    return found.withColumn("leaks", coalesce("leaks", array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The rows in which `find_leaks`, with these settings, finds nothing."""
    row = corpus.unused_name(docs, "row")
    wrapped = docs.select("doc_id", "text", struct("*").alias(row))
    found = find_leaks(wrapped, benchmark, **settings)
    return found.filter(F.size("leaks") == 0).select(f"{row}.*")


@dataclass(frozen=True)
class _LengthClass:
    hashes: WalkHashes
    # The keys of all the class's windows in order, and the item of each.
    keys: np.ndarray
    items: np.ndarray
    # A copy has at least `least_pairs` word pairs that are marked here within `reach` words.
    pair_marks: np.ndarray
    least_pairs: int
    reach: int

    @classmethod
    def of(
        cls, symbols: np.ndarray, parts: np.ndarray, rate: float, recall: float
    ) -> _LengthClass:
        items, starts, sizes = parts
        edits = _allowed_edits(sizes, rate)
        hashes = calibrated_hashes(int(sizes.min()), int(edits.max()), recall)
        keys = np.vstack(
            [keys for _, keys in _keys(hashes, symbols, starts, starts + sizes)]
        )
        order = keys.argsort(axis=None)
        pairs = _word_pairs(symbols)[ranges(starts, sizes - 1)]
        marks = np.zeros(32 << len(pairs).bit_length(), bool)
        marks[pairs & len(marks) - 1] = True
        # One edit breaks at most two pairs.
        bounds = int((sizes - 1 - 2 * edits).min()), int((sizes + edits).max())
        return cls(
            hashes, keys.ravel()[order], items[order // keys.shape[1]], marks, *bounds
        )

    def candidates(
        self, symbols: np.ndarray, pairs: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Windows that share a key with an item, each as item * len(symbols) + start."""
        marked = offsets_of(self.pair_marks.take(pairs & len(self.pair_marks) - 1))
        marked = np.pad(marked, (0, self.reach), "edge")
        starts = np.flatnonzero(
            marked[self.reach :] - marked[: -self.reach] >= self.least_pairs
        )
        ends = offsets[offsets.searchsorted(starts, "right")]
        for some, keys in _keys(self.hashes, symbols, starts, ends):
            firsts = self.keys.searchsorted(keys)
            hits = np.nonzero(self.keys.take(firsts, mode="clip") == keys)
            counts = self.keys.searchsorted(keys[hits], "right") - firsts[hits]
            items = self.items[ranges(firsts[hits], counts)]
            yield np.unique(items * len(symbols) + some[hits[0]].repeat(counts))


@dataclass(frozen=True)
class _Index:
    item_ids: list[int]
    symbols: np.ndarray
    offsets: np.ndarray
    max_edits: np.ndarray
    classes: list[_LengthClass]

    @classmethod
    def of(cls, items: pa.Table, rate: float, recall: float) -> _Index:
        words = Words.of(items["text"].combine_chunks())
        symbols = words.hashes()
        sizes = np.diff(words.offsets)
        # If an item is within the edit rate, so is at least one of its parts.
        parts = [
            (item, part[0], len(part))
            for item, places in enumerate(
                np.split(np.arange(len(symbols)), words.offsets[1:-1])
            )
            if len(places)
            for part in np.array_split(places, ceil(len(places) / _MAX_PART_WORDS))
        ]
        parts = np.array(parts, np.int64).reshape(-1, 3).T
        levels = np.floor(np.log(parts[2]) / np.log(_CLASS_RATIO))
        groups = (parts[:, levels == level] for level in np.unique(levels))
        classes = [_LengthClass.of(symbols, group, rate, recall) for group in groups]
        item_ids = items["item_id"].to_pylist()
        return cls(
            item_ids, symbols, words.offsets, _allowed_edits(sizes, rate), classes
        )

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """The row, item id, edits and end word of each verified candidate."""
        symbols, offsets = words.hashes(), words.offsets
        pairs = _word_pairs(symbols)
        found = [
            part
            for each in self.classes
            for part in each.candidates(symbols, pairs, offsets)
        ]
        items, starts = np.divmod(
            np.unique(np.concatenate([offsets[:0], *found])), len(symbols)
        )
        rows = offsets.searchsorted(starts, "right") - 1
        for (item, row), hits in groupby(zip(items, rows, starts), lambda hit: hit[:2]):
            pattern = self.symbols[self.offsets[item] : self.offsets[item + 1]].tolist()
            text = symbols[offsets[row] : offsets[row + 1]]
            places = np.array([start for *_, start in hits]) - offsets[row]
            margin = len(pattern) + self.max_edits[item]
            for near in np.split(
                places, np.flatnonzero(np.diff(places) > 3 * margin) + 1
            ):
                first = max(near[0] - margin, 0)
                edits, end = best_match(
                    pattern, text[first : near[-1] + 2 * margin].tolist()
                )
                if edits <= self.max_edits[item]:
                    yield row, self.item_ids[item], edits, first + end


def _leaks(index: Broadcast[_Index]) -> Column:
    @arrow_udf(_LEAKS_TYPE)
    def leaks(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        best = [{} for _ in range(len(texts))]
        for row, *leak in sorted(
            index.value.search(words) if len(words.starts) else []
        ):
            best[row].setdefault(leak[0], tuple(leak))
        return pa.array([list(by_item.values()) for by_item in best], pa.list_(_LEAK))

    return leaks(corpus.valid_text())


def _keys(
    hashes: WalkHashes, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = _EMBEDDED_SYMBOLS // hashes.moves.size + 1
    for at in range(0, len(starts), step):
        some = slice(at, at + step)
        yield starts[some], hashes.keys(symbols, starts[some], ends[some])


def _word_pairs(symbols: np.ndarray) -> np.ndarray:
    return scramble(scramble(symbols[:-1]) + symbols[1:]).view(np.int64)


def _allowed_edits(sizes: np.ndarray, rate: float) -> np.ndarray:
    return np.floor(np.round(sizes * rate, 9)).astype(np.int64)
