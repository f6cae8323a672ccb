"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their stems. In addition to a weight per term, the model learns pairwise
interactions that a linear model cannot express, such as an insult occurring with a group's name.
Feature hashing maps every term into a fixed-size table, so none is out of vocabulary. Spark samples
the examples and counts their terms. Training runs in a single task, and scoring is a single pass
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    log,
    when,
    xxhash64,
)

from daybook.llm import corpus
from daybook.llm.factorization import FactorizationMachine, SparseRows
from daybook.llm.ragged import (
    flatten_values,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from daybook.llm.terms import WordBatch
from daybook.llm.workers import Batches, map_batches, prepare_workers
from daybook.sources.scratch import scratch_scope

THRESHOLD = 0.7
_STEM_BYTES = range(4, 9)
# Number of hash bits used as a term's bucket index.
_TERM_BITS = 18
# Densities are counts per this many words. Shorter texts are treated as having this length.
_DENSITY_WORDS = 100
# The chi-squared value at which a term's log class ratio is shrunk by half.
_SHRINKAGE_COUNT = 20
# Minimum scale, since a term that is uninformative alone can still matter in interactions.
_MIN_SCALE = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    machine: FactorizationMachine

    def score(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """Add the probability that each document is toxic, based only on its full text.

        Null and empty texts are scored as having no known terms. Identical texts score the same.
        """
        prepare_workers(docs.sparkSession)

        @arrow_udf("double")
        def toxicity_udf(texts: pa.Array) -> pa.Array:
            return pa.array(self.machine.probabilities(_extract_features(texts)))

        return docs.withColumn(column, toxicity_udf(corpus.valid_text()))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold."""
        score_col = corpus.unique_column_name(docs, "toxicity")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rank: int = 4,
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `doc_id`, where `toxic` is 1 or 0.

    At most `max_examples` labels are used, sampled by a hash of their id. Every term has a weight
    and a latent vector, even if it is neutral on its own. `rank` is the dimension of that vector;
    0 gives a linear model.

    Null labels are ignored. Labels are deduplicated by id, and an id is toxic if any of its labels
    is. If either class has no examples, every text is scored with the smoothed toxic rate.
    """
    texts_df = docs.select("doc_id", corpus.valid_text().alias("text"))
    sampled_labels_df = broadcast(_sample_labels(labels, max_examples))
    grouped_examples = texts_df.join(sampled_labels_df, "doc_id").groupBy(
        "doc_id", "toxic"
    )
    with scratch_scope():
        examples_df = corpus.store(
            grouped_examples.agg(F.max("text").alias("text")), "examples"
        )
        fit_fn = partial(_fit, scales=_estimate_term_scales(examples_df), rank=rank)
        sorted_df = examples_df.coalesce(1).sortWithinPartitions("doc_id")
        fitted = map_batches(
            sorted_df, fit_fn, "bias double, values array<float>"
        ).toArrow()
    params = flatten_values(fitted["values"].combine_chunks())[0].reshape(1 + rank, -1)
    return ToxicityModel(
        FactorizationMachine(fitted["bias"].to_numpy(), params[0], params[1:])
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample labels by lowest id hash, prefiltering so only about 2 * `sample_size` are sorted."""
    valid_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = valid_df.filter(hash_fraction * valid_df.count() <= 2 * sample_size)
    deduplicated_df = candidates_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return deduplicated_df.orderBy(hash_fraction, "doc_id").limit(sample_size)


def _estimate_term_scales(examples_df: DataFrame) -> np.ndarray:
    """Estimate each hash bucket's weight scale from its per-class document frequencies."""
    scales = np.full(1 << _TERM_BITS, _MIN_SCALE, np.float32)
    n_toxic, n_clean = examples_df.select(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return scales
    toxic_rate = n_toxic / (n_toxic + n_clean)
    counts_df = map_batches(
        examples_df, _count_terms, "term long, toxic long, seen long"
    )
    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("seen")
    variance = (
        doc_freq
        * toxic_rate
        * (1 - toxic_rate)
        * (1 - doc_freq / (n_toxic + n_clean + 1))
    )
    chi_squared = (toxic_freq - doc_freq * toxic_rate) ** 2 / variance
    log_ratio = log((toxic_freq + toxic_rate) / n_toxic) - log(
        (doc_freq - toxic_freq + 1 - toxic_rate) / n_clean
    )
    scale = F.abs(log_ratio) / 3 * chi_squared / (chi_squared + _SHRINKAGE_COUNT)
    # A single document is not enough evidence for a larger weight.
    scale = when(doc_freq > 1, scale).otherwise(0)
    term_scales = (
        counts_df.groupBy("term").agg(scale.cast("float").alias("scale")).toArrow()
    )
    scales[term_scales["term"].to_numpy()] = np.maximum(
        term_scales["scale"].to_numpy(), _MIN_SCALE
    )
    return scales


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        rows, terms, _ = _term_counts(WordBatch.of(batch["text"]))
        unique_terms, term_indices, doc_freq = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic_freq = np.bincount(term_indices[is_toxic], minlength=len(unique_terms))
        yield pa.record_batch(
            {"term": unique_terms, "toxic": toxic_freq, "seen": doc_freq}
        )


def _fit(batches: Batches, scales: np.ndarray, rank: int) -> Batches:
    """Fit the model and yield one row: the bias, and an array of weights followed by factors."""
    model = FactorizationMachine.fit(
        *_load_training_examples(batches), scales.repeat(2), rank
    )
    params = np.append(model.weights, model.factors)
    packed_params = list_array(params, np.array([0, len(params)]))
    yield pa.record_batch({"bias": model.bias, "values": packed_params})


def _load_training_examples(
    batches: Batches,
) -> tuple[Callable[[np.ndarray], SparseRows], np.ndarray]:
    """Return a function that builds features for given example indices, along with all labels.

    Examples are stored once, as terms and densities, which takes half the memory of their features.
    """
    examples, labels = [], []
    for batch in batches:
        offsets, terms, densities = _compute_term_densities(batch["text"])
        examples += zip(
            np.split(terms, offsets[1:])[:-1], np.split(densities, offsets[1:])
        )
        labels += batch["toxic"].to_pylist()

    def get_features(indices: np.ndarray) -> SparseRows:
        terms, densities = zip(*(examples[i] for i in indices))
        offsets = lengths_to_offsets(np.array([len(doc_terms) for doc_terms in terms]))
        return _build_feature_rows(
            offsets, np.concatenate(terms), np.concatenate(densities)
        )

    return get_features, np.array(labels, float)


def _extract_features(texts: pa.Array) -> SparseRows:
    return _build_feature_rows(*_compute_term_densities(texts))


def _build_feature_rows(
    offsets: np.ndarray, terms: np.ndarray, densities: np.ndarray
) -> SparseRows:
    """Build two features per term: presence, which is independent of text length, and density."""
    feature_indices = np.empty(2 * len(terms), np.int32)
    values = np.empty(2 * len(terms), np.float32)
    feature_indices[::2], feature_indices[1::2] = 2 * terms, 2 * terms + 1
    values[::2], values[1::2] = 0.5, densities
    return SparseRows(2 * offsets, feature_indices, values)


def _compute_term_densities(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the per-text offsets, the terms and their densities."""
    words = WordBatch.of(texts)
    rows, terms, counts = _term_counts(words)
    lengths = np.maximum(np.diff(words.offsets), _DENSITY_WORDS)
    densities = 2 * np.log1p(counts * _DENSITY_WORDS / lengths[rows])
    offsets = rows.searchsorted(np.arange(len(texts) + 1))
    return offsets, terms.astype(np.int32), densities.astype(np.float32)


def _term_counts(words: WordBatch) -> tuple[np.ndarray, ...]:
    """Return row indices, terms (as hash bucket indices) and counts, sorted by row."""
    row_keys = offsets_to_row_indices(words.offsets) << _TERM_BITS
    keys = []
    for word_indices, hashes in [
        (slice(None), words.hashes()),
        *map(words.stems, _STEM_BYTES),
    ]:
        terms = (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)
        keys.append(row_keys[word_indices] | terms)
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return unique_keys >> _TERM_BITS, unique_keys & (1 << _TERM_BITS) - 1, counts
