"""Test the toxicity model's held-out accuracy. The insults and group names are fictional."""

from __future__ import annotations

import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from daybook.llm.corpus import read_table
from daybook.llm.queries import toxicity_scores
from daybook.llm.toxicity import _TERM_BITS, _extract_features, _fit, fit_toxicity
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    table,
    values,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_learns_pairwise_interactions_that_additive_model_cannot(spark):
    """Each slur is toxic when paired with one group and non-toxic with the other."""
    slurs, groups = ["grok", "blat"], ["elms", "oaks"]
    texts = [
        f"{generate_text(8, n)} {slurs[n % 2]} {groups[n // 2 % 2]}"
        for n in range(2400)
    ]
    is_toxic = [n % 2 == n // 2 % 2 for n in range(2400)]
    docs = make_documents(spark, texts)
    labels = table(spark, [(n, int(is_toxic[n])) for n in range(2000)], LABEL_SCHEMA)

    def held_out_accuracy(rank):
        scores = values(fit_toxicity(docs, labels, rank=rank).score(docs), "toxicity")
        return sum((scores[n] >= 0.7) == is_toxic[n] for n in range(2000, 2400)) / 400

    assert held_out_accuracy(rank=4) > 0.97
    assert held_out_accuracy(rank=0) < 0.65


def test_learns_interactions_with_rare_individually_neutral_group_terms(spark):
    """The terms "firs" and "yews" each occur in 1% of texts and match the 50% toxic base rate."""
    slurs = ["grok", "blat"]
    groups = ["firs", "yews", *["elms", "oaks"] * 49]
    texts = [
        f"{generate_text(20, n)} {slurs[n % 2]} {groups[n // 2 % 100]}"
        for n in range(10_000)
    ]
    is_toxic = [n % 2 == n // 2 % 2 for n in range(10_000)]
    docs = make_documents(spark, texts)
    labels = table(spark, [(n, int(is_toxic[n])) for n in range(8000)], LABEL_SCHEMA)
    scores = values(fit_toxicity(docs, labels).score(docs), "toxicity")
    is_correct = [
        (scores[n] >= 0.7) == is_toxic[n] for n in range(8000, 10_000) if n % 200 < 4
    ]
    assert sum(is_correct) / len(is_correct) > 0.9


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    rows = toxicity_scores(spark, large_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, large_dir, "documents").count()
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == y] for y in (0, 1)
    )
    assert sum(toxic_preds) / len(toxic_preds) > 0.9
    assert sum(clean_preds) / len(clean_preds) < 0.005


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels = read_table(spark, medium_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        values(toxicity_scores(spark, d), "score") for d in (medium_dir, str(tmp_path))
    )
    assert before == after


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark):
    texts = [
        f"{generate_text(20 + n, n)} {'Grok!' if n % 3 == 0 else ''}"
        for n in range(300)
    ]
    train_df = with_clashing_columns(
        make_documents(spark, [*enumerate(texts), (1, texts[1]), (300, None)])
    )
    label_rows = [(n, int(n % 3 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (2, None),
        (300, 0),
    ]
    model = fit_toxicity(
        train_df, table(spark, label_rows, LABEL_SCHEMA), max_examples=250
    )
    long_text = "ba " * 50_000
    baseline_score, slur_score = values(
        model.score(make_documents(spark, [long_text, f"{long_text}grok"])), "toxicity"
    )
    assert slur_score > 10 * baseline_score
    rows = [
        (1, None),
        (2, ""),
        (3, "grok"),
        (None, "ba"),
        (None, "ba"),
        (4, long_text + "grok " * 300),
    ]
    filtered_df = model.drop_toxic(with_clashing_columns(make_documents(spark, rows)))
    assert to_multiset(filtered_df, "doc_id", "toxicity") == {
        (1, "theirs"): 1,
        (2, "theirs"): 1,
        (None, "theirs"): 2,
    }
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    docs = make_documents(spark, ["one", "two"])
    scored_df = fit_toxicity(docs, table(spark, marks, LABEL_SCHEMA)).score(docs)
    assert values(scored_df, "toxicity") == pytest.approx([share, share])


def test_fit_peak_memory_grows_less_than_feature_matrix_size():
    texts = pa.array([generate_text(300, n) for n in range(128)])
    batch = pa.record_batch({"text": texts, "toxic": np.arange(128) % 2 == 0})
    feature_matrix = _extract_features(texts)
    peak_bytes = []
    for num_batches in (10, 50):
        tracemalloc.start()
        try:
            next(
                _fit(
                    iter([batch] * num_batches),
                    np.ones(1 << _TERM_BITS, np.float32),
                    rank=0,
                )
            )
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peak_bytes[1] - peak_bytes[0] < 0.6 * 40 * (
        feature_matrix.features.nbytes + feature_matrix.values.nbytes
    )
