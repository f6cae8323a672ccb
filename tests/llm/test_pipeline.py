"""Test that each pipeline stage applies its filter and that clean documents pass every stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from daybook.llm.corpus import read_table, store
from tests.llm.texts import (
    to_multiset,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_removes_its_target_content(spark, large_dir, tokenizer):
    shared = generate_text(30, "shared")
    unique = generate_text(30, "own")
    article = generate_text(3000, "article")
    benchmark_text = read_table(spark, large_dir, "benchmark").first().text
    # The abusive text is synthetic test data.
    toxic = f"{generate_text(40, 'toxic')} stupid pathetic worthless idiot"
    clean_rows = [
        (1, shared),
        (4, article),
        (7, None),
        (None, shared),
        (8, generate_text(30, "repeated")),
    ]
    dirty_rows = [
        (2, toxic),
        (3, f"{unique}\n{shared}"),
        (5, f"{article} end"),
        (6, f"So {benchmark_text} Yes"),
    ]
    docs = make_documents(spark, [*clean_rows, *dirty_rows, clean_rows[-1]]).withColumn(
        "n_chars", length("text")
    )
    docs = with_clashing_columns(docs.withColumn("lang", lit(None).cast("string")))
    input_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = to_multiset(docs, "doc_id"), store(
            stage(spark, docs, large_dir), name
        )
        removed_ids[name] = sorted(
            doc_id for (doc_id,) in ids_before - to_multiset(docs, "doc_id")
        )
        assert docs.dtypes == input_dtypes
    assert list(removed_ids.values()) == [[2], [], [5, 8], [6]]
    expected = [*clean_rows, (3, unique)]
    assert set(to_multiset(docs, "doc_id", "text", "n_chars")) == {
        (n, t, t and len(t)) for n, t in expected
    }
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs, large_dir).collect()
    assert {r.doc_id: r.ids for r in token_rows} == {
        n: tokenizer.encode(t or "").ids for n, t in expected
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, small_dir, stage):
    assert stage(spark, make_documents(spark, []), small_dir).collect() == []


def test_full_pipeline_retains_most_of_sample_corpus_without_duplicates(
    spark, small_dir
):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    input_count = read_table(spark, small_dir, "documents").count()
    assert (
        0.7 * input_count
        < len({row.decoded for row in rows})
        == len(rows)
        < input_count
    )
