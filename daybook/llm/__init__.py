"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all handle edge cases the same way:

- Every input row is returned exactly once, with all its columns. An input column with the same
  name as an output column is overwritten; no other name collisions can occur.
- Null text is treated as an empty string. Nulls in other columns are preserved.
- A row with a null `doc_id` is not compared with other documents.
- Rows that share a `doc_id` remain separate, and count as duplicates if their text also matches.
- Texts are never truncated, and empty input produces an empty result.
"""
