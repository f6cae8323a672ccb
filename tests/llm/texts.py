"""Helpers for building synthetic test documents from random, meaningless syllables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wi xo yu ze".split()

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "_id _key _own anchor blocks bytes component copies cut digest fingerprint ids kept leaks "
    "licenses lines pii removed_lines result row score text_key toxic toxicity word word_numbers"
).split()


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame. Texts without an ID use their zero-based index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return table(spark, rows_with_ids, "doc_id long, text string")


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("theirs") for name in CLASHING_NAMES})


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
