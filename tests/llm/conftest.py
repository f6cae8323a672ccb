from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daybook.session import temporary_defaults


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Shrink Arrow batches so groups and documents span batches, as they do in a large corpus."""
    with temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield
