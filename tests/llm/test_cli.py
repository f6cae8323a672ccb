"""End-to-end tests for the corpus CLI."""

from __future__ import annotations

from daybook.llm.__main__ import main
from daybook.llm.token_files import read_token_files
from tests.llm.texts import values


def test_writes_token_files_to_specified_folder(spark, small_dir, tmp_path):
    token_dir = str(tmp_path / "tokens")
    output_dir = str(tmp_path / "index")
    main(
        [
            "token_file_index",
            "--data",
            small_dir,
            "--folder",
            token_dir,
            "--output",
            output_dir,
        ]
    )
    stored_ids = values(read_token_files(spark, token_dir), "ids")
    assert list(map(len, stored_ids)) == values(
        spark.read.parquet(output_dir), "n_tokens"
    )
    assert {ids[-1] for ids in stored_ids} == {1}
