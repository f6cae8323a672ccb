"""Command-line interface for the corpus reports: `python -m daybook.llm NAME --data FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daybook.llm import queries
from daybook.session import create_session

REPORTS = (
    queries.repeated_passages,
    queries.line_deduplicated_texts,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.pseudonymised_texts,
    queries.document_licenses,
    queries.bpe_checksums,
    queries.token_file_index,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m daybook.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        command = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        command.set_defaults(report=report)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--output", help="a new Parquet folder; default: print some rows"
        )
        if report is queries.token_file_index:
            command.add_argument(
                "--folder", required=True, help="a new folder for the token files"
            )
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output_path = options.pop("output")
    df = report(
        SparkSession.getActiveSession() or create_session("daybook-corpus"), **options
    )
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=30)


if __name__ == "__main__":
    main()
