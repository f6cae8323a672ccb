"""Command-line interface for running named queries, batch jobs and streaming jobs."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from daybook.catalog import QUERIES, STREAMS
from daybook.jobs.backfill import backfill_snapshots, snapshot_totals
from daybook.jobs.publish import StoredReport, control_totals, publish_report
from daybook.jobs.refresh import refresh_report
from daybook.jobs.session_load import session_load_quarantine
from daybook.report_calendar import business_day
from daybook.revenue.accounts import publish_accounts
from daybook.revenue.ledger import Ledger
from daybook.session import create_session
from daybook.sources.export import FORMAT_OPTIONS, export
from daybook.sources.schemas import SourceSchemaError
from daybook.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], DataFrame]

# Parsers for `--set` values, keyed by the type of the parameter's default.
_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid for the selected query."""


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (
        Warehouse.open(spark, args.data) if args.data else Warehouse.from_catalog(spark)
    )


def _parse_query_options(args: Namespace) -> dict[str, object]:
    """Parse `--run-day` and `--set` into keyword arguments for the selected query."""
    parameters = inspect.signature(QUERIES[args.name]).parameters.values()
    converters = {p.name: _CONVERTERS.get(type(p.default)) for p in parameters}
    allowed = [name for name, converter in converters.items() if converter]
    options = dict(setting.partition("=")[::2] for setting in args.set)
    if args.run_day or "run_day" in allowed:
        options.setdefault("run_day", str(args.run_day or business_day()))
    if unknown := sorted(set(options) - set(allowed)):
        raise UsageError(
            f"{args.name} takes {', '.join(allowed) or 'nothing'}, not {unknown[0]}"
        )
    try:
        return {
            name: converters[name](raw_value) for name, raw_value in options.items()
        }
    except ValueError as error:
        raise UsageError(f"bad value in --set: {error}") from error


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    query = QUERIES[args.name]
    if not args.data and "data_dir" in inspect.signature(query).parameters:
        raise UsageError(f"{args.name} streams files and needs --data")
    return query(
        spark, args.data or Warehouse.from_catalog(spark), **_parse_query_options(args)
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the daily report, replacing the previous version, and return its control totals."""
    report = publish_report(_warehouse(spark, args), args.folder, args.run_day)
    if args.view:
        report.expose(args.view)
    return control_totals(report.read())


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new days and late-arriving rows into the stored report and return the changed rows."""
    changes = refresh_report(_warehouse(spark, args), args.folder, args.run_day)
    if args.view:
        StoredReport(spark, args.folder).expose(args.view)
    return changes


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill report snapshots for past run days, skipping completed ones, and return totals."""
    return snapshot_totals(
        backfill_snapshots(_warehouse(spark, args), args.folder, args.run_days)
    )


def _load_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw sessions into validated and quarantine tables and return row counts by outcome."""
    return session_load_quarantine(spark, _warehouse(spark, args), args.folder)


def _close_books(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close completed months missing from the ledger and return totals for all closed months."""
    ledger = Ledger(spark, args.folder)
    ledger.close(_warehouse(spark, args), args.run_day)
    return ledger.totals()


def _publish_accounts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the account table, replacing the previous version."""
    return publish_accounts(_warehouse(spark, args), args.folder, args.run_day)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a stream until it has caught up, or continuously on a trigger interval."""
    job = STREAMS[args.name](spark, args.data, args.folder, args.files_per_batch)
    if not args.every:
        return job.catch_up()
    job.start(args.every).awaitTermination()
    return job.result()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="daybook", description="Reporting for a subscription business."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="Name and describe all queries.").set_defaults(
        run=None
    )

    def add_command(name: str, handler: Command) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        data_help = (
            "folder of the source tables; without it, the catalog's tables are read"
        )
        sub.add_argument("--data", required=handler is _run_stream, help=data_help)
        if handler is not _run_query:
            sub.add_argument(
                "--folder", required=True, help="where the job keeps its tables"
            )
        if handler in (_run_query, _publish, _refresh, _close_books, _publish_accounts):
            sub.add_argument(
                "--run-day", type=date.fromisoformat, help="default: today at UTC+10"
            )
        if handler in (_publish, _refresh):
            sub.add_argument(
                "--view", help="a catalog view to point at the new version"
            )
        sub.add_argument(
            "--output", help="a new folder for the result; default: print some rows"
        )
        sub.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        return sub

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `daybook list`"
    )
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    add_command("publish", _publish)
    add_command("refresh", _refresh)
    add_command("backfill", _backfill).add_argument(
        "run_days", nargs="+", type=date.fromisoformat
    )
    add_command("load-sessions", _load_sessions)
    add_command("close-books", _close_books)
    add_command("accounts", _publish_accounts)
    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--every", help='an interval such as "1 minute"')
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    try:
        df = args.run(
            SparkSession.getActiveSession() or create_session("daybook"), args
        )
        if args.output:
            export(df, args.output, args.format)
        else:
            df.show(truncate=30)
    except (
        UsageError,
        SourceSchemaError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        sys.exit(f"daybook: {error}")
