"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from daybook.catalog import QUERIES
from daybook.cli import main
from tests.rows import append_source_file, day, make_subscription, session


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_accepts_parameters_and_writes_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "top")
    main(
        [
            "query",
            "top_campaigns",
            "--data",
            small_dir,
            "--set",
            "top=2",
            "--output",
            output,
        ]
    )
    assert {row.campaign_rank for row in spark.read.parquet(output).collect()} == {1, 2}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("top_campaigns --set depth=2", "takes top, not depth"),
        ("top_campaigns --set top=many", "bad value"),
        ("agreement_spans --run-day 2021-08-01", "takes nothing, not run_day"),
        ("stream_terminations", "needs --data"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["query", *arguments.split()])


def test_run_day_determines_churn_scoring_population(spark, tables, tmp_path):
    data_dir = tables(
        subscriptions=[
            make_subscription(1, "2020-01-15", "2020-09-01"),
            make_subscription(2, "2021-01-15"),
        ]
    )
    for run_day, expected_keys in (("2020-08-01", [1]), ("2021-08-01", [2])):
        output = str(tmp_path / run_day)
        main(
            [
                "query",
                "churn_risk",
                "--data",
                data_dir,
                "--run-day",
                run_day,
                "--output",
                output,
            ]
        )
        assert [
            row.agreement_key for row in spark.read.parquet(output).collect()
        ] == expected_keys


def test_refresh_applies_late_arriving_row_to_report_and_view(spark, tables, tmp_path):
    data_dir = tables(web_sessions=[session("a")])
    output = str(tmp_path / "changes")
    job_args = [
        "--data",
        data_dir,
        "--folder",
        str(tmp_path / "daily report"),
        "--view",
        "summary",
    ]
    with pytest.raises(SystemExit, match="nothing has been committed"):
        main(["refresh", *job_args])
    main(["publish", *job_args, "--run-day", "2021-04-01"])
    append_source_file(
        data_dir, "web_sessions", [session("b", loaded="2021-04-01 09:00")]
    )
    main(["refresh", *job_args, "--run-day", "2021-04-02", "--output", output])
    changes_df = spark.read.parquet(output).select(
        "calendar_date", "change_type", "sessions_delta"
    )
    assert changes_df.collect() == [(day("2021-03-01"), "update", 1)]
    new_session_df = spark.newSession().sql(
        "SELECT last_date, period, sessions FROM summary"
    )
    assert new_session_df.collect() == [(day("2021-04-01"), "Current Year", 2)]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("backfill 2021-04-01", "Current Year"),
        ("load-sessions", "accepted"),
        ("stream session_dedup", "Aland"),
    ],
)
def test_jobs_print_stored_results(spark, tables, tmp_path, capsys, command, shown):
    data_dir = tables(web_sessions=[session("a")])
    main([*command.split(), "--data", data_dir, "--folder", str(tmp_path / "out")])
    assert shown in capsys.readouterr().out
