"""Tests for reading source tables and writing to output tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

from daybook.catalog import QUERIES
from daybook.sources.export import FORMAT_OPTIONS, export
from daybook.sources.files import HadoopPath
from daybook.sources.schemas import SCHEMAS, SourceSchemaError, conform_to_schema
from daybook.sources.scratch import materialize, get_shared_folder
from daybook.sources.versioned import VersionedTable
from daybook.sources.warehouse import Warehouse, table_path
from tests.comparing import assert_same_rows


def test_schema_error_reports_all_mismatches(spark, small_dir):
    invalid_df = Warehouse.open(spark, small_dir).coupons.selectExpr(
        "'1' AS dim_coupon_key"
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        conform_to_schema("coupons", invalid_df)
    assert str(exc_info.value) == (
        "source table coupons: column dim_coupon_key is string, expected bigint; "
        "column coupon_name is missing; column discount_percent is missing"
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_report",
        "draft_report",
        "source_validation",
        "session_load_quarantine",
        "stream_session_dedup",
    ],
)
def test_job_fails_fast_on_missing_column(spark, small_dir, tmp_path, name):
    for table_name in SCHEMAS.keys() - {"web_sessions"}:
        Path(table_path(tmp_path, table_name)).symlink_to(
            table_path(small_dir, table_name)
        )
    sessions_df = Warehouse.open(spark, small_dir).web_sessions
    sessions_df.drop("date_key").write.parquet(table_path(tmp_path, "web_sessions"))
    with pytest.raises(
        SourceSchemaError, match="web_sessions: column date_key is missing"
    ):
        QUERIES[name](spark, str(tmp_path))


def test_catalog_tables_allow_custom_names_and_extra_columns(spark, small_dir):
    subscriptions_df = Warehouse.open(spark, small_dir).subscriptions
    subscriptions_df.select(lit(1).alias("extra"), "*").createOrReplaceTempView(
        "billing_records"
    )
    warehouse = Warehouse.from_catalog(spark, {"subscriptions": "billing_records"})
    query = QUERIES["agreement_spans"]
    assert_same_rows(query(spark, warehouse), query(spark, small_dir))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3), note="first")
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert ids(reopened_table.read()) == [0, 1, 2]
    assert reopened_table.properties() == {"note": "first"}


def test_replace_partitions_preserves_other_partitions_and_reader_snapshots(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), partition_by=["part"])
    table.replace(spark.range(6).selectExpr("id", "id % 3 AS part"))
    snapshot_df = table.read()
    initial_paths = table.live_paths()
    table.replace_partitions(
        spark.range(10, 11).selectExpr("id", "id % 3 AS part"), [1, 2]
    )
    assert ids(table.read()) == [0, 3, 10]
    assert ids(table.read([1])) == [10]
    assert ids(snapshot_df) == [0, 1, 2, 3, 4, 5]
    assert set(initial_paths) & set(table.live_paths()) == {initial_paths[0]}
    assert table.unused_paths() == initial_paths[1:]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path)) / "00000001.json"
    commit_path.create_text("first")
    with pytest.raises(FileExistsError):
        commit_path.create_text("second")
    assert commit_path.read_text() == "first"


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_export_round_trips_edge_case_labels(spark, awkward_dir, tmp_path, file_format):
    df = QUERIES["session_base"](spark, awkward_dir)
    output_dir = str(tmp_path / "out")
    export(df, output_dir, file_format)
    reader = spark.read.schema(df.schema).options(**FORMAT_OPTIONS[file_format])
    assert_same_rows(reader.format(file_format).load(output_dir), df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(df, output_dir, file_format)
