"""Scratch tables stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder.

    If none is set, fall back to a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    local_temp_uri = Path(tempfile.gettempdir()).resolve().as_uri()
    sc.setCheckpointDir(TemporaryFolder(spark, local_temp_uri, "daybook").path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage, deleted when the `scratch_scope` or application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"daybook-{purpose}")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Long-running streams need this per batch."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
