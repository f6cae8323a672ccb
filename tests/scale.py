"""Helpers to force large-table code paths on small data and collect Spark task metrics."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from daybook.operators import skew
from daybook.session import temporary_defaults


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable size-based broadcast joins and lower the hot key threshold to 12 rows."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, temporary_defaults(
        spark, no_broadcast_conf
    ):
        patch.setattr(skew, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "SMALL_TABLE_BYTES", 0)
        patch.setattr(skew, "PROBE_FRACTION", 1.0)
        patch.setattr(skew, "HOT_KEY_ROWS", 12)
        yield


@dataclass
class WorkMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield task metric totals for the block, populated from a Spark event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = WorkMetrics()
    conf = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                metrics.rows_read += task["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.rows_written += task["Output Metrics"]["Records Written"]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)
