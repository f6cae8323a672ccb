"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write
goes to a new folder instead, and is published by a small commit file that lists the folders in
the new table version::

    <root>/data/write=00000002-5f0c.../period=Current Year/part-....parquet
    <root>/commits/00000002.json

An interrupted run leaves an uncommitted folder, so readers still see the previous version.
External readers should use the folders listed in the highest-numbered commit file.
Each table supports only one writer at a time.

A run deletes the writes that it both created and superseded, once `GRACE` has elapsed. Data from
earlier runs is never deleted; `unused_paths` lists it for the table owner's retention job.
"""

from __future__ import annotations

import json
import time
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from daybook.sources.files import HadoopPath, ManagedFolder

# Retention period for superseded writes, so that in-flight readers can finish.
GRACE = timedelta(hours=1)

# A partition value, or a tuple of values for the leading partition columns.
Partition = int | str | tuple[int | str, ...]

# This run's write folders per table, mapped to when they became unreferenced (None until then).
_own_writes: dict[str, dict[ManagedFolder, float | None]] = defaultdict(dict)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class Version:
    """Table version metadata stored in a commit file."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    properties: dict[str, Any]


class VersionedTable:
    """A Parquet table whose latest commit lists its live data folders."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._partition_by = tuple(partition_by)
        self._data = HadoopPath(spark, root) / "data"
        self._commits = HadoopPath(spark, root) / "commits"

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        number, stride = 0, 1
        while stride:
            if self._commit_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return (
            Version(**json.loads(self._commit_file(number).read_text()))
            if number
            else None
        )

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def properties(self) -> dict[str, Any]:
        """Return the properties committed with the latest version."""
        version = self.current()
        return version.properties if version else {}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only `partitions`. Later commits do not affect it."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been committed in {self._commits.path}"
            )
        schema = StructType.fromJson(version.schema)
        folders = (
            version.folders
            if partitions is None
            else _filter_partition_folders(version.folders, partitions)
        )
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, df: DataFrame, **properties: Any) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(df, [], properties)

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append `df` to the table."""
        self.replace_partitions(df, [], **properties)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], **properties: Any
    ) -> None:
        """Overwrite the given partitions with `df`, retaining the files of all other partitions."""
        folders = self._folders()
        retained_folders = set(folders) - set(
            _filter_partition_folders(folders, partitions)
        )
        self._commit(df, sorted(retained_folders), self.properties() | properties)

    def fragmented_partitions(self, max_writes: int) -> list[Partition]:
        """Return the partitions spread across more than `max_writes` write folders."""
        write_counts = Counter(
            _parse_partition_values(folder) for folder in self._folders()
        )
        return [
            partition for partition, count in write_counts.items() if count > max_writes
        ]

    def live_paths(self) -> list[str]:
        """Return the data paths of the latest version, for external readers."""
        return [f"{self._data.path}/{folder}" for folder in self._folders()]

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted data paths, for a retention job to expire by age."""
        stored = {
            folder for name in self._data.names() for folder in self._written_by(name)
        }
        return [
            f"{self._data.path}/{folder}"
            for folder in sorted(stored - set(self._folders()))
        ]

    def expire(self, grace: timedelta) -> None:
        """Delete this run's write folders that have been unreferenced for at least `grace`."""
        live_writes = {
            f"{self._data.path}/{folder.partition('/')[0]}"
            for folder in self._folders()
        }
        unreferenced_since = _own_writes[self._data.path]
        now = time.monotonic()
        for write in [
            write for write in unreferenced_since if write.path not in live_writes
        ]:
            unreferenced_since[write] = unreferenced_since[write] or now
            if now - unreferenced_since[write] >= grace.total_seconds():
                write.remove()
                del unreferenced_since[write]

    def _commit(
        self, df: DataFrame, retained_folders: list[str], properties: dict[str, Any]
    ) -> None:
        previous_version = self.current()
        number = previous_version.number + 1 if previous_version else 1
        write_folder = ManagedFolder(
            self._spark, self._data.path, f"write={number:08d}"
        )
        _own_writes[self._data.path][write_folder] = None
        df.write.mode("append").partitionBy(*self._partition_by).parquet(
            write_folder.path
        )
        folders = retained_folders + self._written_by(
            write_folder.path.rpartition("/")[2]
        )
        version = Version(number, df.schema.jsonValue(), folders, properties)
        self._commit_file(number).create_text(json.dumps(asdict(version)))
        self.expire(GRACE)

    def _written_by(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self._partition_by:
            children = (
                (parent, name)
                for parent in folders
                for name in (self._data / parent).names()
            )
            folders = [f"{parent}/{name}" for parent, name in children if "=" in name]
        return folders

    def _commit_file(self, number: int) -> HadoopPath:
        return self._commits / f"{number:08d}.json"

    def _folders(self) -> list[str]:
        version = self.current()
        return version.folders if version else []


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _filter_partition_folders(
    folders: list[str], partitions: Collection[Partition]
) -> list[str]:
    prefixes = {
        tuple(map(str, spec if isinstance(spec, tuple) else [spec]))
        for spec in partitions
    }
    depths = {len(prefix) for prefix in prefixes}
    return [
        folder
        for folder in folders
        if any(_parse_partition_values(folder)[:depth] in prefixes for depth in depths)
    ]
