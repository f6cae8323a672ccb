"""Distribute this package to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from daybook.sources.files import TemporaryFolder
from daybook.sources.scratch import get_shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the zipped sources to current and future executors via the shared folder, once per
    application, so that the package only needs to be installed on the driver."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = TemporaryFolder(spark, get_shared_folder(spark), "daybook-code")
            archive = folder / "daybook-sources.zip"
            archive.create_bytes(_zip_sources())
            spark.sparkContext.addPyFile(archive.uri())
            _shipped_contexts.add(spark.sparkContext)


def _zip_sources() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
