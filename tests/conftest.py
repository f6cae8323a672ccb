"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.session import create_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tests.scale import treated_as_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a DST time zone far from the business time zone. Results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("daybook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, duplicates, ties and boundary dates, in three files each."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    empty_lookups = {"channels": [], "geo_networks": [], "coupons": []}
    return write_tables(tmp_path_factory.mktemp("empty"), empty_lookups)


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows as source tables and returns their directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", rows)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with treated_as_large(spark):
        yield
