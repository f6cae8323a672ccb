"""Tests that each query with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from daybook.catalog import QUERIES
from daybook.definitions import has_sql_definition
from tests.scale import treated_as_large

# Maps each case to its data directory fixture and whether to force large-table code paths.
CASES = {
    "sample": ("small_dir", False),
    "awkward": ("awkward_dir", False),
    "hot keys": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Return the case's data directory and a result future for each selected query.

    Queries run concurrently because tables this small would otherwise leave most cores idle.
    """
    fixture_name, is_large = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    tests = (item for item in request.session.items if "case" in item.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with treated_as_large(spark) if is_large else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
