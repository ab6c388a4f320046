"""Test that every query with a reference SQL definition returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelens.queries.catalog import QUERIES
from ridelens.queries.definitions import SQL_FOLDER, build_query_sql
from ridelens.scratch import scratch_scope
from tests.comparing import assert_matches_sql, connect

QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]


@scratch_scope()
def compare(spark: SparkSession, folder: Path, name: str) -> None:
    with connect(folder) as connection:
        assert_matches_sql(
            QUERIES[name](spark, str(folder)), connection, build_query_sql(name)
        )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since each is too small to use all cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (folder, name): pool.submit(
            compare, spark, request.getfixturevalue(folder), name
        )
        for folder, name in map(itemgetter("folder", "name"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward_folder", "sample_folder"])
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()
