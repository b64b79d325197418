"""Validate each catalog query against its reference SQL.

On small tables, planning and job startup dominate the runtime, so queries run concurrently. This
also verifies that they can share a session.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql, records
from tests.support.odd_tables import VERSIONS
from tests.support.rows import write_table
from tidewatch.operators.cuts import MIN_HEAVY_ROWS_CONF
from tidewatch.plans.catalog import load_reference_sql, queries
from tidewatch.sources.schemas import SCHEMA_VERSIONS, TABLE_SCHEMAS
from tidewatch.streaming.replay import MIN_DELIVERIES_KEY

QUERIES = queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if load_reference_sql(name)]


def run_queries(request, spark, tables_dir: str) -> dict[str, Future]:
    """Run the queries for the selected tests that use this fixture and return futures by name."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )

    def collect_rows(name: str) -> list[dict]:
        return records(QUERIES[name](spark, tables_dir))

    with ThreadPoolExecutor(4) as pool:
        names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(collect_rows, name) for name in names}


@pytest.fixture(scope="module")
def generated_results(request, spark, data_dir):
    return run_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    """Edge-case results, with keys split into small slices and streaming jobs restarted twice."""
    session = spark.newSession()
    session.conf.set(MIN_HEAVY_ROWS_CONF, "3")
    session.conf.set(MIN_DELIVERIES_KEY, "3")
    return run_queries(request, session, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for table in TABLE_SCHEMAS:
        write_table(tables_dir, table, VERSIONS if table == SCHEMA_VERSIONS else [])
    return run_queries(request, spark, str(tables_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_generated_tables(generated_results, data_dir, name):
    assert_matches_sql(generated_results[name].result(), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_sliced_keys_and_restarts(
    odd_results, odd_dir, name
):
    assert_matches_sql(odd_results[name].result(), name, odd_dir)
