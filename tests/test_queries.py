"""Test every built-in query end to end against a brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.expected import estimates
from tests.expected.data import ReferenceData
from tests.expected.verdict import assert_matches_reference
from tests.odd_tables import SCHEMAS, write_tables
from wickwork.plans.registry import all_queries
from wickwork.plans.sql import get_query_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
APPROXIMATE_QUERIES = [name for name in QUERIES if hasattr(estimates, name)]


def run_selected_queries(request, spark, data):
    """Run the queries of the selected tests that use the requesting fixture, and return futures keyed by query name.

    The queries run concurrently because planning dominates their runtime.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def run_query(name):
        return collect_rows(QUERIES[name](spark, data.folder))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    return ReferenceData(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd):
    return run_selected_queries(request, spark, odd)


@pytest.fixture(scope="module")
def strained_results(request, strained, odd):
    return run_selected_queries(request, strained, odd)


@pytest.fixture(scope="module")
def empty_results(request, spark, nothing):
    return run_selected_queries(request, spark, nothing)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample):
    return run_selected_queries(request, spark, sample)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_edge_cases(name, odd, odd_results):
    rows = odd_results[name].result()
    assert rows
    assert_matches_reference(name, odd, rows)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_with_split_series_salted_joins_and_buckets(
    name, odd, strained_results
):
    assert_matches_reference(name, odd, strained_results[name].result())


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(name, empty_results):
    assert empty_results[name].result() == []


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_matches_reference_on_realistic_data(
    name, sample, sample_results
):
    assert_matches_reference(name, sample, sample_results[name].result())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_equivalent_sql_in_duckdb(name, odd, odd_results):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{odd.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(get_query_sql(QUERIES[name])).fetchall()
    assert_same_rows(odd_results[name].result(), expected, tolerance=0)
