"""Test every named query, comparing it with its DuckDB reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugehouse import cross_check
from gaugehouse.catalogue import discover_queries
from tests.support import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in cross_check.statement_files()]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently because planning dominates on small tables."""
    tests = (item for item in request.session.items if item.module is request.module)
    selected = {test.callspec.params["name"] for test in tests}

    def run_query(name):
        options = {"replace": True} if name.endswith("_view") else {}
        return QUERIES[name](spark, data_dir, **options).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in QUERIES_WITH_SQL
            if name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(data_dir, cross_check.load_statement(name))
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL}))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
