"""Tests that each query with a reference SQL file returns the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hourlake.queries import get_all_queries
from tests.compare import assert_matches_sql, get_sql_path

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_path(query).exists()
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons four at a time, since each alone leaves most cores idle."""
    pool = ThreadPoolExecutor(4)

    def submit_comparison(tables, name):
        data_dir = request.getfixturevalue(tables)
        return (tables, name), pool.submit(
            assert_matches_sql, spark, QUERIES_WITH_SQL[name], data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield dict(submit_comparison(**item.callspec.params) for item in selected_tests)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
