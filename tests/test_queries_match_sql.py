"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import inspect

import pytest

from tallygate.queries.index import discover_queries
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(run_ahead, spark, small_dir, odd_dir):
    data_dirs = {"small_dir": small_dir, "odd_dir": odd_dir}
    return run_ahead(
        lambda name, tables: discover_queries()[name](spark, data_dirs[tables])
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, results, name, tables):
    result = results[request.node.name].result()
    assert_matches_sql(result, SQL_BY_QUERY[name], request.getfixturevalue(tables))
