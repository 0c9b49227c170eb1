"""Tests that every query runs on empty input tables."""

import pyarrow.parquet as pq
import pytest

from tallygate.queries.index import discover_queries
from tallygate.sources.datasets import TABLES
from tests.building import make_arrow_table

# These queries describe tables, columns or hours, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "bootstrap_catalog": 31,
    "column_width_profile": 13,
    "gold_column_profile": 12,
    "payment_volume_forecast": 168,
    "reset_tables": 5,
    "scheduled_refresh": 4,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(run_ahead, spark, empty_dir):
    return run_ahead(lambda name: discover_queries()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(request, results, name):
    assert len(results[request.node.name].result()) == FIXED_ROW_COUNTS.get(name, 0)
