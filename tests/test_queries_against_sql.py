"""Tests that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, connect_duckdb
from tickerfold.queries.directory import QUERIES
from tickerfold.queries.sql import equivalent_sql, has_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.dtypes, df.toArrow()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name) for name in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_equivalent_sql(results, data_dir, name):
    dtypes, actual = results[name].result()
    connection = connect_duckdb(data_dir)
    expected = connection.sql(equivalent_sql(name))

    expected_types = [
        SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_same_table(actual, expected.to_arrow_table().to_pylist())
