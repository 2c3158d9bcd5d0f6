"""Tests that query results are unchanged when shuffle files and cached blocks are lost during execution."""

import threading
from contextlib import contextmanager

import pytest

from tests.support import awkward
from tests.support.compare import assert_same_table, connect_duckdb
from tests.support.frames import CLUSTER_LIKE_CONF
from tickerfold.queries.directory import QUERIES
from tickerfold.queries.sql import equivalent_sql
from tickerfold.session import settings

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_FAILURES = 3


@contextmanager
def losing_the_executor(spark):
    """Simulate executor loss by dropping the only executor's shuffle outputs and cached blocks once per second."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(NUM_EXECUTOR_FAILURES):
            if stop_event.wait(1):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    failure_thread = threading.Thread(target=inject_failures)
    failure_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        failure_thread.join()


@pytest.mark.parametrize(
    "name", ["statement_versions", "refresh_price_targets", "stream_latest_margins"]
)
def test_query_recovers_from_executor_loss(spark, tmp_path, name):
    awkward.write_tables(tmp_path, awkward.make_tables(seed=3))
    with settings(spark, CLUSTER_LIKE_CONF), losing_the_executor(spark):
        actual = QUERIES[name](spark, str(tmp_path)).toArrow()
    connection = connect_duckdb(tmp_path)
    assert_same_table(
        actual, connection.sql(equivalent_sql(name)).to_arrow_table().to_pylist()
    )
