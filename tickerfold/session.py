"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12

# Spark's default minimum split size, and the amount of compressed text that justifies a separate task.
_SCAN_BYTES_PER_TASK = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 10

# Use small row groups when rows contain whole files. Readers batch thousands of rows, but never across row groups.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Opening a file costs more than writing a small partition's rows, so parallelize even small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # AQE regenerates the plan description after every stage, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Loading the ICU case mappings takes seconds per JVM, and only column names are ever lowercased.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A full run compiles several hundred projections. These settings let stages, streams and tasks reuse that code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also accepts any caller-provided session."""
    builder = SparkSession.builder.appName("tickerfold").config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def task_count(spark: SparkSession) -> int:
    """Return the task count to use where AQE cannot choose: one per core, capped at the shuffle partition count."""
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def planned_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes. File sources are estimated by compressed size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits one scan task and the broadcast threshold, so an extra stage is not worthwhile."""
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return planned_bytes(rows) <= min(_SCAN_BYTES_PER_TASK, broadcast_threshold)


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition text rows before parsing, unless the scan already has enough parallelism.

    Spark sizes scan tasks by compressed bytes, and the input text compresses about tenfold. A daily batch would
    otherwise be parsed by a few tasks while the other cores sit idle. Large inputs are not shuffled.
    """
    size_bytes = planned_bytes(rows)
    n_cores = task_count(rows.sparkSession)
    n_partitions = min(n_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    return (
        rows.repartition(n_partitions)
        if n_partitions >= 2 * max(1, size_bytes // _SCAN_BYTES_PER_TASK)
        else rows
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tickerfold/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(
    rows: DataFrame, partition_col: str | None = None, **options: object
) -> DataFrame:
    """Materialize ``rows`` like `checkpoint`, but as Parquet, for column pruning and planner size statistics.

    Filters on the string column ``partition_col`` benefit from partition pruning. Its values are URL-encoded into
    folder names, so they may contain any character but must be short and low-cardinality. ``options`` go to the writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    if partition_col is None:
        rows.write.options(**options).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    encoded_df = rows.withColumn(
        partition_col, expr(f"concat('v', url_encode({partition_col}))")
    )
    encoded_df.write.options(**options).parquet(path, partitionBy=partition_col)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.withColumn(
        partition_col, expr(f"url_decode(substr({partition_col}, 2))")
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that small tables do not leave the cluster idle.

    Results are returned in the order of ``steps``. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
