"""Streaming file sources and a job wrapper that applies each micro-batch to the store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerfold.datasets import Dataset
from tickerfold.sources.landing import (
    RESPONSE_COLUMNS,
    clean_landed_rows,
    get_landing_schema,
)
from tickerfold.sources.store import Store
from tickerfold.tables import to_ddl


def read_landing_stream(
    spark: SparkSession, folder: str, dataset: Dataset, **options: str
) -> DataFrame:
    """Stream cleaned rows from the Parquet files landing in ``folder``, passing ``options`` to Spark's file source."""
    return clean_landed_rows(
        spark.readStream.schema(to_ddl(get_landing_schema(dataset)))
        .options(**options)
        .parquet(folder),
        dataset,
    )


def read_response_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream fetch log rows from the Parquet files landing in ``folder``."""
    return (
        spark.readStream.schema(to_ddl(RESPONSE_COLUMNS))
        .options(**options)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``apply`` on each micro-batch of ``rows``.

    The checkpoint is kept in the store under ``name``, so a restart resumes where the previous run stopped. Spark may
    reprocess the last batch after a restart, so ``apply`` must be idempotent.

    A streaming aggregation is pinned to the ``spark.sql.shuffle.partitions`` value of its first run. To set the value
    per job, build ``rows`` on a ``spark.newSession()`` configured with it.
    """

    store: Store
    name: str
    rows: DataFrame
    apply: Callable[[DataFrame], object]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background with a Spark trigger, such as ``processingTime="5 minutes"``."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.apply(batch_df)

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/streams/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        self.start(availableNow=True).awaitTermination()
