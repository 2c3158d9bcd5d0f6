"""Streaming loads that deduplicate incoming rows by key.

Rows are deduplicated against the target table. These streams therefore have no growing state, are idempotent when a
batch is replayed, and can alternate with batch jobs on the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.datasets import PRICE_TARGETS, Dataset
from tickerfold.jobs import loading
from tickerfold.plans.price_targets import fill_null_strings
from tickerfold.plans.valuation import Valuations
from tickerfold.sources.store import Store
from tickerfold.streaming.job import StreamJob


def build_typed_load_job(
    store: Store, dataset: Dataset, stream_df: DataFrame
) -> StreamJob:
    """Build a job that appends new keys to the dataset's typed table and quarantines rows without a symbol."""
    return StreamJob(
        store,
        dataset.table_name,
        stream_df,
        lambda batch_df: loading.load_rows(store, dataset.table, batch_df),
    )


def build_price_target_load_job(store: Store, targets_df: DataFrame) -> StreamJob:
    """Call `build_typed_load_job` for price targets, storing null analysts and firms as empty strings."""
    return build_typed_load_job(store, PRICE_TARGETS, fill_null_strings(targets_df))


def build_fact_enrichment_job(
    store: Store, dataset: Dataset, stream_df: DataFrame, valuations: Valuations
) -> StreamJob:
    """Build a job that enriches new statements with ``valuations`` and appends them to the financial fact table."""

    def process_batch(batch_df: DataFrame) -> None:
        loading.append_financial_facts(
            store, {dataset.metric_type: batch_df}, valuations
        )

    return StreamJob(store, f"{dataset.metric_type}_facts", stream_df, process_batch)
