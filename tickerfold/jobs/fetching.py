"""Jobs that call the service once per request and persist the responses."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickerfold.operators.records import request_prefix_expr
from tickerfold.plans import requests
from tickerfold.plans.responses import build_archive_entries
from tickerfold.session import materialize
from tickerfold.sources.service import RecordedService, Service
from tickerfold.sources.store import Store
from tickerfold.tables import FETCH_LOG, Table, columns

RAW_ARCHIVE = Table(
    "raw_archive",
    columns(string="archive_name symbol body data_source", bigint="response_id"),
    key=("archive_name",),
    partition_by=("data_source",),
    bucket_by=request_prefix_expr("archive_name"),
    file_format="json",
)


def fetch(store: Store, service: Service, planned: DataFrame) -> DataFrame:
    """Send each planned request once, and return the responses as written to the store's fetch log.

    Failures are recorded as rows with an ``outcome`` (missing, failed or malformed) rather than raised. Downstream
    stages read the log, so they never call the service again, even after executor loss. Large plans are fetched in
    batches, each logged on completion: an interruption or a lost executor affects only part of one batch, and
    `resume` continues from there.
    """
    load_id = uuid.uuid4().hex
    for batch_df in _split_into_batches(planned, service.wave_size):
        logged_df = store.append(
            FETCH_LOG,
            service.answer(batch_df).selectExpr("*", f"{requests.OUTCOME} outcome"),
            load_id,
        )
    return logged_df


def resume(store: Store, service: Service, planned: DataFrame) -> DataFrame:
    """Send only the planned requests that have never succeeded.

    Returns the latest successful response to each planned request.
    """
    fetch(
        store,
        service,
        requests.get_pending_requests(planned, store.read(FETCH_LOG)).select(
            *planned.columns
        ),
    )
    return RecordedService(store.read(FETCH_LOG).filter("outcome = 'ok'")).answer(
        planned
    )


def archive(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert each request's latest non-empty response body into the JSON archive, partitioned by dataset.

    A newer response replaces the entry and rewrites its company's bucket; other responses leave the files unchanged.
    Returns the entries as `Store.upsert` does.
    """
    return store.upsert(
        RAW_ARCHIVE,
        build_archive_entries(responses),
        unless="response_id <= stored.response_id",
    )


def _split_into_batches(
    planned: DataFrame, batch_size: int | None
) -> Iterable[DataFrame]:
    n_batches = math.ceil(planned.count() / batch_size) if batch_size else 1
    if n_batches <= 1:
        return [planned]
    batch_expr = f"string(pmod(xxhash64(symbol, request_seq), {n_batches})) AS wave"
    batched_df = materialize(planned.selectExpr("*", batch_expr), "wave")
    return (
        batched_df.filter(f"wave = '{batch_id}'").drop("wave")
        for batch_id in range(n_batches)
    )
