"""Queries that plan and send requests and parse responses. The service is simulated from the landed fetch log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerfold.functions import bags
from tickerfold.jobs import fetching
from tickerfold.operators import records
from tickerfold.plans import requests, responses
from tickerfold.plans.history import fetched_before
from tickerfold.plans.symbols import build_universe
from tickerfold.queries.defaults import SECOND_RUN_DATE
from tickerfold.sources.landing import Landing
from tickerfold.sources.service import RecordedService, Service
from tickerfold.sources.store import Store

_REQUEST = ("symbol", "request_seq", "data_source", "year", "quarter", "period")


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 33 requests of a full run for each company in the fetch log, with their parameters bound."""
    planned = _build_full_plan(Landing(spark, data_dir).responses())
    return planned.selectExpr(
        *_REQUEST, f"{bags.map_to_string('params', '&')} AS params"
    )


def rest_fetch(
    spark: SparkSession, data_dir: str, service: Service | None = None
) -> DataFrame:
    """Send each planned request once, recording failures as rows, and return the stored responses."""
    fetch_log = Landing(spark, data_dir).responses()
    responses_df = fetching.fetch(
        Store.scratch(spark),
        service or RecordedService(fetch_log),
        _build_full_plan(fetch_log),
    )
    body_expr = "IF(outcome = 'ok', body, NULL) AS body"
    return responses_df.selectExpr(
        "symbol",
        "request_seq",
        "data_source",
        "response_id",
        "status",
        "outcome",
        body_expr,
    )


def resume_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests still pending after an interrupted or partially failed run."""
    fetch_log = Landing(spark, data_dir).responses()
    return requests.get_pending_requests(_build_full_plan(fetch_log), fetch_log).select(
        *_REQUEST, "attempts", "last_status", "last_attempt_at"
    )


def raw_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each request's latest non-empty response under a stable name, and list the archive."""
    store = Store.scratch(spark)
    fetching.archive(store, Landing(spark, data_dir).responses())
    return store.read(fetching.RAW_ARCHIVE).selectExpr(
        "archive_name",
        "data_source",
        "symbol",
        "response_id",
        "coalesce(json_array_length(body), 1) AS n_elements",
    )


def archive_changes(
    spark: SparkSession, data_dir: str, second_run: date = SECOND_RUN_DATE
) -> DataFrame:
    """Archive the fetch log in two runs, and list which entries the second run inserted, replaced or kept."""
    fetch_log = Landing(spark, data_dir).responses()
    store = Store.scratch(spark)
    initial_entries = fetching.archive(
        store, fetch_log.filter(fetched_before(second_run))
    )
    fetching.archive(store, fetch_log.filter(f"NOT {fetched_before(second_run)}"))
    initial_ids = initial_entries.selectExpr(
        "archive_name", "response_id AS earlier_response_id"
    )
    action_expr = """CASE WHEN earlier_response_id IS NULL THEN 'inserted'
        WHEN earlier_response_id < response_id THEN 'replaced' ELSE 'kept' END AS action"""
    entries = store.read(fetching.RAW_ARCHIVE).join(initial_ids, "archive_name", "left")
    return entries.selectExpr(
        "archive_name",
        "data_source",
        "symbol",
        "response_id",
        "earlier_response_id",
        action_expr,
    )


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all records from the raw responses, using request metadata for identifiers missing from the payload."""
    return records.identify_records(
        records.explode_records(Landing(spark, data_dir).responses())
    )


def malformed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP 200 responses that are rejected because their body is not valid JSON."""
    return records.malformed(Landing(spark, data_dir).responses()).select(
        "response_id", "fetched_at", "data_source", "symbol", "body"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload field, its number of spellings, and whether the typed tables would drop it."""
    return responses.detect_schema_drift(Landing(spark, data_dir).responses())


def _build_full_plan(fetch_log: DataFrame) -> DataFrame:
    return requests.plan(
        build_universe(fetch_log.sparkSession, fetch_log),
        requests.build_full_run_requests(),
    )
