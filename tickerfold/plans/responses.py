"""Fetch log analysis: archive entries, schema drift and hourly service health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerfold.datasets import NUMERIC_DATASETS, Dataset
from tickerfold.functions import json_text
from tickerfold.functions.literals import literal, literals
from tickerfold.functions.parsing import normalize_name
from tickerfold.functions.periods import utc_hour
from tickerfold.operators.keys import aggregate, first_per_key
from tickerfold.operators.records import explode_records, request_name

_HEALTH_STATES = ("ok", "empty", "malformed", "rate_limited", "failed")


def build_archive_entries(responses: DataFrame) -> DataFrame:
    """Return the latest successful, non-empty JSON response per ``archive_name``, with its body unchanged."""
    entries = responses.filter(
        f"status = 200 AND NOT {json_text.is_blank('body')} AND {json_text.is_json('body')}"
    ).selectExpr(
        f"{request_name('.json')} AS archive_name",
        "data_source",
        "symbol",
        "response_id",
        "body",
    )
    return first_per_key(entries, ["archive_name"], ["response_id DESC"])


def detect_schema_drift(
    responses: DataFrame, datasets: Sequence[Dataset] = NUMERIC_DATASETS
) -> DataFrame:
    """Count records, nulls and spellings per dataset and normalised field, and flag fields dropped on load.

    Records are pre-aggregated by schema: their field names, and which of those are non-null. There are far fewer
    distinct schemas than records, and only the schemas are exploded into fields.
    """
    records = explode_records(
        responses.filter(
            f"data_source IN ({literals(dataset.source for dataset in datasets)})"
        )
    )
    schema_counts = aggregate(
        records.selectExpr(
            "data_source",
            "fetched_at",
            "map_keys(fields) AS spellings",
            "map_keys(map_filter(fields, (name, value) -> value IS NOT NULL)) AS filled",
        ),
        ["data_source", "spellings", "filled"],
        "count(*) AS n",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )
    fields = schema_counts.selectExpr(
        "*",
        f"transform(spellings, name -> {normalize_name('name')}) AS names",
        f"transform(filled, name -> {normalize_name('name')}) AS filled_names",
    ).selectExpr("*", "posexplode(names) AS (index, field)")
    is_first_occurrence = "array_position(names, field) = index + 1"
    stored_fields = ", ".join(
        f"{literal(dataset.source)}, array({literals(dataset.fields)})"
        for dataset in datasets
    )
    return aggregate(
        fields,
        ["data_source", "field"],
        f"sum(IF({is_first_occurrence}, n, 0)) AS n_records",
        f"sum(IF({is_first_occurrence} AND NOT array_contains(filled_names, field), n, 0)) AS n_null",
        "count(DISTINCT spellings[index]) AS n_spellings",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    ).selectExpr(
        "*", f"NOT array_contains(map({stored_fields})[data_source], field) AS dropped"
    )


def summarize_hourly_health(responses: DataFrame) -> DataFrame:
    """Count request outcomes and returned records per dataset and UTC hour. Supports batch and streaming input."""
    record_count_expr = (
        f"array_size(filter({json_text.objects('body')}, object -> size(object) > 0))"
    )
    state_expr = """CASE WHEN status = 429 THEN 'rate_limited' WHEN NOT status <=> 200 THEN 'failed'
        WHEN n_records IS NULL THEN 'malformed' WHEN n_records = 0 THEN 'empty' ELSE 'ok' END"""
    classified = responses.selectExpr(
        "data_source",
        f"{utc_hour('fetched_at')} AS hour_start",
        "status",
        f"IF(status = 200, {record_count_expr}, NULL) AS n_records",
    ).selectExpr("*", f"{state_expr} AS state")
    return aggregate(
        classified,
        ["data_source", "hour_start"],
        "count(*) AS n_requests",
        *(f"count_if(state = '{state}') AS n_{state}" for state in _HEALTH_STATES),
        "coalesce(sum(n_records), 0) AS n_records",
    )
