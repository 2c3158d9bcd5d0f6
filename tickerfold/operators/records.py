"""Parse raw API responses into records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.datasets import PRICE_TARGETS
from tickerfold.functions import json_text
from tickerfold.functions.numbers import bullish, finite
from tickerfold.functions.parsing import parse_number
from tickerfold.operators.conform import cast_columns
from tickerfold.session import repartition_for_parsing

# Record fields that can be populated from request parameters.
REQUEST_FIELDS = {
    "symbol": "string",
    "year": "int",
    "quarter": "int",
    "period": "string",
}

_RESPONSE_COLUMNS = ("response_id", "fetched_at", "request_seq", "data_source")


def request_name(extension: str) -> str:
    """The expression for a request's stable file name, such as ``ratios_ACME_Y2024_annual.json``."""
    parts = "data_source, symbol, concat('Y', nullif(year, 0)), concat('Q', nullif(quarter, 0)), nullif(period, '')"
    return f"concat(concat_ws('_', {parts}), '{extension}')"


def request_prefix_expr(name_expr: str) -> str:
    """Return a SQL expression for the dataset and symbol prefix of a `request_name`, such as ``ratios_ACME``."""
    return (
        rf"regexp_replace({name_expr}, r'(_Y\d+)?(_Q\d)?(_annual|_quarter)?\.\w+$', '')"
    )


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Return responses with status 200 and valid JSON, replacing the body with its parsed ``objects``.

    Invalid bodies are dropped by a generator. A filter would be pushed below the parser and parse each body twice.
    """
    objects_expr = (
        f"explode(array_compact(array({json_text.objects('body')}))) AS objects"
    )
    return responses.filter("status = 200").selectExpr("*", objects_expr).drop("body")


def malformed(responses: DataFrame) -> DataFrame:
    """Return responses with status 200 that are rejected because their body is not valid JSON."""
    return responses.filter(f"status = 200 AND NOT {json_text.is_json('body')}")


def explode_records(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty object in each successful response, with its 0-based ``position``.

    ``fields`` holds the record's own fields as strings. ``supplied`` holds the request's symbol, year, quarter and
    period, each only if no record in the response has a field of that name. ``priced`` indicates whether the response
    contains both price targets and share prices.
    """
    metadata_cols = [name for name in _RESPONSE_COLUMNS if name in responses.columns]
    request_entries = ", ".join(
        f"'{name}', CAST({name} AS string)" for name in REQUEST_FIELDS
    )
    has_both_prices = " AND ".join(
        _has_field_expr(name) for name in ("'priceTarget'", "'priceWhenPosted'")
    )
    parsed = parse_successful_responses(repartition_for_parsing(responses)).selectExpr(
        *metadata_cols,
        "symbol AS requested_symbol",
        f"{request_name('')} AS request_name",
        f"map_filter(map({request_entries}), (name, value) -> value IS NOT NULL AND NOT {_has_field_expr('name')}) AS supplied",
        f"data_source = '{PRICE_TARGETS.source}' AND {has_both_prices} AS priced",
        "objects",
    )
    return (
        parsed.selectExpr("*", "posexplode_outer(objects) AS (position, object)")
        .filter("size(object) > 0")
        .selectExpr("*", f"{json_text.deduplicate_fields('object')} AS fields")
        .drop("objects", "object")
    )


def identify_records(records: DataFrame) -> DataFrame:
    """Extract the company, period, date and field count of each record from `explode_records`."""
    extracted = records.selectExpr(
        "response_id",
        "position",
        "data_source",
        *(
            f"coalesce(supplied['{name}'], fields['{name}']) AS {name}"
            for name in REQUEST_FIELDS
        ),
        "fields['date'] AS date",
        "size(fields) AS n_fields",
    )
    column_types = REQUEST_FIELDS | {"date": "date", "n_fields": "int"}
    return cast_columns(
        extracted, column_types, "response_id", "position", "data_source"
    )


def to_raw_rows(records: DataFrame) -> DataFrame:
    """Convert `explode_records` output to untyped rows with ``header`` and ``cells`` arrays.

    ``data_source`` and ``bullish`` come first so that they override payload fields of the same name. They are
    followed by the record's own fields, then those supplied by the request.
    """
    target_price, posted_price = (
        finite(parse_number(f"fields['{name}']"))
        for name in ("priceTarget", "priceWhenPosted")
    )
    names = "IF(priced, array('data_source', 'bullish'), array('data_source'))"
    values = f"IF(priced, array(data_source, CAST({bullish(target_price, posted_price)} AS string)), array(data_source))"
    return records.selectExpr(
        "*",
        f"concat({names}, map_keys(fields), map_keys(supplied)) AS header",
        f"concat({values}, map_values(fields), map_values(supplied)) AS cells",
    ).drop("fields", "supplied", "priced")


def _has_field_expr(name_expr: str) -> str:
    return f"exists(objects, object -> object IS NOT NULL AND map_contains_key(object, {name_expr}))"
