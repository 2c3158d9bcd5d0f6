"""Plan API requests and track their outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame

from tickerfold import datasets
from tickerfold.functions.json_text import is_json
from tickerfold.functions.literals import literal, string_map_literal
from tickerfold.operators.keys import aggregate, match
from tickerfold.tables import REQUEST_KEY

YEARS = range(2020, 2026)

OUTCOME = f"""CASE WHEN response_id IS NULL THEN 'missing' WHEN NOT status <=> 200 THEN 'failed'
    WHEN {is_json("body")} THEN 'ok' ELSE 'malformed' END"""

_PATHS = {dataset.source: dataset.path for dataset in datasets.DATASETS} | {
    datasets.PEERS_SOURCE: datasets.PEERS_PATH
}
_PERIODS = ("annual", "quarter")


@dataclass(frozen=True)
class Request:
    """An API request made once per company. ``options`` are extra query parameters outside the request key."""

    source: str
    year: int | None = None
    quarter: int | None = None
    period: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    symbol_param: str = "symbol"


def build_full_run_requests(years: Sequence[int] = YEARS) -> list[Request]:
    """Build the per-company requests for a full run (33 for six years). Transcripts cover only the last two years."""
    return [
        *(
            Request(datasets.TRANSCRIPTS.source, year, quarter)
            for year, quarter in product(years[-2:], range(1, 5))
        ),
        *(
            Request(statement.source, year, period="quarter", options={"limit": 400})
            for statement, year in product(datasets.STATEMENTS, years)
        ),
        Request(datasets.ENTERPRISE_VALUES.source),
        Request(datasets.CASH_FLOW_MODELS.source),
        *(Request(datasets.RATIOS.source, period=period) for period in _PERIODS),
        Request(
            datasets.ESTIMATES.source,
            options={"period": "annual", "page": 0, "limit": 10},
        ),
        Request(datasets.NEWS.source, symbol_param="symbols"),
        Request(datasets.PRICE_TARGETS.source, options={"page": 0, "limit": 5}),
    ]


PRICE_TARGET_REQUESTS = (
    Request(datasets.PRICE_TARGETS.source, options={"page": 0, "limit": 10}),
)
PEER_LIST_REQUESTS = (Request(datasets.PEERS_SOURCE),)
PEER_DATA_REQUESTS = tuple(
    Request(dataset.source, period=period)
    for dataset, period in product((*datasets.STATEMENTS, datasets.RATIOS), _PERIODS)
)


def plan(companies: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """Build one row per company and request, numbered by ``request_seq``, with ``path`` and ``params`` resolved.

    The requests are exploded from an array literal, which avoids a join. The plan contains no credentials.
    """
    request_structs = ", ".join(
        _request_struct_expr(request_seq, request)
        for request_seq, request in enumerate(requests, 1)
    )
    return companies.selectExpr("*", f"inline(array({request_structs}))").selectExpr(
        "* EXCEPT (symbol_param, fixed_params)",
        "map_concat(map(symbol_param, symbol), fixed_params) AS params",
    )


def get_pending_requests(
    planned_requests: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Return planned requests with no successful, valid JSON response, with their attempt count and last attempt."""
    attempt_summary = aggregate(
        fetch_log,
        REQUEST_KEY,
        "count(response_id) AS attempts",
        f"bool_or({OUTCOME} = 'ok') AS done",
        "max_by(status, response_id) AS last_status",
        "max_by(fetched_at, response_id) AS last_attempt_at",
    )
    return (
        match(planned_requests, attempt_summary, REQUEST_KEY)
        .filter("done IS NOT TRUE")
        .drop("done")
        .fillna({"attempts": 0})
    )


def _request_struct_expr(request_seq: int, request: Request) -> str:
    key_params = {
        "year": request.year,
        "quarter": request.quarter,
        "period": request.period,
    }
    fixed_params = {
        name: value for name, value in key_params.items() if value is not None
    } | dict(request.options)
    return f"""struct({request_seq} AS request_seq, {literal(request.source)} AS data_source,
        int({literal(request.year)}) AS year, int({literal(request.quarter)}) AS quarter,
        string({literal(request.period)}) AS period, {literal(_PATHS[request.source])} AS path,
        {literal(request.symbol_param)} AS symbol_param, {string_map_literal(fixed_params)} AS fixed_params)"""
