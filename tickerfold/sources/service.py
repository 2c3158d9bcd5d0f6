"""Data service clients: a live HTTP client and a client that replays a fetch log."""

from __future__ import annotations

import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickerfold.operators.keys import first_per_key, prune_to_batch_symbols
from tickerfold.session import fits_single_task
from tickerfold.tables import REQUEST_KEY

MAX_CONCURRENCY = 1000

# Response bodies can be large, so each task yields small Arrow batches.
_REQUESTS_PER_BATCH = 64
_RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "fetched_at": pa.timestamp("us", tz="UTC"),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class Service(Protocol):
    """Interface for executing planned requests in batches of about ``wave_size``, or all at once if it is None."""

    wave_size: int | None

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, adding ``response_id``, ``fetched_at``, ``status``, ``body`` and ``error``.

        Later responses have higher IDs. A request with no response has a null ID.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays the latest response to each request from a fetch log, so a load can be rerun offline."""

    log: DataFrame
    wave_size: int | None = None

    def answer(self, requests: DataFrame) -> DataFrame:
        """See `Service.answer`. Deduplication and the join share a struct key, so bodies are shuffled only once.

        Bodies are never broadcast: they compress so well that the log's size is a poor estimate of their size. If the
        requests cover only a few symbols, only the bodies for those symbols are shuffled.
        """
        request_key_expr = f"struct({', '.join(REQUEST_KEY)}) AS request"
        log_df = (
            self.log
            if fits_single_task(self.log)
            else prune_to_batch_symbols(self.log, requests)
        )
        responses_df = log_df.selectExpr(
            request_key_expr,
            "response_id",
            "fetched_at",
            "status",
            "body",
            "string(NULL) AS error",
        )
        latest_df = first_per_key(responses_df, ["request"], ["response_id DESC"])
        return (
            requests.selectExpr("*", request_key_expr)
            .join(latest_df.hint("merge"), "request", "left")
            .drop("request")
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and decoded body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpService:
    """Client for the live service. Each request is a single GET from an executor, with no retries or pagination.

    At most ``concurrency`` requests are in flight, each followed by a delay of ``pause`` seconds. The API key is added
    only at send time and is redacted from responses and errors, so it never appears in a row or a query plan. In
    successful responses, words that merely contain the key as a substring are not redacted.
    """

    base_url: str
    api_key: str = field(repr=False)
    concurrency: int = 3
    pause: float = 1.0
    timeout: float = 30.0
    wave_size: int | None = 3000
    transport: Callable[[str, float], tuple[int, str]] = http_get

    def __post_init__(self) -> None:
        if not 1 <= self.concurrency <= MAX_CONCURRENCY:
            raise ValueError(f"concurrency must be from 1 to {MAX_CONCURRENCY}")

    def answer(self, requests: DataFrame) -> DataFrame:
        """See `Service.answer`. Every evaluation resends the requests, so materialize the result before using it."""
        schema = StructType([*requests.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        return requests.repartition(self.concurrency).mapInArrow(
            self._answer_batches, schema
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        timestamp_us = 0
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(start, _REQUESTS_PER_BATCH).to_pylist()
                for request in requests:
                    request |= self._call(request["path"], dict(request["params"]))
                    timestamp_us = max(timestamp_us + 1, time.time_ns() // 1000)
                    request |= {
                        "response_id": timestamp_us * MAX_CONCURRENCY + partition_id,
                        "fetched_at": timestamp_us,
                    }
                    time.sleep(self.pause)
                yield pa.RecordBatch.from_pylist(
                    requests, pa.schema([*batch.schema, *_RESPONSE_SCHEMA])
                )

    def _call(self, path: str, params: dict[str, str]) -> dict[str, object]:
        query = urllib.parse.urlencode(params | {"apikey": self.api_key})
        try:
            status, body = self.transport(
                f"{self.base_url.rstrip('/')}{path}?{query}", self.timeout
            )
        except Exception as exc:
            return {"error": self._mask(f"{type(exc).__name__}: {exc}")}
        return {"status": status, "body": self._mask(body, inside_words=status != 200)}

    def _mask(self, text: str, inside_words: bool = True) -> str:
        if not self.api_key:
            return text
        key_pattern = f"(?:{re.escape(self.api_key)}|{re.escape(urllib.parse.quote_plus(self.api_key))})"
        return re.sub(
            (
                key_pattern
                if inside_words
                else rf"(?:(?<!\w)|(?<=%3D)){key_pattern}(?!\w)"
            ),
            "***",
            text,
        )
