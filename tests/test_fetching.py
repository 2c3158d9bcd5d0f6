"""Tests for request planning and fetching. They use a fake transport, so no server is needed."""

import json
import pickle
import time
from datetime import date
from itertools import pairwise
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support.compare import list_data_files
from tests.support.frames import create_df, collect_tuples
from tickerfold.jobs import fetching, maintenance
from tickerfold.plans import requests
from tickerfold.plans.symbols import parse_symbols, filter_by_symbols, build_universe
from tickerfold.sources.landing import RESPONSE_COLUMNS
from tickerfold.sources.service import HttpService, http_get
from tickerfold.tables import FETCH_LOG, to_ddl

# Dummy URL and API key for these tests.
BASE_URL = "https://service.example/v1/"
API_KEY = "not a/real key"


class FakeTransport:
    """Return canned responses by symbol. Calls are logged to a file because the transport runs on executors."""

    def __init__(self, folder, recovered=False):
        self.journal = folder / "calls"
        self.recovered = recovered

    def __call__(self, url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        with self.journal.open("a") as call_log:
            call_log.write(
                json.dumps(
                    {"at": time.time(), "path": urlsplit(url).path, "params": params}
                )
                + "\n"
            )
        symbol = "GOOD" if self.recovered else params.get("symbol")
        if symbol == "DOWN":
            raise ConnectionError(f"cannot reach {url}")
        return {
            "LIMITED": (429, f"too many calls for {API_KEY}"),
            "GARBLED": (200, "<html>"),
        }.get(symbol, (200, "[]"))

    def calls(self):
        return [json.loads(line) for line in self.journal.read_text().splitlines()]


def test_parses_and_filters_symbols(spark):
    assert parse_symbols(" A, b ,,A") == parse_symbols(["A", "b"]) == ["A", "b"]
    assert parse_symbols(None) == ["AAPL", "MSFT", "GOOGL"]
    assert len(parse_symbols(None, 99)) == 25

    df = create_df(spark, "symbol string", ("A",), ("a",), ("A ",), ("AAPL",), (None,))
    symbols_df = create_df(spark, "symbol string", ("A",), ("A",), ("UNKNOWN",))
    assert (
        collect_tuples(filter_by_symbols(df, "A,A,UNKNOWN"))
        == collect_tuples(filter_by_symbols(df, symbols_df))
        == [("A",)]
    )
    assert collect_tuples(filter_by_symbols(df, None)) == [("AAPL",)]
    assert (
        collect_tuples(filter_by_symbols(df, ""))
        == collect_tuples(build_universe(spark, []))
        == []
    )


def test_full_run_sends_each_request_once_with_expected_params(spark, store, tmp_path):
    transport = FakeTransport(tmp_path)
    service = HttpService(BASE_URL, API_KEY, pause=0, transport=transport)
    responses_df = fetching.fetch(
        store,
        service,
        requests.plan(build_universe(spark, "A&B"), requests.build_full_run_requests()),
    )

    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == len(transport.calls())
        == 33
    )
    sent_requests = [(call["path"], call["params"]) for call in transport.calls()]
    statement_params = {
        "symbol": "A&B",
        "year": "2020",
        "period": "quarter",
        "limit": "400",
        "apikey": API_KEY,
    }
    assert ("/v1/income-statement", statement_params) in sent_requests
    assert (
        "/v1/news/press-releases",
        {"symbols": "A&B", "apikey": API_KEY},
    ) in sent_requests


def test_failures_are_recorded_as_rows_with_api_key_redacted(spark, store, tmp_path):
    service = HttpService(BASE_URL, API_KEY, pause=0, transport=FakeTransport(tmp_path))
    requests_df = requests.plan(
        build_universe(spark, "GOOD,DOWN,LIMITED,GARBLED"), requests.PEER_LIST_REQUESTS
    )
    responses_df = fetching.fetch(store, service, requests_df)

    assert set(collect_tuples(responses_df, "symbol", "status", "outcome")) == {
        ("GOOD", 200, "ok"),
        ("DOWN", None, "failed"),
        ("LIMITED", 429, "failed"),
        ("GARBLED", 200, "malformed"),
    }
    combined_output = f"{collect_tuples(responses_df)} {service} {service.answer(requests_df)._jdf.queryExecution().toString()}"
    assert "ConnectionError" in combined_output and "real" not in combined_output


def test_resume_retries_only_failed_requests(spark, store, tmp_path):
    requests_df = requests.plan(
        build_universe(spark, "GOOD,DOWN,GARBLED"), requests.PEER_LIST_REQUESTS
    )
    fetching.fetch(
        store,
        HttpService(BASE_URL, API_KEY, pause=0, transport=FakeTransport(tmp_path)),
        requests_df,
    )
    transport = FakeTransport(tmp_path, recovered=True)
    responses_df = fetching.resume(
        store, HttpService(BASE_URL, API_KEY, pause=0, transport=transport), requests_df
    )

    assert sorted(call["params"]["symbol"] for call in transport.calls()[3:]) == [
        "DOWN",
        "GARBLED",
    ]
    assert collect_tuples(responses_df, "body") == [("[]",)] * 3
    assert requests.get_pending_requests(requests_df, store.read(FETCH_LOG)).isEmpty()


def test_interrupted_fetch_preserves_completed_batches(
    spark, store, tmp_path, monkeypatch
):
    transport = FakeTransport(tmp_path)
    service = HttpService(BASE_URL, API_KEY, pause=0, wave_size=11, transport=transport)
    requests_df = requests.plan(
        build_universe(spark, "A"), requests.build_full_run_requests()
    )
    original_append = store.append

    def append_then_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "append", append_then_interrupt)
        fetching.fetch(store, service, requests_df)
    assert 0 < store.read(FETCH_LOG).count() < 33
    assert (
        fetching.resume(store, service, requests_df).filter("status = 200").count()
        == len(transport.calls())
        == 33
    )


def test_single_worker_throttles_requests(spark, store, tmp_path):
    transport = FakeTransport(tmp_path)
    service = HttpService(
        BASE_URL, API_KEY, concurrency=1, pause=0.05, transport=transport
    )
    fetching.fetch(
        store,
        service,
        requests.plan(build_universe(spark, "A"), requests.PEER_DATA_REQUESTS),
    )
    assert (
        min(
            later["at"] - earlier["at"]
            for earlier, later in pairwise(transport.calls())
        )
        >= 0.05
    )


def test_default_transport_is_picklable_and_reads_urls():
    assert (
        pickle.loads(pickle.dumps(HttpService(BASE_URL, API_KEY))).transport is http_get
    )
    assert (
        http_get("data:application/json;charset=utf-8,%5B%22%C3%A9%22%5D", 1)[1]
        == '["é"]'
    )
    with pytest.raises(ValueError):
        HttpService(BASE_URL, API_KEY, concurrency=0)


def test_archive_keeps_latest_valid_non_empty_body(spark, store):
    def archive(*responses):
        request = {
            "data_source": "ratios",
            "symbol": "A",
            "year": 2024,
            "period": "annual",
            "status": 200,
        }
        rows = (
            request | {"response_id": response_id, "body": body}
            for response_id, body in responses
        )
        fetching.archive(store, create_df(spark, to_ddl(RESPONSE_COLUMNS), *rows))
        return collect_tuples(store.read(fetching.RAW_ARCHIVE), "archive_name", "body")

    name = "ratios_A_Y2024_annual.json"
    body = '[\n{"roe": 1.50, "note": "\\"é\\""}]'
    assert archive((1, "[1]"), (5, body), (6, "[]"), (7, "[")) == [(name, body)]
    assert archive((5, body)) == archive((2, "[2]")) == [(name, body)]
    assert archive((9, "[9]")) == [(name, "[9]")]


def test_archive_files_contain_no_duplicates(spark, store):
    def archive(*responses):
        columns = ("response_id", "data_source", "symbol")
        rows = (
            dict(zip(columns, response), status=200, body="[1]")
            for response in responses
        )
        fetching.archive(store, create_df(spark, to_ddl(RESPONSE_COLUMNS), *rows))
        lines = (
            line
            for file in list_data_files(store, fetching.RAW_ARCHIVE)
            for line in file.read_text().splitlines()
        )
        return sorted(json.loads(line)["response_id"] for line in lines)

    first_batch = [(1, "ratios", "A"), (2, "ratios", "B"), (3, "dcf", "A")]
    assert archive(*first_batch) == archive(*first_batch) == [1, 2, 3]
    assert archive((4, "ratios", "A")) == [2, 3, 4]
    assert [
        "data_source=ratios" in path for path in store.superseded(fetching.RAW_ARCHIVE)
    ] == [True]


def test_multi_batch_fetch_returns_only_current_run_responses(spark, store, tmp_path):
    service = HttpService(
        BASE_URL,
        API_KEY,
        concurrency=1,
        pause=0,
        wave_size=2,
        transport=FakeTransport(tmp_path),
    )
    for symbol in "AB":
        responses_df = fetching.fetch(
            store,
            service,
            requests.plan(build_universe(spark, symbol), requests.PEER_DATA_REQUESTS),
        )
    assert collect_tuples(responses_df, "symbol") == [("B",)] * 8
    maintenance.compact_store(store, date(2025, 1, 1))
    assert (
        store.read(FETCH_LOG).count() == 16
        and len(list_data_files(store, FETCH_LOG)) == 1
    )


def test_redaction_preserves_words_containing_api_key_in_successful_response():
    service = HttpService(
        BASE_URL,
        "demo",
        transport=lambda url, _: (200, f'["demonstrate a modemo", "{url}"]'),
    )
    assert (
        service._call("/x", {})["body"]
        == f'["demonstrate a modemo", "{BASE_URL}x?apikey=***"]'
    )
