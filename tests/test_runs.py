"""End-to-end tests against a recorded service, covering run modes, idempotency and recovery from interruptions."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import awkward
from tests.support.compare import list_data_files
from tests.support.frames import create_df, collect_tuples
from tickerfold import cli
from tickerfold.datasets import INCOME, NEWS, PRICE_TARGETS, RATIOS
from tickerfold.jobs import fetching, loading, price_targets, runs
from tickerfold.jobs.runs import RunOptions
from tickerfold.reads import Reader
from tickerfold.sources.landing import RESPONSE_COLUMNS, Landing
from tickerfold.sources.service import RecordedService
from tickerfold.sources.store import Store
from tickerfold.tables import (
    FETCH_LOG,
    FINANCIAL_METRICS,
    STOCK_PEERS,
    TEXT_METRICS,
    to_ddl,
)

RUN_DATE = date(2025, 6, 30)
QUARTERLY_RECORD = {"symbol": "A", "date": "2024-03-31", "period": "Q1", "revenue": 100}
PRICE_TARGET_RECORD = {
    "symbol": "A",
    "publishedDate": "2024-05-01T10:00:00Z",
    "priceTarget": 12,
    "priceWhenPosted": 10,
}
REQUEST_COLUMNS = ("symbol", "data_source", "year", "period")
MOCK_RESPONSES = {
    ("A", "income_statement", 2024, "quarter"): [
        QUARTERLY_RECORD | {"ebitdaRatio": 0.5},
        QUARTERLY_RECORD | {"revenue": 101},
        QUARTERLY_RECORD | {"date": "2024-06-30", "period": "Q2", "revenue": 200},
        QUARTERLY_RECORD | {"symbol": None},
    ],
    ("A", "enterprise_values", None, None): [
        {"date": "2024-03-28", "enterpriseValue": 800}
    ],
    ("A", "analyst_estimates", None, None): [
        {"date": "2025-12-31", "epsAvg": 1},
        {"date": "2026-12-31", "epsAvg": 2},
    ],
    ("A", "news_press_releases", None, None): [
        {"title": "Results", "summary": "Up, again"}
    ],
    ("A", "price_target_news", None, None): [
        PRICE_TARGET_RECORD,
        PRICE_TARGET_RECORD | {"analystName": ""},
        PRICE_TARGET_RECORD | {"publishedDate": None},
        PRICE_TARGET_RECORD | {"publishedDate": "2024-06-01"},
        PRICE_TARGET_RECORD | {"symbol": None},
    ],
    ("A", "stock_peers", None, None): [
        {"symbol": "A"},
        {"symbol": "C", "companyName": "Renamed"},
        {"symbol": "D"},
    ],
    ("B", "stock_peers", None, None): [{"symbol": "D"}],
    ("CLEARED", "stock_peers", None, None): [],
    ("D", "ratios", None, "annual"): [
        {"date": "2023-12-31", "grossProfitMargin": 0.35}
    ],
    ("D", "income_statement", None, "annual"): [
        {"date": "2023-12-31", "revenue": 1.5e9}
    ],
}
SAMPLE_DATASETS = (INCOME, RATIOS, NEWS)


@pytest.fixture(scope="module")
def service(spark):
    response_metadata = {
        "status": 200,
        "fetched_at": datetime(2025, 6, 1, tzinfo=timezone.utc),
    }
    rows = [
        dict(zip(REQUEST_COLUMNS, request), response_id=n, body=json.dumps(records))
        | response_metadata
        for n, (request, records) in enumerate(MOCK_RESPONSES.items())
    ]
    return RecordedService(create_df(spark, to_ddl(RESPONSE_COLUMNS), *rows))


@pytest.fixture(scope="module")
def loaded(spark, service, tmp_path_factory):
    """Return a store populated by one full CLI run."""
    run_dir = tmp_path_factory.mktemp("run")
    service.log.write.parquet(str(run_dir / "api_responses.parquet"))
    cli.main(
        [
            "run",
            "--store",
            str(run_dir / "store"),
            "--symbols",
            "A",
            "--replay",
            str(run_dir),
        ]
    )
    return Store(spark, str(run_dir / "store"))


@pytest.fixture
def with_peers(spark, store):
    peer_rows = [
        ("A", "B", "Old"),
        ("A", "C", "Old"),
        ("CLEARED", "B", "Old"),
        ("FAILED", "B", "Old"),
    ]
    store.append(
        STOCK_PEERS,
        create_df(
            spark, "symbol string, peer_symbol string, company_name string", *peer_rows
        ),
    )
    return store


def filled(counts_df):
    return {table: n_rows for table, n_rows in collect_tuples(counts_df) if n_rows}


def edges(store):
    return sorted(
        collect_tuples(store.read(STOCK_PEERS), "symbol", "peer_symbol", "company_name")
    )


def test_reader_returns_sorted_results(loaded):
    reader = Reader(loaded, "A")
    series_df = reader.time_series(
        ["revenue", "ev_sales_ratio", "ebitdaratio"], 2024, 2024
    )
    assert collect_tuples(series_df.drop("symbol", "date")) == [
        ("Q1", 1, 100, 8, 0.5),
        ("Q2", 2, 200, 4, None),
    ]
    assert [
        ts and ts.month
        for (ts,) in collect_tuples(reader.price_targets(), "published_date")
    ] == [None, 6, 5]
    assert collect_tuples(reader.estimates(), "epsavg") == [(2,), (1,)]
    assert Reader(loaded, "B").companies().isEmpty()


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["companies"], "2026-12-31"),
        (["metrics", "--metric-type", "analyst"], "epsavg"),
        (["financials", "--year", "2024", "--quarter", "Q2"], "revenue -> 200.0"),
        (["time-series"], "2024-06-30"),
        (["price-targets", "--symbols", "A"], "$12.00"),
        (["estimates"], "2025-12-31"),
        (["peers"], "updated_text"),
        (["peer-metrics"], "revenue_text"),
        (["counts"], "text_metrics"),
        (["holdings", "--symbols", "A"], "raw_archive"),
        (["search", "--search", "results again"], "news"),
    ],
)
def test_cli_show_prints_each_view(loaded, capsys, arguments, shown):
    capsys.readouterr()
    cli.main(["show", *arguments, "--store", loaded.root])
    assert shown in capsys.readouterr().out


def test_restart_after_interruption_does_not_lose_or_duplicate_rows(
    store, service, monkeypatch
):
    options = RunOptions("A", run_date=RUN_DATE, datasets=SAMPLE_DATASETS)

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(loading, "append_valued_facts", raise_interrupted)
        runs.run(store, service, options)
    report_df = runs.run(store, service, options)

    assert ("income_statements", 4, 1, 3, 0, 2) in collect_tuples(report_df)
    tables = (
        INCOME.table.quarantine,
        FINANCIAL_METRICS,
        TEXT_METRICS,
        fetching.RAW_ARCHIVE,
    )
    assert [store.read(table).count() for table in tables] == [1, 2, 1, 5]


def test_deduplication_prefers_first_file_regardless_of_response_id(spark, store):
    format_csv = "source-response,source-position,symbol,date,revenue\n{},0,A,2024-03-31,{}\n".format
    files = [
        ("income_statement_A.csv", format_csv(9, 100)),
        ("income_statement_B.csv", format_csv(3, 200)),
    ]
    files.append(("квартальный отчет по всем компаниям.csv", format_csv(1, 300)))
    runs.load_files(
        store,
        create_df(spark, "file_name string, content string", *files),
        RUN_DATE,
        [INCOME],
    )
    assert collect_tuples(store.read(INCOME.table), "revenue", "response_id") == [
        (100, 9)
    ]


def test_cli_compact_preserves_all_rows(spark, store):
    for ingest_seq, symbol in enumerate("AB"):
        store.append(
            INCOME.table,
            create_df(spark, "ingest_seq bigint, symbol string", (ingest_seq, symbol)),
        )
    cli.main(["compact", "--store", store.root])
    assert (
        len(list_data_files(store, INCOME.table)) == 1
        and store.read(INCOME.table).count() == 2
    )


def test_undated_press_release_is_not_reprocessed_on_later_run_date(spark, store):
    files_df = create_df(
        spark,
        "file_name string, content string",
        ("news_A.csv", "symbol,title\nA,Results\n"),
    )
    runs.load_files(store, files_df, RUN_DATE, [NEWS])
    loading.fold_tables(store, date(2025, 7, 1), [NEWS])
    assert collect_tuples(store.read(TEXT_METRICS), "date") == [(RUN_DATE,)]


def test_price_targets_mode_takes_precedence_and_is_idempotent(store, service):
    options = RunOptions(
        "A,FAILED", price_targets_only=True, peers_only=True, staged_only=True
    )
    assert collect_tuples(runs.run(store, service, options)) == [("A", 4, 3, 1)]
    assert collect_tuples(runs.run(store, service, options)) == [("A", 4, 0, 4)]
    assert store.read(PRICE_TARGETS.table.quarantine).count() == 1
    assert not store.current(STOCK_PEERS)


def test_repair_removes_duplicates_from_another_writer(spark, store, service):
    store.append(
        PRICE_TARGETS.table,
        create_df(
            spark, "ingest_seq bigint, symbol string", (2, "B"), (1, "B"), (1, "B")
        ),
    )
    runs.run(
        store,
        service,
        RunOptions("FAILED", price_targets_only=True, repair_targets=True),
    )
    assert collect_tuples(
        price_targets.repair_targets(store), "ingest_seq", "n_removed"
    ) == [(1, 0)]


def test_peer_merge_preserves_edges_missing_from_response(with_peers, service):
    options = RunOptions("A,CLEARED,FAILED", peers_only=True, staged_only=True)
    expected = [("A", "B", "Old"), ("A", "C", "Renamed"), ("A", "D", None)]
    expected += [("CLEARED", "B", "Old"), ("FAILED", "B", "Old")]
    for n_inserted, n_updated in ((1, 1), (0, 2)):
        report_df = runs.run(with_peers, service, options)
        assert sorted(collect_tuples(report_df)) == [
            ("A", 3, n_inserted, n_updated, 1),
            ("CLEARED", 0, 0, 0, 0),
        ]
        assert edges(with_peers) == expected


def test_peer_replace_clears_edges_on_empty_response_but_not_on_failure(
    with_peers, service
):
    for _ in range(2):
        report_df = runs.run(
            with_peers, service, RunOptions("A,CLEARED,FAILED", replace_peers=True)
        )
        assert sorted(collect_tuples(report_df)) == [("A", 2), ("CLEARED", 0)]
        assert edges(with_peers) == [
            ("A", "C", "Renamed"),
            ("A", "D", None),
            ("FAILED", "B", "Old"),
        ]


def test_shared_peer_is_fetched_once_and_loaded_from_staging(store, service):
    runs.run(store, service, RunOptions("A,B", peers_with_data=True))
    assert store.read(FETCH_LOG).filter("symbol = 'D'").count() == 8

    runs.run(store, service, RunOptions("CLEARED", peers_with_data=True))
    runs.run(store, None, RunOptions(staged_only=True, datasets=SAMPLE_DATASETS))
    assert collect_tuples(store.read(RATIOS.table), "response_id", "position") == [
        (8, 0)
    ]
    peer_metrics_df = Reader(store).peer_metrics()
    assert collect_tuples(
        peer_metrics_df, "symbol", "peer_symbol", "grossprofitmargin", "revenue"
    ) == [
        ("A", "D", 0.35, 1.5e9),
        ("B", "D", 0.35, 1.5e9),
    ]


def test_run_raises_on_missing_service_or_staged_files(store):
    with pytest.raises(ValueError, match="needs a service"):
        runs.run(store, None, RunOptions())
    with pytest.raises(FileNotFoundError, match="Nothing has been staged"):
        runs.run(store, None, RunOptions(staged_only=True))


def test_cli_loads_and_queries_landing_directory(spark, store, tmp_path):
    ratio_row = {
        "ingest_seq": 1,
        "symbol": "B",
        "date": RUN_DATE,
        "netprofitmargin": 0.25,
    }
    peer_rows = [
        {"id": edge_id, "symbol": "A", "peer_symbol": "B", "company_name": str(edge_id)}
        for edge_id in (1, 3, 2)
    ]
    awkward.write_tables(
        tmp_path, {"financial_ratios": [ratio_row], "stock_peers": peer_rows}
    )
    cli.main(["load", "--store", store.root, "--landing", str(tmp_path)])
    cli.main(
        [
            "query",
            "peer_metrics",
            "--landing",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )

    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_tuples(output_df) == collect_tuples(Reader(store).peer_metrics())
    assert collect_tuples(output_df, "company_name", "netprofitmargin") == [("3", 0.25)]


def test_missing_landing_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert Landing(spark, str(tmp_path)).rows(INCOME).isEmpty()
    with pytest.raises(FileNotFoundError):
        Landing(spark, str(tmp_path / "misspelt"))
