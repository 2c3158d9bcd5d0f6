"""Tests that incremental jobs read and write only the data affected by a batch."""

import json
import re
import threading
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import list_data_files
from tests.support.frames import (
    CLUSTER_LIKE_CONF,
    create_df,
    physical_plan,
    scan_metrics,
    collect_tuples,
)
from tickerfold.datasets import (
    CASH_FLOW_MODELS,
    ENTERPRISE_VALUES,
    INCOME,
    NEWS,
    PRICE_TARGETS,
    RATIOS,
)
from tickerfold.jobs import fetching, loading, maintenance, peers
from tickerfold.session import settings
from tickerfold.sources.landing import RESPONSE_COLUMNS
from tickerfold.streaming import monitors, targets
from tickerfold.tables import FINANCIAL_METRICS, STOCK_PEERS, TEXT_METRICS, to_ddl

OLD, NEW = date(2019, 3, 31), date(2024, 3, 31)


def create_typed_df(spark, dataset, *rows):
    return create_df(
        spark,
        to_ddl(dataset.table.columns),
        *({"ingest_seq": 1, "symbol": "A"} | row for row in rows),
    )


def load(store, *days):
    df = create_typed_df(store.spark, INCOME, *({"date": day} for day in days))
    return {
        day
        for (day,) in collect_tuples(loading.load_rows(store, INCOME.table, df), "date")
    }


def responses(spark, *rows):
    return create_df(
        spark, to_ddl(RESPONSE_COLUMNS), *({"status": 200} | row for row in rows)
    )


def fold(store, run_date=NEW):
    """Run `fold_tables` and return the sorted (symbol, date) pairs of the inserted facts."""
    inserted_dfs = loading.fold_tables(store, run_date).values()
    return sorted(
        (row for df in inserted_dfs for row in collect_tuples(df, "symbol", "date")),
        key=str,
    )


@pytest.fixture
def written(store, monkeypatch):
    """Capture the last DataFrame passed to `store.append` or `store.replace`, keyed by table name."""
    captured_dfs = {}

    def spy_on(write):
        return lambda table, df, *args: captured_dfs.update({table.name: df}) or write(
            table, df, *args
        )

    for name in ("append", "replace"):
        monkeypatch.setattr(store, name, spy_on(getattr(store, name)))
    return captured_dfs


def test_existing_key_lookup_prunes_partitions_to_batch_years(spark, store, written):
    load(store, OLD, date(2020, 1, 1), NEW, None)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert load(store, NEW, date(2024, 6, 30), None) == {date(2024, 6, 30)}
        appended_df = written[INCOME.table_name]
        assert scan_metrics(appended_df, "numFiles") == [2]
    assert "dynamicpruningexpression(key_year" in physical_plan(appended_df)
    assert load(store, OLD, date(1999, 1, 1)) == {date(1999, 1, 1)}


def test_small_batch_pushes_symbol_filter_down_to_large_table_scan(
    store, written, monkeypatch
):
    monkeypatch.setattr("tickerfold.operators.keys.LARGE_TABLE_BYTES", 0)
    load(store, OLD)
    assert load(store, OLD, NEW) == {NEW}
    assert "EqualTo(symbol,A)" in physical_plan(written[INCOME.table_name])


def test_replayed_and_empty_batches_add_no_files(spark, store):
    df = create_typed_df(
        spark,
        INCOME,
        {"date": NEW},
        {"symbol": None},
        {"symbol": None},
        {"symbol": None, "ingest_seq": 2},
    )
    for batch_df in (df, df, df.limit(0)):
        loading.load_rows(store, INCOME.table, batch_df)
    loading.quarantine(store, INCOME.table, df)
    tables = (INCOME.table, INCOME.table.quarantine)
    assert [
        (len(list_data_files(store, table)), store.read(table).count())
        for table in tables
    ] == [(1, 1), (1, 2)]


def test_fact_load_reads_only_new_files_and_affected_year_partitions(
    spark, store, written
):
    valuations = (
        {"date": day, "numberofshares": day.year, "dilutedsharesoutstanding": 7}
        for day in (OLD, NEW)
    )
    for dataset, rows in dict.fromkeys(
        (ENTERPRISE_VALUES, CASH_FLOW_MODELS), list(valuations)
    ).items():
        loading.load_rows(store, dataset.table, create_typed_df(spark, dataset, *rows))
    load(store, OLD, NEW, None)
    assert len(fold(store)) == 7 and fold(store) == []

    processed_files = list_data_files(store, INCOME.table)
    late_date = date(2019, 6, 30)
    load(store, late_date)
    assert fold(store) == [("A", late_date)]
    appended_df = written[FINANCIAL_METRICS.name]
    assert collect_tuples(appended_df, "metric_values") == [
        ([("numberofshares", 2019), ("dilutedsharesoutstanding", 7)],)
    ]
    scanned_files = {
        path.rpartition("/")[2]
        for path in appended_df.inputFiles()
        if INCOME.table_name in path
    }
    assert scanned_files == {
        path.name for path in list_data_files(store, INCOME.table) - processed_files
    }
    assert all("key_year=2019" in path for path in appended_df.inputFiles())
    for table in (FINANCIAL_METRICS, ENTERPRISE_VALUES.table, CASH_FLOW_MODELS.table):
        assert re.search(
            rf"/{table.name}/.*PartitionFilters: \[.*key_year.*2019\)",
            physical_plan(appended_df),
        )


def test_late_and_undated_rows_are_deduplicated_against_existing_facts(spark, store):
    def append_facts(run_date, *days):
        income_df = create_typed_df(spark, INCOME, *({"date": day} for day in days))
        news_df = create_typed_df(
            spark,
            NEWS,
            *({"publisheddate": day, "ingest_seq": day and day.year} for day in days),
        )
        financial_facts_df = loading.append_financial_facts(
            store, {"income": income_df}, None
        )
        text_facts_df = loading.append_text_facts(store, {"news": news_df}, run_date)
        return [
            {day for (day,) in collect_tuples(df, "date")}
            for df in (financial_facts_df, text_facts_df)
        ]

    first_run_date = date(2025, 6, 30)
    late_date = date(2001, 1, 1)
    assert append_facts(first_run_date, OLD, NEW, None) == [
        {OLD, NEW, None},
        {OLD, NEW, first_run_date},
    ]
    assert append_facts(date(2027, 1, 1), OLD, None, late_date) == [
        {late_date},
        {late_date},
    ]
    assert (
        len(store.current(TEXT_METRICS)) == len(store.current(FINANCIAL_METRICS)) == 4
    )


@pytest.mark.parametrize("has_written", [False, True])
def test_interrupted_fact_load_resumes_without_loss_or_duplicates(
    store, monkeypatch, has_written
):
    original_append = loading.append_valued_facts

    def failing_append(*args):
        if has_written:
            original_append(*args)
        raise InterruptedError

    load(store, OLD)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(loading, "append_valued_facts", failing_append)
        fold(store)
    load(store, NEW)
    assert fold(store) == [("A", OLD)] * (not has_written) + [("A", NEW)]
    assert sorted(collect_tuples(store.read(FINANCIAL_METRICS), "date")) == [
        (OLD,),
        (NEW,),
    ]


def test_load_report_is_written_concurrently_even_if_fact_load_fails(
    spark, store, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)
    original_append = store.append

    def failing_fold_tables(*_):
        barrier.wait()
        raise InterruptedError

    def blocking_append(table, *args):
        if table is loading.LOAD_REPORTS:
            barrier.wait()
        return original_append(table, *args)

    monkeypatch.setattr(loading, "fold_tables", failing_fold_tables)
    monkeypatch.setattr(store, "append", blocking_append)
    df = create_typed_df(
        spark, INCOME, {"date": OLD}, {"date": OLD}, {"date": NEW}, {"symbol": None}
    )
    with pytest.raises(InterruptedError):
        loading.load_and_fold(store, {INCOME: df}, NEW)
    assert collect_tuples(store.read(loading.LOAD_REPORTS)) == [
        (INCOME.table_name, 4, 1, 1, 2, 2)
    ]


def test_compaction_rewrites_fragmented_partitions_and_preserves_columns_and_facts(
    spark, store
):
    wide_dataset = INCOME.widened()
    store.append(
        wide_dataset.table,
        create_typed_df(
            spark, wide_dataset, {"date": OLD}, {"date": NEW, "ebitdaratio": 0.5}
        ),
    )
    for i in range(2):
        store.append(
            INCOME.table,
            create_typed_df(spark, INCOME, {"symbol": str(i), "date": NEW}),
        )
        store.append(
            NEWS.table, create_typed_df(spark, NEWS, {"url": str(i), "ingest_seq": i})
        )
    files_before = list_data_files(store, INCOME.table)
    report_df = maintenance.compact_store(store, NEW).filter("n_rewritten > 0")

    assert sorted(collect_tuples(report_df)) == [
        ("company_news", 1),
        ("income_statements", 1),
    ]
    files_after = list_data_files(store, INCOME.table)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        2,
        1,
    )
    assert collect_tuples(
        store.read(wide_dataset.table), "count(*)", "max(ebitdaratio)"
    ) == [(4, 0.5)]
    assert store.read(FINANCIAL_METRICS).count() == 4
    assert load(store, NEW, date(2024, 6, 30)) == {date(2024, 6, 30)}
    assert fold(store, date(2025, 1, 1)) == [("A", date(2024, 6, 30))]


def test_correction_rewrites_only_affected_metric_type_and_year_partition(
    spark, store, written
):
    ratios_df = create_typed_df(
        spark,
        RATIOS,
        {"date": NEW, "roe": 1},
        {"symbol": "B", "date": NEW, "roe": 2},
        {"date": OLD},
        {},
    )
    loading.append_financial_facts(
        store,
        {"income": create_typed_df(spark, INCOME, {"date": NEW}), "ratio": ratios_df},
        None,
    )
    files_before = list_data_files(store, FINANCIAL_METRICS)
    expected = [
        ("income", "A", None, "kept"),
        ("ratio", "A", 3, "replaced"),
        ("ratio", "B", 2, "kept"),
    ]
    for _ in range(2):
        corrected_df = loading.apply_corrections(
            store, {"ratio": create_typed_df(spark, RATIOS, {"date": NEW, "roe": 3})}
        )
        actual = collect_tuples(
            corrected_df.filter("year(date) = 2024"),
            "metric_type",
            "symbol",
            "metric_values.roe",
            "action",
        )
        assert (sorted(actual), corrected_df.count()) == (expected, 5)
    affected_partition = "metric_type=ratio/key_year=2024"
    assert [
        affected_partition in path
        for path in written[FINANCIAL_METRICS.name].inputFiles()
        if "/store/" in path
    ] == [True]
    rewritten_files = files_before - list_data_files(store, FINANCIAL_METRICS)
    assert (
        rewritten_files
        == {path for path in files_before if affected_partition in str(path)}
        != files_before
    )


@pytest.mark.parametrize(
    ("table", "keep"),
    [
        (fetching.RAW_ARCHIVE, fetching.archive),
    ],
)
def test_updated_responses_for_one_company_rewrite_one_bucket(
    spark, store, table, keep
):
    def create_response_log(response_id, n_companies):
        response = {
            "data_source": INCOME.source,
            "period": "quarter",
            "response_id": response_id,
            "body": '{"eps": 1}',
        }
        requests = (
            {"symbol": f"S{n}", "year": year}
            for n in range(n_companies)
            for year in range(2020, 2026)
        )
        return responses(spark, *(response | request for request in requests))

    keep(store, create_response_log(1, 60))
    files_before = list_data_files(store, table)
    keep(store, create_response_log(1, 60))
    assert list_data_files(store, table) == files_before and len(files_before) >= 4
    keep(store, create_response_log(2, 1).union(create_response_log(1, 60)))
    assert (
        len(files_before - list_data_files(store, table))
        == len(store.superseded(table))
        == 1
    )
    assert collect_tuples(
        store.read(table), "count(*)", "count_if(response_id = 2)"
    ) == [(360, 6)]


@pytest.mark.parametrize(
    ("refresh", "n_edges"), [(peers.merge_lists, 61), (peers.replace_lists, 60)]
)
def test_company_refresh_does_not_read_or_rewrite_other_buckets(
    spark, store, written, refresh, n_edges
):
    edges_df = create_df(
        spark,
        "id bigint, symbol string, peer_symbol string",
        *((n, f"S{n}", "HUB") for n in range(60)),
    )
    peers.import_edges(store, edges_df)
    files_before = list_data_files(store, STOCK_PEERS)
    response = {
        "data_source": "stock_peers",
        "symbol": "S0",
        "response_id": 1,
        "body": json.dumps({"symbol": "NEW"}),
    }
    refresh(store, responses(spark, response))

    (rewritten_file,) = files_before - list_data_files(store, STOCK_PEERS)
    (scanned_file,) = (
        path
        for path in written[STOCK_PEERS.name].inputFiles()
        if "/stock_peers/" in path
    )
    assert scanned_file.endswith(str(rewritten_file)) and len(files_before) >= 4
    peers.import_edges(store, edges_df)
    assert collect_tuples(
        store.read(STOCK_PEERS), "count(*)", "count_if(peer_symbol = 'NEW')"
    ) == [(n_edges, 1)]


def test_merge_upserts_into_imported_edges_and_is_idempotent(spark, store):
    edges_df = create_df(
        spark,
        "id bigint, symbol string, peer_symbol string",
        (1, "A", "KEPT"),
        (2, "A", "MET"),
    )
    body = json.dumps(
        [{"symbol": peer, "companyName": "Fetched"} for peer in ("MET", "NEW", "A")]
    )
    responses_df = responses(
        spark,
        {"data_source": "stock_peers", "symbol": "A", "response_id": 1, "body": body},
    )
    report_df = peers.merge_lists(store, responses_df, edges_df).report
    assert collect_tuples(report_df, "n_inserted", "n_updated", "n_skipped") == [
        (1, 1, 1)
    ]

    files_before = list_data_files(store, STOCK_PEERS)
    peers.merge_lists(store, responses_df, edges_df)
    assert list_data_files(store, STOCK_PEERS) == files_before
    company_names = dict(
        collect_tuples(store.read(STOCK_PEERS), "peer_symbol", "company_name")
    )
    assert company_names == {"KEPT": None, "MET": "Fetched", "NEW": "Fetched"}


def test_batch_without_peer_lists_writes_no_edges(spark, store):
    store.append(
        STOCK_PEERS, create_df(spark, "symbol string, peer_symbol string", ("A", "B"))
    )
    state_before = store.current(STOCK_PEERS)
    response = {"data_source": "ratios", "symbol": "A", "status": 200, "body": "[]"}
    job = monitors.build_current_peers_job(
        store, create_df(spark, to_ddl(RESPONSE_COLUMNS), response)
    )
    job.apply(job.rows)
    assert store.current(STOCK_PEERS) == state_before


@pytest.mark.parametrize("order", [1, -1])
def test_weekly_sentiment_and_news_matches_span_year_boundary(spark, store, order):
    december_ts, january_ts = (
        datetime(*day, tzinfo=timezone.utc) for day in ((2024, 12, 30), (2025, 1, 2))
    )
    batches = [(december_ts, [{"publisheddate": date(2024, 12, 31)}]), (january_ts, [])]
    for published_at, releases in batches[::order]:
        targets_df = create_typed_df(
            spark,
            PRICE_TARGETS,
            {"published_date": published_at, "ingest_seq": published_at.year},
        )
        news_df = create_typed_df(spark, NEWS, *releases)
        for job in (
            targets.build_weekly_sentiment_job(store, targets_df),
            targets.build_news_match_job(store, news_df, targets_df),
        ):
            job.apply(job.rows)
    assert collect_tuples(store.read(targets.WEEKLY_SENTIMENT), "n_targets") == [(2,)]
    assert collect_tuples(
        store.read(targets.NEWS_MATCHES), "ingest_seq", "lag_days"
    ) == [(2025, 2)]
