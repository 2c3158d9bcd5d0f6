"""Tests that copying a store preserves its rows, resizes its buckets and lets incremental jobs resume."""

import importlib
import pkgutil
from datetime import date

import pytest

from tests.support.compare import list_data_files
from tests.support.frames import create_df, collect_tuples
from tests.test_incremental import NEW, OLD, fold, load, responses, create_typed_df
from tickerfold import cli, jobs, streaming
from tickerfold.datasets import INCOME
from tickerfold.jobs import fetching, loading, maintenance, peers
from tickerfold.jobs.fetching import RAW_ARCHIVE
from tickerfold.sources.store import Store
from tickerfold.tables import FINANCIAL_METRICS, STOCK_PEERS, Table


def make_company_responses(spark, response_id, n_companies):
    base_response = {
        "data_source": INCOME.source,
        "response_id": response_id,
        "body": '{"eps": 1}',
    }
    return responses(
        spark, *(base_response | {"symbol": f"S{n}"} for n in range(n_companies))
    )


def edges(spark, n_companies):
    rows = ((n, f"S{n}", "HUB") for n in range(n_companies))
    return create_df(spark, "id bigint, symbol string, peer_symbol string", *rows)


def test_upsert_into_copied_store_rewrites_smaller_bucket(spark, tmp_path):
    source_store = Store(spark, str(tmp_path / "old"), n_buckets=2)
    target_store = Store(spark, str(tmp_path / "new"))
    fetching.archive(source_store, make_company_responses(spark, 1, 600))
    fetching.archive(source_store, make_company_responses(spark, 2, 1))
    peers.import_edges(source_store, edges(spark, 10))
    n_bytes = sum(
        path.stat().st_size for path in list_data_files(source_store, RAW_ARCHIVE)
    )
    report_df = maintenance.copy_store(
        source_store, target_store.root, NEW, bucket_bytes=n_bytes // 12 + 1
    )

    assert sorted(collect_tuples(report_df.filter("n_rows > 0"))) == [
        ("raw_archive", 600, 12),
        ("stock_peers", 10, 2),
    ]
    for table in (RAW_ARCHIVE, STOCK_PEERS):
        assert sorted(collect_tuples(target_store.read(table))) == sorted(
            collect_tuples(source_store.read(table))
        )
    assert (
        len(source_store.superseded(RAW_ARCHIVE)) == 1
        and target_store.superseded(RAW_ARCHIVE) == []
    )

    files_before = list_data_files(target_store, RAW_ARCHIVE)
    fetching.archive(target_store, make_company_responses(spark, 3, 1))
    (rewritten_file,) = files_before - list_data_files(target_store, RAW_ARCHIVE)
    assert rewritten_file.stat().st_size < n_bytes / 6
    assert collect_tuples(
        target_store.read(RAW_ARCHIVE), "count(*)", "max(response_id)"
    ) == [(600, 3)]


def test_incremental_jobs_resume_in_copied_store(spark, store, tmp_path):
    wide_dataset = INCOME.widened()
    target_store = Store(spark, str(tmp_path / "new"))
    loading.load_rows(
        store,
        wide_dataset.table,
        create_typed_df(
            spark, wide_dataset, {"date": OLD, "ebitdaratio": 0.5}, {"symbol": None}
        ),
    )
    maintenance.copy_store(store, target_store.root, NEW)

    assert collect_tuples(
        target_store.read(wide_dataset.table), "date", "ebitdaratio"
    ) == [(OLD, 0.5)]
    assert target_store.read(INCOME.table.quarantine).count() == 1
    assert load(target_store, OLD, NEW) == {NEW}
    assert fold(target_store, date(2025, 1, 1)) == [("A", NEW)]
    assert sorted(collect_tuples(target_store.read(FINANCIAL_METRICS), "date")) == [
        (OLD,),
        (NEW,),
    ]


def test_copy_handles_empty_table_and_rejects_non_empty_target(spark, store, tmp_path):
    peers.import_edges(store, edges(spark, 1))
    store.replace(STOCK_PEERS, edges(spark, 0))
    cli.main(["copy", "--store", store.root, "--to", str(tmp_path / "new")])
    assert Store(spark, str(tmp_path / "new")).read(STOCK_PEERS).isEmpty()
    with pytest.raises(FileExistsError, match="not empty"):
        cli.main(["copy", "--store", store.root, "--to", store.root])


def test_copy_includes_all_job_tables(store, tmp_path):
    package_listings = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (jobs, streaming)
    )
    modules = [
        importlib.import_module(module.name)
        for listing in package_listings
        for module in listing
    ]
    declared_tables = {
        value.name
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Table)
    }
    report_df = maintenance.copy_store(store, str(tmp_path / "new"), NEW)
    assert (
        RAW_ARCHIVE.name
        in declared_tables
        <= {name for (name,) in collect_tuples(report_df, "table_name")}
    )
