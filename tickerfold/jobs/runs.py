"""End-to-end pipeline runs that load the fact tables from a list of companies or a folder of files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import DATASETS, Dataset
from tickerfold.jobs import fetching, loading, peers, price_targets, staging, watchlist
from tickerfold.operators.conform import normalize_header
from tickerfold.plans import requests
from tickerfold.plans.symbols import Symbols, build_universe
from tickerfold.session import run_concurrently
from tickerfold.sources import staged
from tickerfold.sources.landing import Landing
from tickerfold.sources.service import Service
from tickerfold.sources.store import Store


@dataclass(frozen=True)
class RunOptions:
    """Run configuration. If several modes are set, the precedence is price targets, then peers, then staged files.

    ``repair_targets`` first deduplicates the stored price targets; only an external writer can introduce duplicates.
    ``replace_peers`` overwrites peer lists instead of merging them. ``staged_folder`` defaults to the store's own
    staged files. ``resume`` skips requests that already have a response in the fetch log. ``watchlist`` switches from
    the full run to the daily incremental run, which also merges peer lists and does not rebuild extracts.
    """

    symbols: Symbols = None
    price_targets_only: bool = False
    repair_targets: bool = False
    peers_only: bool = False
    peers_with_data: bool = False
    replace_peers: bool = False
    staged_only: bool = False
    staged_folder: str | None = None
    watchlist: bool = False
    resume: bool = False
    years: Sequence[int] = requests.YEARS
    run_date: date = field(default_factory=lambda: datetime.now(timezone.utc).date())
    datasets: Sequence[Dataset] = DATASETS


def run(store: Store, service: Service | None, options: RunOptions) -> DataFrame:
    """Run the pipeline in the selected mode and return its report. ``service`` is optional only for staged loads."""

    def fetch_responses(request_specs: Sequence[requests.Request]) -> DataFrame:
        if service is None:
            raise ValueError("This run fetches data, so it needs a service.")
        request_plan = requests.plan(
            build_universe(store.spark, options.symbols), request_specs
        )
        return (fetching.resume if options.resume else fetching.fetch)(
            store, service, request_plan
        )

    if options.repair_targets:
        price_targets.repair_targets(store)
    if options.price_targets_only:
        return price_targets.append_targets(
            store, fetch_responses(requests.PRICE_TARGET_REQUESTS)
        )
    if options.peers_only or options.peers_with_data or options.replace_peers:
        responses = fetch_responses(requests.PEER_LIST_REQUESTS)
        if options.replace_peers:
            report = peers.replace_lists(store, responses)
        else:
            report = peers.merge_lists(store, responses).report
        if options.peers_with_data:
            peers.stage_peer_statements(store, service, responses)
        return report
    if options.staged_only:
        folder = options.staged_folder
        files = (
            staged.read_csv_folder(store.spark, folder)
            if folder
            else staging.staged_files(store)
        )
        return load_files(store, files, options.run_date, options.datasets)
    if options.watchlist:
        watchlist_responses = fetch_responses(
            [
                *requests.build_full_run_requests(options.years),
                *requests.PEER_LIST_REQUESTS,
            ]
        )
        return watchlist.apply_responses(
            store, watchlist_responses, options.run_date, options.datasets
        )
    return load_responses(
        store,
        fetch_responses(requests.build_full_run_requests(options.years)),
        options.run_date,
        options.datasets,
    )


def load_responses(
    store: Store,
    responses: DataFrame,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Archive, stage and export fetched responses, and load them into the typed and fact tables.

    Response bodies are parsed once, and the CSV files and typed tables are written concurrently from the result.
    The extracts also include files from earlier runs. Returns the load report, with one row per typed table.
    """
    fetched = staging.fetched_rows(responses)
    steps = [
        partial(
            _load_tables_and_facts, store, normalize_header(fetched), run_date, datasets
        ),
        partial(fetching.archive, store, responses),
        partial(staging.accumulate, store, fetched),
    ]
    return run_concurrently(store.spark, steps)[0]


def load_files(
    store: Store,
    files: DataFrame,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Load staged CSV files into the typed and fact tables and write their master extract. Returns the load report."""
    parsed = staging.read_files(store, files)

    def export() -> None:
        extracts = staging.Extracts(store, parsed)
        run_concurrently(store.spark, [extracts.write_master, extracts.write_preview])

    load = partial(
        _load_tables_and_facts, store, staging.rows_to_load(parsed), run_date, datasets
    )
    return run_concurrently(store.spark, [load, export])[0]


def load_landing(
    store: Store,
    landing: Landing,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Load a landing folder into the typed and fact tables, importing peer lists if absent. Returns the load report."""
    load = partial(
        loading.load_and_fold,
        store,
        {dataset: landing.rows(dataset) for dataset in datasets},
        run_date,
    )
    return run_concurrently(
        store.spark, [load, partial(peers.import_edges, store, landing.peers())]
    )[0]


def _load_tables_and_facts(
    store: Store, rows: DataFrame, run_date: date, datasets: Sequence[Dataset]
) -> DataFrame:
    return loading.load_and_fold(store, staging.typed_rows(rows, datasets), run_date)
