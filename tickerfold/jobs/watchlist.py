"""Daily incremental refresh of a few companies, at a cost roughly proportional to their data alone.

Typed rows and facts are appended after a lookup limited to the affected companies and years. Archive entries, staged
files and edges are replaced in the affected buckets. Extracts cover all companies, so only a full run rebuilds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickerfold.datasets import DATASETS, PRICE_TARGETS, Dataset
from tickerfold.jobs import fetching, loading, peers, staging
from tickerfold.operators.conform import normalize_header
from tickerfold.operators.keys import aggregate, union_all
from tickerfold.plans import history, peer_lists, price_targets
from tickerfold.session import run_concurrently, materialize
from tickerfold.sources.store import Store
from tickerfold.tables import STOCK_PEERS, Table, columns

WATCHLIST_REPORTS = Table(
    "watchlist_reports",
    columns(string="table_name symbol", bigint="n_inserted n_replaced"),
)


def apply_responses(
    store: Store,
    responses: DataFrame,
    run_date: date,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Archive and stage watchlist responses, load the typed and fact tables, and upsert the peer lists.

    Returns a report of inserted and replaced row counts per affected table and symbol. Every step is idempotent and
    skips data that is already stored, so an interrupted run can be retried.
    """
    fetched = staging.fetched_rows(responses)

    def load_tables_and_facts() -> dict[str, DataFrame]:
        fact_datasets = [dataset for dataset in datasets if dataset.metric_type]
        rows_by_dataset = staging.typed_rows(normalize_header(fetched), fact_datasets)
        load_steps = (
            partial(loading.load_rows, store, dataset.table, rows)
            for dataset, rows in rows_by_dataset.items()
        )
        inserted = dict(
            zip(
                (dataset.table_name for dataset in rows_by_dataset),
                run_concurrently(store.spark, load_steps),
            )
        )
        return inserted | {
            table.name: rows
            for table, rows in loading.fold_tables(store, run_date, datasets).items()
        }

    def append_targets() -> DataFrame:
        return loading.load_rows(
            store,
            PRICE_TARGETS.table,
            materialize(price_targets.parse_targets(responses)),
        )

    steps = [
        load_tables_and_facts,
        append_targets,
        partial(fetching.archive, store, responses),
        partial(peers.upsert_edges, store, peer_lists.parse_peer_lists(responses)),
        partial(staging.stage_requests, store, fetched),
    ]
    inserted, targets, archive_entries, edges, _ = run_concurrently(store.spark, steps)
    appended = inserted | {PRICE_TARGETS.table_name: targets}
    latest_entries = archive_entries.filter(
        "stored IS NULL OR response_id >= stored.response_id"
    )
    upserted = {fetching.RAW_ARCHIVE.name: latest_entries, STOCK_PEERS.name: edges}
    changes = [
        history.union_with_label(appended, "table_name", "symbol", "true AS is_new"),
        history.union_with_label(
            upserted, "table_name", "symbol", "stored IS NULL AS is_new"
        ),
    ]
    count_exprs = (
        "count_if(is_new) AS n_inserted",
        "count_if(NOT is_new) AS n_replaced",
    )
    return store.append(
        WATCHLIST_REPORTS,
        aggregate(union_all(changes), ["table_name", "symbol"], *count_exprs),
    )
