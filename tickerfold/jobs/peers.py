"""Incremental peer graph updates. Edges are bucketed by company, so a run touches only the affected buckets."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickerfold.datasets import PEERS_SOURCE
from tickerfold.jobs import staging
from tickerfold.jobs.fetching import archive, fetch
from tickerfold.operators.keys import aggregate
from tickerfold.plans import peer_lists, requests
from tickerfold.session import checkpoint, run_concurrently, materialize
from tickerfold.sources.service import Service
from tickerfold.sources.store import Store
from tickerfold.tables import STOCK_PEERS, Table, columns

MERGE_REPORTS = Table(
    "peer_merge_reports",
    columns(string="symbol", bigint="n_processed n_inserted n_updated n_skipped"),
)
REPLACE_REPORTS = Table(
    "peer_replace_reports", columns(string="symbol", bigint="n_written")
)


class Merge(NamedTuple):
    """Merge result: the fetched ``edges`` as returned by `Store.upsert`, and a ``report`` with one row per company."""

    edges: DataFrame
    report: DataFrame


def import_edges(store: Store, edges: DataFrame) -> None:
    """Bootstrap the edge table from external peer lists, keeping the highest ``id`` for each duplicate pair.

    Existing buckets are skipped, so an interrupted import can be retried and a rerun never overwrites refreshed data.
    """
    store.fill(STOCK_PEERS, peer_lists.get_latest_edges(edges))


def upsert_edges(store: Store, lists: DataFrame) -> DataFrame:
    """Upsert edges from fetched peer lists and return the `Store.upsert` result. A rerun modifies no files."""
    return store.upsert(
        STOCK_PEERS, peer_lists.edges(lists), unless="response_id = stored.response_id"
    )


def merge_lists(
    store: Store, responses: DataFrame, imported: DataFrame | None = None
) -> Merge:
    """Archive the peer responses and upsert their edges, retaining existing edges that are no longer listed.

    If ``imported`` is given, `import_edges` first bootstraps the table from it, concurrently with response parsing.
    """
    responses = responses.filter(f"data_source = '{PEERS_SOURCE}'")

    def merge() -> Merge:
        import_steps = (
            [] if imported is None else [partial(import_edges, store, imported)]
        )
        lists = run_concurrently(
            store.spark,
            [
                lambda: materialize(peer_lists.parse_peer_lists(responses)),
                *import_steps,
            ],
        )[0]
        upserted = upsert_edges(store, lists)
        return Merge(
            upserted,
            store.append(
                MERGE_REPORTS, peer_lists.build_refresh_report(lists, upserted)
            ),
        )

    return run_concurrently(store.spark, [merge, partial(archive, store, responses)])[0]


def replace_lists(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite each company's peer list with its latest valid response. Returns edge counts per company."""
    latest_lists = put_lists(
        store, peer_lists.get_latest_lists(peer_lists.parse_peer_lists(responses))
    )
    return store.append(
        REPLACE_REPORTS,
        latest_lists.selectExpr("symbol", f"size({peer_lists.PEER_SET}) AS n_written"),
    )


def put_lists(store: Store, newest: DataFrame) -> DataFrame:
    """Overwrite the peer lists of the companies in ``newest``, the output of `peer_lists.get_latest_lists`.

    The input is checkpointed so that it is evaluated only once, and then returned.
    """
    newest = checkpoint(newest)
    if partitions := store.partitions_of(STOCK_PEERS, newest):
        store.replace(
            STOCK_PEERS,
            peer_lists.replace_lists(store.read(STOCK_PEERS, partitions), newest),
            partitions,
        )
    return newest


def stage_peer_statements(
    store: Store, service: Service, responses: DataFrame
) -> DataFrame:
    """Fetch, archive and stage the statements and ratios of every peer listed in ``responses``.

    Peers are deduplicated across companies before fetching. Returns one row per request with its staged record count.
    """
    peers = checkpoint(
        peer_lists.count_peer_listings(peer_lists.parse_peer_lists(responses))
    )
    statement_responses = fetch(
        store,
        service,
        requests.plan(peers.select("symbol"), requests.PEER_DATA_REQUESTS),
    )
    fetched = staging.fetched_rows(statement_responses)
    run_concurrently(
        store.spark,
        [
            partial(archive, store, statement_responses),
            partial(staging.stage_requests, store, fetched),
        ],
    )

    staged_counts = aggregate(
        fetched, ["requested_symbol AS symbol", "request_seq"], "count(*) AS n_staged"
    )
    return (
        statement_responses.join(staged_counts, ["symbol", "request_seq"], "left")
        .join(peers, "symbol")
        .selectExpr(
            "symbol AS peer_symbol",
            "data_source",
            "period",
            "n_subjects",
            "response_id",
            "status",
            "coalesce(n_staged, 0) AS n_staged",
        )
    )
