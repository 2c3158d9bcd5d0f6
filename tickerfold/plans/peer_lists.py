"""Parse peer lists from API responses and convert them to company-peer edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.datasets import PEERS_SOURCE
from tickerfold.functions.json_text import deduplicate_fields
from tickerfold.operators.keys import (
    aggregate,
    first_per_key,
    match,
    replace_groups,
    union_all,
)
from tickerfold.operators.ordering import OrderedGroups
from tickerfold.operators.records import parse_successful_responses
from tickerfold.tables import STOCK_PEERS

# The distinct peers in a list, excluding nulls and the company itself.
PEER_SET = "array_except(listings.peer_symbol, array(symbol, NULL))"

# Evaluates to null for a missing peer symbol, so the filter drops those rows as well as self-references.
_IS_VALID_PEER = "peer_symbol <> symbol"


def parse_peer_lists(responses: DataFrame) -> DataFrame:
    """Parse each successful peer response into a row with a ``listings`` array. Supports batch and streaming."""
    listings_expr = f"""transform(
        transform(filter(objects, object -> size(object) > 0), object -> {deduplicate_fields("object")}),
        object -> struct(object['symbol'] AS peer_symbol, object['companyName'] AS company_name))"""
    return parse_successful_responses(
        responses.filter(f"data_source = '{PEERS_SOURCE}'")
    ).selectExpr("symbol", "response_id", "fetched_at", f"{listings_expr} AS listings")


def get_latest_lists(peer_lists: DataFrame) -> DataFrame:
    """Return the peer list with the highest ``response_id`` for each company. Supports batch and streaming."""
    latest_expr = (
        "max_by(struct(response_id, fetched_at, listings), response_id) AS newest"
    )
    return aggregate(peer_lists, ["symbol"], latest_expr).select("symbol", "newest.*")


def edges(peer_lists: DataFrame) -> DataFrame:
    """Return the latest edge for each company-peer pair, excluding self-references."""
    valid_listings = _explode_listings(peer_lists).filter(_IS_VALID_PEER)
    return first_per_key(
        valid_listings, STOCK_PEERS.key, ["response_id DESC", "position DESC"]
    ).select(*STOCK_PEERS.columns)


def get_latest_edges(peer_edges: DataFrame) -> DataFrame:
    """Deduplicate edges by company-peer pair, keeping the row with the highest ``id``."""
    return first_per_key(peer_edges, STOCK_PEERS.key, ["id DESC"])


def replace_lists(existing_edges: DataFrame, latest_lists: DataFrame) -> DataFrame:
    """Replace all edges of each company in the output of `get_latest_lists`. An empty list deletes its edges."""
    return replace_groups(existing_edges, latest_lists, edges(latest_lists), ["symbol"])


def count_peer_listings(peer_lists: DataFrame) -> DataFrame:
    """Count the distinct companies that list each peer, returning the peer as ``symbol``."""
    valid_listings = (
        _explode_listings(peer_lists)
        .filter(_IS_VALID_PEER)
        .selectExpr("peer_symbol AS symbol", "symbol AS subject")
    )
    return aggregate(
        valid_listings, ["symbol"], "count(DISTINCT subject) AS n_subjects"
    )


def build_refresh_report(peer_lists: DataFrame, upserted: DataFrame) -> DataFrame:
    """Count the processed, inserted, updated and skipped listings for each company with a fetched list."""
    listing_counts = peer_lists.selectExpr("symbol", "size(listings) AS n_listings")
    return aggregate(
        union_all(
            [listing_counts, upserted.selectExpr("symbol", "stored IS NULL AS is_new")]
        ),
        ["symbol"],
        "sum(n_listings) AS n_processed",
        "count_if(is_new) AS n_inserted",
        "count_if(NOT is_new) AS n_updated",
        "sum(n_listings) - count(is_new) AS n_skipped",
    )


def diff_peer_lists(existing_edges: DataFrame, peer_lists: DataFrame) -> DataFrame:
    """Return the peers that each list added or removed relative to the company's previous list.

    Each company's first list is compared with ``existing_edges``. Fetched lists are bounded by the response size,
    so they are compared as arrays. Stored lists are unbounded, so they are compared as rows.
    """
    response_columns = ("response_id", "symbol", "fetched_at")
    ordered = OrderedGroups.of(
        peer_lists.selectExpr(*response_columns, f"{PEER_SET} AS peers"),
        ["symbol"],
        ["response_id"],
    )

    diff_expr = """stack(2, 'added', array_except(peers, previous.peers),
        'removed', array_except(previous.peers, peers)) AS (change, changed)"""
    subsequent_changes = (
        ordered.with_previous("peers")
        .rows.selectExpr(*response_columns, diff_expr)
        .selectExpr(*response_columns, "change", "explode(changed) AS peer_symbol")
    )

    first_lists = first_per_key(ordered.rows, ["symbol"], ["response_id"])
    after = first_lists.selectExpr(
        *response_columns, "explode(peers) AS peer_symbol", "'added' AS side"
    )
    before = match(
        existing_edges.selectExpr(*STOCK_PEERS.key, "'removed' AS side"),
        first_lists.drop("peers"),
        ["symbol"],
        "inner",
    )
    initial_changes = aggregate(
        union_all([before, after]),
        [*response_columns, "peer_symbol"],
        "IF(min(side) = max(side), min(side), NULL) AS change",
    )
    return union_all(
        [initial_changes.filter("change IS NOT NULL"), subsequent_changes]
    ).select("response_id", "peer_symbol", "symbol", "fetched_at", "change")


def _explode_listings(peer_lists: DataFrame) -> DataFrame:
    return peer_lists.selectExpr(
        "symbol",
        "response_id",
        "fetched_at AS updated_at",
        "posexplode_outer(listings) AS (position, listing)",
    ).select("symbol", "response_id", "updated_at", "position", "listing.*")
