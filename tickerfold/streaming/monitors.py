"""Streaming jobs that maintain current-state tables, regardless of the order in which rows arrive.

Each is a streaming aggregation in update mode. It keeps one state entry per company or hour, and a micro-batch emits
only the entries it updated. The counts increase monotonically, so they also serve as row versions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickerfold.jobs.peers import put_lists
from tickerfold.operators.keys import aggregate
from tickerfold.plans import peer_lists
from tickerfold.plans.responses import summarize_hourly_health
from tickerfold.sources.store import Store
from tickerfold.streaming.job import StreamJob
from tickerfold.tables import STOCK_PEERS, Table, columns

FETCH_HEALTH = Table(
    "fetch_health",
    columns(
        string="data_source",
        timestamp="hour_start",
        bigint="n_requests n_ok n_empty n_malformed n_rate_limited n_failed n_records",
    ),
    key=("data_source", "hour_start"),
    version="n_requests",
)

_LATEST_ROW_COLUMNS = columns(
    date="date",
    string="period",
    bigint="ingest_seq",
    double="grossprofitmargin ebitdamargin netprofitmargin",
)
CURRENT_MARGINS = Table(
    "current_margins",
    {"symbol": "string", **_LATEST_ROW_COLUMNS, "n_seen": "bigint"},
    key=("symbol",),
    version="n_seen",
)


def fetch_health(store: Store, responses_df: DataFrame) -> StreamJob:
    """Build a job that maintains `FETCH_HEALTH`: rate limiting, failures and unusable responses by dataset and hour."""
    return StreamJob(
        store,
        FETCH_HEALTH.name,
        summarize_hourly_health(responses_df),
        partial(store.append, FETCH_HEALTH),
        "update",
    )


def current_margins(store: Store, ratios_df: DataFrame) -> StreamJob:
    """Build a job that maintains `CURRENT_MARGINS`. Margins ignore restatements and late rows for older periods."""
    latest_df = aggregate(
        ratios_df.filter("symbol IS NOT NULL"),
        ["symbol"],
        f"max_by(struct({', '.join(_LATEST_ROW_COLUMNS)}), struct(date, ~ingest_seq)) AS latest",
        "count(*) AS n_seen",
    ).select("symbol", "latest.*", "n_seen")
    return StreamJob(
        store,
        CURRENT_MARGINS.name,
        latest_df,
        partial(store.append, CURRENT_MARGINS),
        "update",
    )


def build_current_peers_job(store: Store, responses_df: DataFrame) -> StreamJob:
    """Build a job that maintains the peer edge table from each company's list with the highest ``response_id``."""
    latest_lists_df = peer_lists.get_latest_lists(
        peer_lists.parse_peer_lists(responses_df)
    )
    return StreamJob(
        store, STOCK_PEERS.name, latest_lists_df, partial(put_lists, store), "update"
    )
