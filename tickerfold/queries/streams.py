"""Queries that replay a landing folder's history through the streaming jobs.

Landed rows are delivered in batches, in arrival order. The job is stopped after each batch and restarted from its
checkpoint, and the query returns the final output table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    BALANCE,
    CASH_FLOW,
    INCOME,
    NEWS,
    PRICE_TARGETS,
    RATIOS,
    Dataset,
)
from tickerfold.functions import bags
from tickerfold.jobs.peers import import_edges
from tickerfold.operators.keys import union_all
from tickerfold.queries.valuation import landed_valuations
from tickerfold.session import run_concurrently
from tickerfold.sources.landing import Landing
from tickerfold.sources.store import Store
from tickerfold.streaming import loads, monitors, targets
from tickerfold.streaming.job import read_landing_stream, read_response_stream
from tickerfold.streaming.replay import DELIVERIES, ReplayFeed, replay
from tickerfold.tables import FINANCIAL_METRICS, STOCK_PEERS

_HEADLINE_AMOUNTS = {
    INCOME: "revenue",
    BALANCE: "totalassets",
    CASH_FLOW: "freecashflow",
}
_INCOME_METRICS = (
    "sales",
    "numberofshares",
    "dilutedsharesoutstanding",
    "ev_sales_ratio",
    "ev_ebit_ratio",
    "ebitda_interestexpense_ratio",
    "ebit_interestexpense_ratio",
    "totaldebt_ev_ratio",
)


def stream_statement_load(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the three statements into the store, deduplicated by key, and return each row's headline amount."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)

    def load_statement(dataset: Dataset, amount_col: str) -> DataFrame:
        feed, stream_df = _create_landing_feed(landing, dataset)
        replay(
            loads.build_typed_load_job(store, dataset, stream_df),
            feed,
            deliveries=deliveries,
        )
        return store.read(dataset.table).selectExpr(
            f"'{dataset.table_name}' AS table_name",
            "symbol",
            "date",
            "ingest_seq",
            "period",
            f"{amount_col} AS amount",
        )

    return union_all(
        run_concurrently(
            spark,
            (partial(load_statement, *item) for item in _HEADLINE_AMOUNTS.items()),
        )
    )


def stream_price_target_load(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Append deduplicated price targets with a bullish flag as they arrive, and return the table."""
    store = Store.scratch(spark)
    feed, stream_df = _create_landing_feed(Landing(spark, data_dir), PRICE_TARGETS)
    replay(
        loads.build_price_target_load_job(store, stream_df), feed, deliveries=deliveries
    )
    key_cols = ("symbol", "published_date", "analyst_name", "price_target")
    return store.read(PRICE_TARGETS.table).select(
        *key_cols, "ingest_seq", "price_when_posted", "analyst_company", "bullish"
    )


def stream_fact_enrichment(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Transform incoming income statements into enriched facts and return their derived metrics."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    feed, stream_df = _create_landing_feed(landing, INCOME)
    replay(
        loads.build_fact_enrichment_job(
            store, INCOME, stream_df, landed_valuations(landing)
        ),
        feed,
        deliveries=deliveries,
    )
    return store.read(FINANCIAL_METRICS).selectExpr(
        "symbol",
        "date",
        "ingest_seq",
        *(
            f"{bags.get_map_value('metric_values', name)} AS {name}"
            for name in _INCOME_METRICS
        ),
    )


def stream_latest_margins(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Update each company's latest margins as ratio rows arrive."""
    store = Store.scratch(spark)
    feed, stream_df = _create_landing_feed(Landing(spark, data_dir), RATIOS)
    replay(monitors.current_margins(store, stream_df), feed, deliveries=deliveries)
    return store.read(monitors.CURRENT_MARGINS)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Monitor the fetch log in hourly windows for rate limiting, failures and unusable responses."""
    store = Store.scratch(spark)
    feed, responses = _create_response_feed(Landing(spark, data_dir))
    replay(monitors.fetch_health(store, responses), feed, deliveries=deliveries)
    return store.read(monitors.FETCH_HEALTH)


def stream_peer_lists(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Update the peer graph as raw peer responses arrive, replacing each affected company's list."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    import_edges(store, landing.peers())
    feed, responses = _create_response_feed(landing)
    replay(
        monitors.build_current_peers_job(store, responses), feed, deliveries=deliveries
    )
    return store.read(STOCK_PEERS).drop("response_id")


def stream_target_sentiment(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Maintain weekly counts of bullish price targets per company as they arrive."""
    store = Store.scratch(spark)
    feed, stream_df = _create_landing_feed(Landing(spark, data_dir), PRICE_TARGETS)
    replay(
        targets.build_weekly_sentiment_job(store, stream_df),
        feed,
        deliveries=deliveries,
    )
    return store.read(targets.WEEKLY_SENTIMENT)


def stream_news_target_match(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Join incoming price targets to the press release dates that shortly precede them."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    news_feed, news_df = _create_landing_feed(landing, NEWS)
    target_feed, targets_df = _create_landing_feed(landing, PRICE_TARGETS)
    replay(
        targets.build_news_match_job(store, news_df, targets_df),
        news_feed,
        target_feed,
        deliveries=deliveries,
    )
    return store.read(targets.NEWS_MATCHES)


def _create_landing_feed(
    landing: Landing, dataset: Dataset
) -> tuple[ReplayFeed, DataFrame]:
    feed = ReplayFeed(landing.raw(dataset))
    return feed, read_landing_stream(landing.spark, feed.folder, dataset)


def _create_response_feed(landing: Landing) -> tuple[ReplayFeed, DataFrame]:
    feed = ReplayFeed(landing.responses(), "response_id")
    return feed, read_response_stream(landing.spark, feed.folder)
