"""Queries that maintain the peer graph and compare companies with their peers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    ENTERPRISE_VALUES,
    INCOME,
    RATIOS,
    TEXT_DATASETS,
    TRANSCRIPTS,
)
from tickerfold.jobs import peers as jobs
from tickerfold.operators.keys import with_upsert_actions
from tickerfold.plans import facts, peer_graph, peer_lists, peers, reports, trends
from tickerfold.queries.defaults import RUN_DATE
from tickerfold.sources.landing import Landing
from tickerfold.sources.service import RecordedService
from tickerfold.sources.store import Store
from tickerfold.tables import STOCK_PEERS


def peer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest margins and revenue of each company's peers."""
    landing = Landing(spark, data_dir)
    return peers.compare_peers(
        peer_lists.get_latest_edges(landing.peers()),
        landing.rows(RATIOS),
        landing.rows(INCOME),
    )


def peer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the peer comparison as report text, with revenue in millions and margins as percentages."""
    return reports.format_peer_comparison(peer_metrics(spark, data_dir))


def unloaded_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peers that are excluded from the comparison because their ratios still need to be fetched."""
    landing = Landing(spark, data_dir)
    return peers.find_peers_without_ratios(landing.peers(), landing.rows(RATIOS))


def peer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's stored peers in order, with the date each was last updated."""
    return reports.format_peer_listing(Landing(spark, data_dir).peers())


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's latest margins against those of its peers."""
    landing = Landing(spark, data_dir)
    return peers.benchmark_margins(landing.peers(), landing.rows(RATIOS))


def peer_implied_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each company at its peers' median multiple of enterprise value to TTM revenue."""
    landing = Landing(spark, data_dir)
    ttm_df = trends.compute_ttm(landing.rows(INCOME))
    return peers.compute_implied_valuation(
        landing.peers(), ttm_df, landing.rows(ENTERPRISE_VALUES)
    )


def peer_mentions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count mentions of each listed peer in a company's earnings call transcripts and press releases."""
    landing = Landing(spark, data_dir)
    return peers.mentions(
        landing.peers(),
        facts.build_text_facts(landing.by_metric_type(*TEXT_DATASETS), run_date),
    )


def refresh_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched peer lists into the stored edges and return the table with each edge's upsert action."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    fetched_edges = jobs.merge_lists(store, landing.responses(), landing.peers()).edges
    return with_upsert_actions(
        store.read(STOCK_PEERS), fetched_edges, STOCK_PEERS.key, "updated"
    ).drop("response_id")


def peer_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched peer lists and return inserted, updated and skipped counts per company."""
    landing = Landing(spark, data_dir)
    return jobs.merge_lists(
        Store.scratch(spark), landing.responses(), landing.peers()
    ).report


def replace_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each company's peer list with the latest fetched list and return the table."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    jobs.import_edges(store, landing.peers())
    jobs.replace_lists(store, landing.responses())
    return store.read(STOCK_PEERS).selectExpr(
        "* EXCEPT (response_id)", "response_id IS NOT NULL AS refreshed"
    )


def refresh_peers_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the peer lists, fetch and stage each peer's statements and ratios once, and return the requests."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)
    responses = landing.responses()
    jobs.merge_lists(store, responses, landing.peers())
    return jobs.stage_peer_statements(store, RecordedService(responses), responses)


def peer_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peers added to or removed from a company's list by each successful refresh."""
    landing = Landing(spark, data_dir)
    return peer_lists.diff_peer_lists(
        landing.peers(), peer_lists.parse_peer_lists(landing.responses())
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components of mutual peer listings."""
    return peer_graph.find_peer_groups(Landing(spark, data_dir).peers())


def peer_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify benchmark companies by their PageRank in the peer graph."""
    return peer_graph.compute_centrality(Landing(spark, data_dir).peers())


def peer_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's hop count from companies that had a full run. Only full runs request transcripts."""
    landing = Landing(spark, data_dir)
    return peer_graph.compute_crawl_depth(
        landing.peers(),
        landing.responses().filter(f"data_source = '{TRANSCRIPTS.source}'"),
    )


def peer_suggestions(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Suggest new peers for each company from its second-degree peers."""
    return peer_graph.suggest_peers(Landing(spark, data_dir).peers(), limit)
