"""Queries for analyst price targets and consensus estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    ENTERPRISE_VALUES,
    ESTIMATES,
    INCOME,
    PRICE_TARGETS,
    TRANSCRIPTS,
)
from tickerfold.jobs.price_targets import append_targets, repair_targets
from tickerfold.plans import estimates, price_targets, reports, sketches
from tickerfold.queries.defaults import RUN_DATE
from tickerfold.sources.landing import Landing
from tickerfold.sources.store import Store

_TARGET = ("symbol", "published_date", "analyst_name", "price_target")


def dedup_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price target log and count the duplicates removed for each target."""
    deduplicated = repair_targets(
        Store.scratch(spark), Landing(spark, data_dir).rows(PRICE_TARGETS)
    )
    return deduplicated.select("ingest_seq", *_TARGET, "analyst_company", "n_removed")


def refresh_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored log, append newly fetched targets without duplicates, and return the table."""
    store = Store.scratch(spark)
    _refresh_targets(store, Landing(spark, data_dir))
    price_cols = ("adj_price_target", "price_when_posted")
    news_cols = ("news_url", "news_title", "news_publisher", "news_base_url")
    return store.read(PRICE_TARGETS.table).selectExpr(
        *_TARGET,
        *price_cols,
        "analyst_company",
        *news_cols,
        "bullish",
        "response_id IS NOT NULL AS is_new",
    )


def price_target_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly fetched targets and return the processed, inserted and skipped counts per company."""
    return _refresh_targets(Store.scratch(spark), Landing(spark, data_dir))


def price_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's price targets, newest first."""
    return price_targets.listing(_read_targets(Landing(spark, data_dir)))


def price_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored price target as report text."""
    return reports.price_targets(
        _read_targets(Landing(spark, data_dir)), "ingest_seq", "symbol"
    )


def price_target_consensus(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute each company's consensus from every analyst's latest target in the year up to ``as_of``."""
    return price_targets.compute_consensus(
        _read_targets(Landing(spark, data_dir)), as_of
    )


def consensus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analyst consensus as of each month end."""
    return price_targets.compute_monthly_consensus(
        _read_targets(Landing(spark, data_dir))
    )


def price_target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each target as an initiation, raise, cut or reiteration by the same analyst."""
    return price_targets.classify_revisions(_read_targets(Landing(spark, data_dir)))


def analyst_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score analysts by the accuracy of their targets against the share price a year later."""
    landing = Landing(spark, data_dir)
    return price_targets.build_analyst_scorecard(
        _read_targets(landing), landing.rows(ENTERPRISE_VALUES)
    )


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price target to the latest quarterly results available when it was published."""
    landing = Landing(spark, data_dir)
    return price_targets.with_point_in_time_results(
        _read_targets(landing), landing.rows(INCOME)
    )


def earnings_call_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in price targets around each earnings call."""
    landing = Landing(spark, data_dir)
    return price_targets.compute_earnings_call_reaction(
        _read_targets(landing), landing.rows(TRANSCRIPTS)
    )


def bullish_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of bullish targets by firm and year, with subtotals and a grand total."""
    return price_targets.compute_bullish_shares(_read_targets(Landing(spark, data_dir)))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies, analysts and company-analyst pairs per month, per year and overall."""
    return sketches.estimate_coverage(Landing(spark, data_dir).rows(PRICE_TARGETS))


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for about one percent or more of the price target feed."""
    return sketches.find_frequent_symbols(Landing(spark, data_dir).rows(PRICE_TARGETS))


def analyst_estimate_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's stored consensus estimates by descending fiscal date."""
    return estimates.listing(Landing(spark, data_dir).rows(ESTIMATES))


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in the revenue consensus and its spread for each fiscal year."""
    return estimates.compute_revisions(Landing(spark, data_dir).rows(ESTIMATES))


def estimate_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each annual result with the last consensus estimate before its filing date."""
    landing = Landing(spark, data_dir)
    return estimates.compute_surprises(landing.rows(INCOME), landing.rows(ESTIMATES))


def _read_targets(landing: Landing) -> DataFrame:
    return price_targets.deduplicate_targets(landing.rows(PRICE_TARGETS))


def _refresh_targets(store: Store, landing: Landing) -> DataFrame:
    return append_targets(
        store,
        landing.responses(),
        price_targets.fill_null_strings(landing.rows(PRICE_TARGETS)),
    )
