"""Queries for valuations, derived metrics and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    CASH_FLOW,
    CASH_FLOW_MODELS,
    ENTERPRISE_VALUES,
    INCOME,
    PRICE_TARGETS,
    RATIOS,
    STATEMENTS,
)
from tickerfold.plans import (
    price_targets,
    screens,
    sketches,
    snapshot,
    trends,
    valuation,
)
from tickerfold.queries.defaults import RUN_DATE
from tickerfold.sources.landing import Landing


def landed_valuations(landing: Landing) -> valuation.Valuations:
    """Read the enterprise values and cash flow models from a landing folder."""
    return valuation.Valuations(
        landing.rows(ENTERPRISE_VALUES), landing.rows(CASH_FLOW_MODELS)
    )


def attach_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each income statement to the enterprise value and cash flow model that best match its date."""
    landing = Landing(spark, data_dir)
    return valuation.match_valuations(landing.rows(INCOME), landed_valuations(landing))


def derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's valuation, interest coverage, leverage and cash yield metrics, as in the fact table."""
    landing = Landing(spark, data_dir)
    return valuation.compute_statement_metrics(
        landing.by_metric_type(*STATEMENTS, RATIOS), landed_valuations(landing)
    )


def cross_statement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the statements into one row per company and date, and compute all thirteen derived metrics."""
    landing = Landing(spark, data_dir)
    return valuation.compute_combined_ratios(
        landing.by_metric_type(*STATEMENTS, RATIOS), landed_valuations(landing)
    )


def fcf_yield_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the highest free cash flow yields in each calendar quarter."""
    landing = Landing(spark, data_dir)
    return valuation.get_top_fcf_yields(
        landing.rows(CASH_FLOW), landing.rows(ENTERPRISE_VALUES), top
    )


def company_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return one row per company with its latest statements, valuation, mean price target and peer count."""
    landing = Landing(spark, data_dir)
    active_targets = price_targets.get_active_targets(
        price_targets.deduplicate_targets(landing.rows(PRICE_TARGETS)), as_of
    )
    return snapshot.build_snapshot(
        landing.by_metric_type(*STATEMENTS, ENTERPRISE_VALUES),
        active_targets,
        landing.peers(),
    )


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rolling four-quarter totals at every reporting date."""
    return trends.compute_ttm(Landing(spark, data_dir).rows(INCOME)).drop("all_filed")


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-on-quarter and year-on-year growth without comparing across gaps in the history."""
    return trends.growth(Landing(spark, data_dir).rows(INCOME))


def financial_strength_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's quarterly Piotroski F-score from nine profitability, funding and efficiency tests."""
    return screens.compute_piotroski_scores(
        *map(Landing(spark, data_dir).rows, STATEMENTS)
    )


def earnings_yield_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-quarter returns of earnings yield quintiles, formed quarterly from earnings already filed."""
    landing = Landing(spark, data_dir)
    return screens.backtest_earnings_yield(
        landing.rows(INCOME), landing.rows(ENTERPRISE_VALUES)
    )


def market_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's market-wide percentile ranks for profitability and liquidity per quarter."""
    return trends.compute_market_ranks(Landing(spark, data_dir).rows(RATIOS))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles of each reported ratio per year."""
    return sketches.estimate_yearly_quantiles(Landing(spark, data_dir).rows(RATIOS))
