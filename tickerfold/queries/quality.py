"""Load audits and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    BALANCE,
    CASH_FLOW,
    DATASETS,
    ENTERPRISE_VALUES,
    ESTIMATES,
    INCOME,
    RATIOS,
    STATEMENTS,
)
from tickerfold.jobs.loading import LOAD_AUDIT
from tickerfold.plans import audit, quality
from tickerfold.sources.landing import Landing, get_landing_table_name
from tickerfold.sources.store import Store


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of inserted, skipped and rejected row counts per daily run and table."""
    dfs_by_table = Landing(spark, data_dir).by_table(
        *STATEMENTS, RATIOS, ESTIMATES, ENTERPRISE_VALUES
    )
    return Store.scratch(spark).replace(
        LOAD_AUDIT, audit.summarize_daily_loads(dfs_by_table)
    )


def skipped_row_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each income row skipped by the loader as a duplicate, a restatement or a period conflict."""
    return audit.classify_skipped_rows(Landing(spark, data_dir).rows(INCOME))


def statement_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of restated balance sheets, with each version's validity interval."""
    return audit.build_version_history(
        Landing(spark, data_dir).rows(BALANCE),
        "totalassets",
        "totaldebt",
        "totalstockholdersequity",
    )


def normalize_filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the filing dates of all statements and compute their filing and fetch lags."""
    return audit.compute_filing_lags(Landing(spark, data_dir).by_table(*STATEMENTS))


def statement_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounting identity violations in the stored statements and enterprise values."""
    return quality.find_identity_violations(
        Landing(spark, data_dir).by_table(*STATEMENTS, ENTERPRISE_VALUES)
    )


def cross_statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting dates on which a statement is missing or the three statements are inconsistent."""
    landing = Landing(spark, data_dir)
    return quality.find_statement_conflicts(
        landing.rows(INCOME), landing.rows(BALANCE), landing.rows(CASH_FLOW)
    )


def annual_quarter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each company's four quarterly revenues sum to its reported annual revenue."""
    return quality.reconcile_annual_revenue(Landing(spark, data_dir).rows(INCOME))


def missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarters missing from each company's statement history, for backfilling."""
    return quality.find_missing_quarters(
        Landing(spark, data_dir).by_table(*STATEMENTS, RATIOS)
    )


def metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each company's quarterly history, such as unit errors or spurious zeros."""
    income = Landing(spark, data_dir).rows(INCOME)
    return quality.find_outliers(
        income, ["revenue", "operatingexpenses", "weightedaverageshsout"]
    )


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded or lowercase tickers in the landing tables, which split a company's history across keys."""
    landing = Landing(spark, data_dir)
    return quality.find_ticker_variants(
        {get_landing_table_name(dataset): landing.raw(dataset) for dataset in DATASETS}
    )
