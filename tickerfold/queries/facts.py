"""Queries that build, update and read the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerfold.datasets import (
    CASH_FLOW,
    ENTERPRISE_VALUES,
    INCOME,
    NUMERIC_DATASETS,
    RATIOS,
    TEXT_DATASETS,
)
from tickerfold.functions import bags
from tickerfold.jobs import exporting, loading
from tickerfold.plans import catalog, facts, history, search
from tickerfold.plans.valuation import Valuations
from tickerfold.queries.defaults import RUN_DATE, SEARCHES, SECOND_LOAD_DATE
from tickerfold.queries.valuation import landed_valuations
from tickerfold.session import run_concurrently
from tickerfold.sources.landing import Landing
from tickerfold.sources.store import Store
from tickerfold.tables import FACT_KEY, FINANCIAL_METRICS

# Margin keys, spelled as downstream consumers of the exported metric maps expect.
_MARGIN_KEYS = (
    "grossProfitMargin",
    "ebitMargin",
    "ebitdaMargin",
    "operatingProfitMargin",
    "pretaxProfitMargin",
    "continuousOperationsProfitMargin",
    "netProfitMargin",
)
_FISCAL_PERIOD = ("period", "fiscalyear", "fiscalquarter")


def fold_financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven numeric datasets into the enriched fact table and return one row per metric map entry."""
    dfs_by_type = Landing(spark, data_dir).by_metric_type(*NUMERIC_DATASETS)
    appended = loading.append_financial_facts(
        Store.scratch(spark), dfs_by_type, Valuations.among(dfs_by_type)
    )
    return facts.entries(
        appended, *FACT_KEY, *_FISCAL_PERIOD, "reportedcurrency", "data_source"
    )


def fold_text_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load transcripts and press releases into the text fact table, with one document per company, date and type."""
    dfs_by_type = Landing(spark, data_dir).by_metric_type(*TEXT_DATASETS)
    appended = loading.append_text_facts(Store.scratch(spark), dfs_by_type, run_date)
    metadata_expr = f"{bags.map_to_string('metadata', '|')} AS metadata"
    return appended.selectExpr(
        *FACT_KEY, *_FISCAL_PERIOD, "title", "content", metadata_expr
    )


def append_new_facts(
    spark: SparkSession, data_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Run an initial and an insert-only load, and return each fact with its run number and valuation metrics."""
    all_dfs = Landing(spark, data_dir).by_metric_type(*NUMERIC_DATASETS)
    store = Store.scratch(spark)
    initial_dfs = {
        metric_type: df.filter(history.fetched_before(second_load))
        for metric_type, df in all_dfs.items()
    }

    def run_load(run_no: int, dfs_by_type: dict[str, DataFrame]) -> DataFrame:
        appended = loading.append_financial_facts(
            store, dfs_by_type, Valuations.among(dfs_by_type)
        )
        loading.write_fact_load_report(store, dfs_by_type, appended)
        return appended.selectExpr("*", f"{run_no} AS run_no")

    valuation_metrics = (
        "numberofshares",
        "dilutedsharesoutstanding",
        "totaldebt_ev_ratio",
    )
    return (
        run_load(1, initial_dfs)
        .unionByName(run_load(2, all_dfs))
        .selectExpr(
            *FACT_KEY,
            "run_no",
            "ingest_seq",
            "size(metric_values) AS n_metrics",
            *(
                f"{bags.get_map_value('metric_values', name)} AS {name}"
                for name in valuation_metrics
            ),
        )
    )


def fold_new_loads(
    spark: SparkSession, data_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Load income statements and valuations in two runs, and return the facts built from each run's new files."""
    landing = Landing(spark, data_dir)
    store = Store.scratch(spark)

    def run_load(run_no: int, condition: str) -> DataFrame:
        batches = {
            dataset.table: landing.rows(dataset).filter(condition)
            for dataset in (INCOME, ENTERPRISE_VALUES)
        }
        run_concurrently(
            spark,
            (partial(loading.load_rows, store, *batch) for batch in batches.items()),
        )
        metric_exprs = (
            f"{bags.get_map_value('metric_values', name)} AS {name}"
            for name in ("numberofshares", "totaldebt_ev_ratio")
        )
        appended = loading.fold_tables(store, RUN_DATE)[FINANCIAL_METRICS]
        return appended.selectExpr(
            *FACT_KEY, f"{run_no} AS run_no", "ingest_seq", *metric_exprs
        )

    is_initial_load = history.fetched_before(second_load)
    return run_load(1, is_initial_load).unionByName(
        run_load(2, f"NOT {is_initial_load}")
    )


def upsert_metrics(
    spark: SparkSession, data_dir: str, second_load: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Load the initial income and ratio facts, upsert all later rows, and return the resulting metric map entries."""
    dfs_by_type = Landing(spark, data_dir).by_metric_type(INCOME, RATIOS)
    store = Store.scratch(spark)
    is_initial_load = history.fetched_before(second_load)
    loading.append_financial_facts(
        store,
        {
            metric_type: df.filter(is_initial_load)
            for metric_type, df in dfs_by_type.items()
        },
        None,
    )
    upserted = loading.apply_corrections(
        store,
        {
            metric_type: df.filter(f"NOT {is_initial_load}")
            for metric_type, df in dfs_by_type.items()
        },
    )
    metadata_cols = ("period", "ingest_seq", "action")
    return facts.entries(upserted, *FACT_KEY, *metadata_cols).select(
        *FACT_KEY, "metric", "value", *metadata_cols
    )


def metric_bag_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratio facts with their metric maps as JSON, and extract the margins from the exported JSON."""
    facts_df = facts.build_financial_facts(
        Landing(spark, data_dir).by_metric_type(RATIOS)
    )
    exported = exporting.export_metric_maps(Store.scratch(spark), facts_df).selectExpr(
        "symbol",
        "date",
        "metric_values AS bag_json",
        "size(json_object_keys(metric_values)) AS n_keys",
    )
    return facts.extract_metrics(exported, _MARGIN_KEYS, "bag_json")


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact for each company and metric type."""
    facts_df = facts.build_financial_facts(
        Landing(spark, data_dir).by_metric_type(*NUMERIC_DATASETS)
    )
    return catalog.get_latest_facts(facts_df, "period", "ingest_seq")


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that have financial facts, with coverage statistics."""
    return catalog.companies(
        facts.build_financial_facts(
            Landing(spark, data_dir).by_metric_type(*NUMERIC_DATASETS)
        )
    )


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source and derived metrics of each metric type, with completeness statistics."""
    dfs_by_type = Landing(spark, data_dir).by_metric_type(*NUMERIC_DATASETS)
    return catalog.metrics(
        facts.build_financial_facts(dfs_by_type, Valuations.among(dfs_by_type))
    )


def financial_slice(
    spark: SparkSession,
    data_dir: str,
    metric_type: str = "income",
    year: int = 2020,
    quarter: str | None = "Q2",
    symbol: str | None = None,
) -> DataFrame:
    """Return the metric map entries for one metric type and year, optionally filtered by quarter or company."""
    landing = Landing(spark, data_dir)
    datasets = [
        dataset for dataset in NUMERIC_DATASETS if dataset.metric_type == metric_type
    ]
    if not datasets:
        raise ValueError(f"There is no metric type {metric_type!r}")
    facts_df = facts.build_financial_facts(
        landing.by_metric_type(*datasets), landed_valuations(landing)
    )
    return facts.entries(
        catalog.filter_by_period(facts_df, metric_type, year, quarter, symbol),
        "symbol",
        "date",
        "period",
    )


def metric_time_series(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("revenue", "netincome", "ebitda"),
    first_year: int = 2019,
    last_year: int = 2021,
    period: str = "quarter",
) -> DataFrame:
    """Return each company's quarterly or annual series of the given income and cash flow metrics over a year range."""
    facts_df = facts.build_financial_facts(
        Landing(spark, data_dir).by_metric_type(INCOME, CASH_FLOW)
    )
    return catalog.time_series(facts_df, metrics, first_year, last_year, period)


def text_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = SEARCHES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """For each search, return the transcripts and press releases containing all its terms, scored by relevance."""
    return search.search_documents(
        facts.build_text_facts(
            Landing(spark, data_dir).by_metric_type(*TEXT_DATASETS), run_date
        ),
        searches,
    )
