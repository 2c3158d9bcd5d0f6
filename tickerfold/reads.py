"""Read API for querying a store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first

from tickerfold.datasets import (
    DATASETS,
    ESTIMATES,
    INCOME,
    MARGINS,
    PRICE_TARGETS,
    RATIOS,
)
from tickerfold.functions.literals import literal
from tickerfold.jobs.fetching import RAW_ARCHIVE
from tickerfold.operators.keys import aggregate, prune_to_batch_keys, union_all
from tickerfold.plans import catalog, estimates, facts, peers, reports, search
from tickerfold.plans.symbols import Symbols, filter_by_symbols
from tickerfold.sources.store import Store
from tickerfold.tables import (
    FINANCIAL_METRICS,
    ORIGIN_COLUMNS,
    STOCK_PEERS,
    TEXT_METRICS,
    Table,
)

_TABLES = (
    *(dataset.table for dataset in DATASETS),
    FINANCIAL_METRICS,
    TEXT_METRICS,
    STOCK_PEERS,
)


@dataclass(frozen=True)
class Reader:
    """Reads sorted results for the given ``symbols``, or all companies. A ticker list is pushed down to the scans."""

    store: Store
    symbols: Symbols = None

    def companies(self) -> DataFrame:
        """List the companies that have financial facts."""
        return catalog.companies(self._read(FINANCIAL_METRICS)).orderBy("symbol")

    def metrics(self, metric_type: str) -> DataFrame:
        """List the metrics available for a metric type."""
        return catalog.metrics(
            _filter_by_metric_type(self._read(FINANCIAL_METRICS), metric_type)
        ).orderBy("metric")

    def financials(
        self, metric_type: str, year: int, quarter: str | None = None
    ) -> DataFrame:
        """Return facts and their metric maps for a metric type, fiscal year and optional quarter such as ``Q2``."""
        period_facts = catalog.filter_by_period(
            self._read(FINANCIAL_METRICS), metric_type, year, quarter
        )
        return period_facts.select("symbol", "date", "period", "metric_values").orderBy(
            "symbol", "date"
        )

    def time_series(
        self,
        metric_names: Sequence[str],
        first_year: int,
        last_year: int,
        period: str = "quarter",
    ) -> DataFrame:
        """Return quarterly or annual time series of stored or derived metrics, oldest first."""
        series = catalog.time_series(
            self._read(FINANCIAL_METRICS), metric_names, first_year, last_year, period
        )
        return series.orderBy("symbol", "position")

    def search(self, queries: Sequence[str]) -> DataFrame:
        """Find transcripts and press releases matching all terms of each query, ranked by corpus-wide relevance."""
        results = search.search_documents(self.store.read(TEXT_METRICS), queries)
        results = (
            results
            if self.symbols is None
            else filter_by_symbols(results, self.symbols)
        )
        return results.orderBy("search", desc("score"), *TEXT_METRICS.key)

    def peers(self) -> DataFrame:
        """Return the stored peer lists."""
        return reports.format_peer_listing(self._read(STOCK_PEERS)).orderBy(
            "symbol", "position"
        )

    def peer_metrics(self) -> DataFrame:
        """Return each peer's latest margins and revenue, read from the fact table to reflect corrections."""
        edges = self._read(STOCK_PEERS)
        facts_df = prune_to_batch_keys(
            self.store.read(FINANCIAL_METRICS),
            edges.selectExpr("peer_symbol AS symbol"),
            ["symbol"],
        )
        ratios = facts.extract_metrics(
            _filter_by_metric_type(facts_df, RATIOS.metric_type), MARGINS
        )
        income = facts.extract_metrics(
            _filter_by_metric_type(facts_df, INCOME.metric_type), ["revenue"]
        )
        return peers.compare_peers(edges, ratios, income).orderBy(*STOCK_PEERS.key)

    def price_targets(self) -> DataFrame:
        """Return each company's price targets by descending publication date, nulls first."""
        sorted_df = self._read(PRICE_TARGETS.table).orderBy(
            "symbol", desc_nulls_first("published_date"), *ORIGIN_COLUMNS
        )
        return sorted_df.select(*PRICE_TARGETS.fields)

    def estimates(self) -> DataFrame:
        """Return each company's consensus estimates by descending fiscal date."""
        return estimates.listing(self._read(ESTIMATES.table)).orderBy(
            "symbol", "position"
        )

    def row_counts(self) -> DataFrame:
        """Count the rows in every typed table, both fact tables and the peer table."""
        counts = (
            self._read(table).selectExpr(
                f"'{table.name}' AS table_name", "count(*) n_rows"
            )
            for table in _TABLES
        )
        return union_all(counts).orderBy("table_name")

    def holdings(self) -> DataFrame:
        """Count each company's rows in the `row_counts` tables and raw archive, and its financial fact metrics."""

        def select_metric_counts(table: Table) -> DataFrame:
            metric_count_expr = (
                "size(metric_values)" if table is FINANCIAL_METRICS else "int(NULL)"
            )
            return self._read(table).selectExpr(
                f"'{table.name}' AS table_name", "symbol", f"{metric_count_expr} AS n"
            )

        combined_df = union_all(map(select_metric_counts, (*_TABLES, RAW_ARCHIVE)))
        return aggregate(
            combined_df,
            ["table_name", "symbol"],
            "count(*) AS n_rows",
            "sum(n) AS n_metrics",
        )

    def _read(self, table: Table) -> DataFrame:
        df = self.store.read(table)
        return df if self.symbols is None else filter_by_symbols(df, self.symbols)


def _filter_by_metric_type(facts_df: DataFrame, metric_type: str) -> DataFrame:
    return facts_df.filter(f"metric_type = {literal(metric_type)}")
