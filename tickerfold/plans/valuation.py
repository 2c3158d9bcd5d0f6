"""Join financial statements to market valuations and compute derived metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerfold.datasets import CASH_FLOW_MODELS, ENTERPRISE_VALUES
from tickerfold.functions import ratios
from tickerfold.functions.periods import IS_QUARTER
from tickerfold.operators.keys import (
    aggregate,
    prune_to_batch_keys,
    top_per_key,
    union_all,
)
from tickerfold.operators.lookup import join_nearest_in_year, match_tier_expr
from tickerfold.plans import history
from tickerfold.tables import FACT_KEY, ORIGIN_COLUMNS

MARKET_FIELDS = (
    "enterprisevalue",
    "numberofshares",
    "addtotaldebt",
    "marketcapitalization",
)


def with_market_values(
    df: DataFrame, enterprise_values: DataFrame, *fields: str
) -> DataFrame:
    """Add an ``ev`` struct with the given fields from the enterprise value row that best matches by date."""
    return join_nearest_in_year(df, ev=_select_candidates(enterprise_values, *fields))


@dataclass(frozen=True)
class Valuations:
    """The two lookup datasets used to enrich statements with valuations."""

    enterprise_values: DataFrame
    cash_flow_models: DataFrame

    @classmethod
    def among(cls, dfs_by_type: Mapping[str, DataFrame]) -> Valuations:
        """Select the valuation datasets from DataFrames keyed by metric type."""
        return cls(
            dfs_by_type[ENTERPRISE_VALUES.metric_type],
            dfs_by_type[CASH_FLOW_MODELS.metric_type],
        )

    def near(self, batch: DataFrame) -> Valuations:
        """Prune both datasets to the symbols in ``batch`` if it is small, to avoid processing unrelated companies."""
        tables = (self.enterprise_values, self.cash_flow_models)
        return Valuations(
            *(prune_to_batch_keys(table, batch, ["symbol"]) for table in tables)
        )

    def attach(self, df: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        """Add ``ev`` and ``dcf`` structs, each matched independently by same day, then same month, then same year."""
        return join_nearest_in_year(
            df,
            sort_by,
            ev=_select_candidates(self.enterprise_values, *MARKET_FIELDS, "stockprice"),
            dcf=_select_candidates(self.cash_flow_models, "dilutedsharesoutstanding"),
        )


def match_valuations(statements: DataFrame, valuations: Valuations) -> DataFrame:
    """Return the matched valuations and their date match tiers for each deduplicated statement."""
    return valuations.attach(
        history.deduplicate_keep_first(statements).select("symbol", "date")
    ).selectExpr(
        "symbol",
        "date",
        f"{match_tier_expr('ev')} AS ev_tier",
        "ev.date AS ev_date",
        *(f"ev.{name}" for name in MARKET_FIELDS),
        f"{match_tier_expr('dcf')} AS dcf_tier",
        "dcf.date AS dcf_date",
        "dcf.dilutedsharesoutstanding",
    )


def derive_metrics(enriched: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and all derived metrics from a wide DataFrame enriched by `Valuations.attach`."""
    formulas = ratios.derived_metrics(enriched.columns)
    return enriched.selectExpr(
        *keep_cols, *(f"{formula} AS {name}" for name, formula in formulas.items())
    )


def compute_statement_metrics(
    dfs_by_type: Mapping[str, DataFrame], valuations: Valuations
) -> DataFrame:
    """Derive metrics from each individual statement and its valuation, returning one row per metric."""
    inputs = union_all(
        df.selectExpr(f"'{metric_type}' AS metric_type", *_get_formula_columns(df))
        for metric_type, df in dfs_by_type.items()
    )
    statements = history.deduplicate_keep_first(
        inputs.filter("date IS NOT NULL"), FACT_KEY
    )
    return history.unpivot_metrics(
        derive_metrics(valuations.attach(statements), *FACT_KEY),
        FACT_KEY,
        ratios.DERIVED_METRICS,
    )


def compute_combined_ratios(
    dfs_by_type: Mapping[str, DataFrame], valuations: Valuations
) -> DataFrame:
    """Merge statements into one row per company and date, and compute all derived metrics.

    For columns shared by several statements, such as net income, the first non-null value in ``dfs_by_type`` order
    is used. The share price comes from the valuation unless a statement provides one.
    """
    statements = union_all(
        df.selectExpr(f"{priority} AS rank", *_get_formula_columns(df))
        for priority, df in enumerate(dfs_by_type.values())
    )
    input_cols = [name for name in statements.columns if name in ratios.INPUT_COLUMNS]
    merged = aggregate(
        history.deduplicate_keep_first(
            statements.filter("date IS NOT NULL"), [*history.REPORT_KEY, "rank"]
        ),
        history.REPORT_KEY,
        *(
            f"min_by({name}, rank) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in input_cols
        ),
    )
    price_cols = [
        *(name for name in ratios.INPUTS["price"] if name in input_cols),
        "ev.stockprice",
    ]
    enriched = valuations.attach(merged)
    other_cols = (name for name in enriched.columns if name != "stockprice")
    return derive_metrics(
        enriched.selectExpr(
            *other_cols, f"coalesce({', '.join(price_cols)}) AS stockprice"
        ),
        *history.REPORT_KEY,
    )


def get_top_fcf_yields(
    cash_flows: DataFrame, enterprise_values: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` free cash flow yields per calendar quarter, using each company's latest report in it."""
    quarterly = history.dated(cash_flows).filter(
        f"{IS_QUARTER} AND freecashflow IS NOT NULL"
    )
    enriched = with_market_values(quarterly, enterprise_values, "marketcapitalization")
    yields = aggregate(
        enriched.filter("ev.marketcapitalization > 0"),
        ["trunc(date, 'quarter') AS quarter_start", "symbol"],
        "max(date) AS date",
        "max_by(freecashflow / ev.marketcapitalization, date) AS fcf_yield",
    )
    top_yields = top_per_key(
        yields, ["quarter_start"], ["fcf_yield DESC", "symbol"], top_n, "position"
    )
    return top_yields.select("quarter_start", "position", "symbol", "date", "fcf_yield")


def _select_candidates(valuations: DataFrame, *fields: str) -> DataFrame:
    return history.dated(valuations).select(*history.REPORT_KEY, *fields)


def _get_formula_columns(df: DataFrame) -> list[str]:
    return [
        *history.REPORT_KEY,
        *(
            name
            for name in df.columns
            if name in ORIGIN_COLUMNS or name in ratios.INPUT_COLUMNS
        ),
    ]
