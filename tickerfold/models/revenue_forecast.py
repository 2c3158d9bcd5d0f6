"""Forecast a company's next-quarter revenue from its own trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.operators.keys import aggregate, over_clause
from tickerfold.plans import history

_DAYS_PER_QUARTER = 365.25 / 4
_LEVEL_QUARTERS = 3


def backtest(income: DataFrame, min_quarters: int = 9) -> DataFrame:
    """Hold out each company's latest quarter and forecast its revenue from the earlier ones.

    Each past quarter's log revenue is projected forward at the company's year-on-year growth rate. The forecast is
    the seasonal baseline plus a level adjustment from the residuals of recent quarters. Growth, baseline and level
    are all medians, so they are robust to outliers such as values in the wrong units. The previous quarter's revenue
    is returned as a naive benchmark.
    """
    by_symbol = over_clause(["symbol"])
    series = (
        history.get_quarterly_rows(income)
        .filter("revenue > 0")
        .selectExpr(
            "symbol",
            "date",
            "revenue",
            f"row_number() {over_clause(['symbol'], ['date DESC'])} - 1 AS rows_back",
            f"int(round(datediff(max(date) {by_symbol}, date) / {_DAYS_PER_QUARTER}D)) AS quarters_back",
        )
        # The forecast uses only `known`, where the held-out revenue is null to prevent target leakage.
        .selectExpr(
            "*",
            "IF(rows_back > 0, ln(revenue), NULL) AS known",
            "quarters_back % 4 AS season",
        )
    )
    prior_year_window = over_clause(
        ["symbol"], ["quarters_back"], "RANGE BETWEEN 4 FOLLOWING AND 4 FOLLOWING"
    )
    components = (
        series.selectExpr(
            "*", f"known - avg(known) {prior_year_window} AS yearly_growth"
        )
        .selectExpr(
            "*",
            f"known + coalesce(median(yearly_growth) {by_symbol}, 0) * quarters_back / 4 AS carried",
        )
        .selectExpr(
            "*", f"median(carried) {over_clause(['symbol', 'season'])} AS usual"
        )
    )
    level = f"median(carried - usual) FILTER (WHERE rows_back <= {_LEVEL_QUARTERS})"
    seasonal = "coalesce(max(usual) FILTER (WHERE rows_back = 0), avg(usual))"
    return (
        aggregate(
            components,
            ["symbol"],
            "count(*) AS n_quarters",
            "max(date) AS date",
            "max(revenue) FILTER (WHERE rows_back = 0) AS actual_revenue",
            "max(revenue) FILTER (WHERE rows_back = 1) AS naive_revenue",
            f"exp(greatest(-700, least(700, {level} + {seasonal}))) AS forecast_revenue",
        )
        .filter(f"n_quarters >= {min_quarters}")
        .drop("n_quarters")
    )
