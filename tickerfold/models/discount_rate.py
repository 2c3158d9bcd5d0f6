"""Solve for the market-implied discount rate of a discounted cash flow (DCF) forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.functions.literals import literals
from tickerfold.operators.keys import aggregate
from tickerfold.plans import history

# Bisect on log(rate - growth), covering almost the full range of a double.
# After 64 iterations the interval is narrower than double precision.
_LOG_RANGE = 700
_BISECTION_ITERATIONS = 64


def solve_implied_rates(
    dcf_models: DataFrame, first_year: int = 2025, n_years: int = 5
) -> DataFrame:
    """Find the rate per company at which the discounted cash flows and terminal value sum to its market value.

    With positive cash flows, present value decreases monotonically from infinity to zero as the rate rises above
    long-term growth, so the solution is unique. It is found by bisection in a SQL expression.
    """
    years = [str(first_year + offset) for offset in range(n_years)]
    flow_cols = [f"flow_{year}" for year in years]
    final_year_filter = f"FILTER (WHERE year = '{years[-1]}')"
    companies = aggregate(
        history.deduplicate_keep_first(
            dcf_models.filter(f"year IN ({literals(years)})"), ["symbol", "year"]
        ),
        ["symbol"],
        *(
            f"max(freecashflow) FILTER (WHERE year = '{year}') AS {column}"
            for year, column in zip(years, flow_cols)
        ),
        f"max(longtermgrowthrate / 100) {final_year_filter} AS growth",
        f"max(price * dilutedsharesoutstanding + netdebt) {final_year_filter} AS market_value",
        f"max(wacc / 100) {final_year_filter} AS model_rate",
    ).filter(
        " AND ".join(
            [
                *(f"{column} > 0" for column in flow_cols),
                "market_value > 0",
                "growth >= 0",
            ]
        )
    )

    present_value = f"{flow_cols[-1]} * (1 + growth) / exp(guess)"
    for column in reversed(flow_cols):
        present_value = f"({column} + {present_value}) / (1 + growth + exp(guess))"
    log_spread = f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D,
        (guess, step) -> guess + IF({present_value} > market_value, 1, -1) * {_LOG_RANGE} / pow(2, step))"""
    return companies.selectExpr(
        "symbol",
        "market_value",
        f"growth + exp({log_spread}) AS implied_rate",
        "model_rate",
    )
