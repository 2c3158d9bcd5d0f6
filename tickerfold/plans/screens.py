"""Market-wide stock screens: Piotroski F-scores and an earnings yield backtest.

Windows partitioned by symbol run after deduplication, when each company has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.operators.keys import aggregate, first_per_key, over_clause
from tickerfold.operators.ordering import median_expr, with_position
from tickerfold.plans import history, trends
from tickerfold.plans.history import REPORT_KEY

_RATIOS = {
    "roa": ("netincome", "totalassets"),
    "liquidity": ("totalcurrentassets", "totalcurrentliabilities"),
    "margin": ("grossprofit", "revenue"),
    "turnover": ("revenue", "totalassets"),
    "leverage": ("longtermdebt", "totalassets"),
}
_PIOTROSKI_TESTS = {
    "profitable": "netincome > 0",
    "cash_positive": "cashfromoperations > 0",
    "cash_backed": "cashfromoperations > netincome",
    "roa_up": "roa > prior.roa",
    "liquidity_up": "liquidity > prior.liquidity",
    "margin_up": "margin > prior.margin",
    "turnover_up": "turnover > prior.turnover",
    "leverage_down": "leverage < prior.leverage",
    "no_dilution": "weightedaverageshsout <= prior.weightedaverageshsout",
}
_MAX_EARNINGS_AGE_DAYS = 365


def compute_piotroski_scores(
    income: DataFrame, balance: DataFrame, cash_flow: DataFrame
) -> DataFrame:
    """Evaluate the nine Piotroski tests for each quarter with all three statements. ``score`` counts those passed.

    Six tests compare against the prior-year report, dated ``prior_date``. A test is null, and excluded from
    ``n_tested``, if an input is missing or a denominator is not positive.
    """

    def select_quarterly(df: DataFrame, *cols: str) -> DataFrame:
        return history.get_quarterly_rows(df).select(*REPORT_KEY, *cols)

    join_keys = list(REPORT_KEY)
    balance_cols = (
        "totalassets",
        "totalcurrentassets",
        "totalcurrentliabilities",
        "longtermdebt",
    )
    reports = (
        select_quarterly(
            income, "netincome", "revenue", "grossprofit", "weightedaverageshsout"
        )
        .join(select_quarterly(balance, *balance_cols), join_keys)
        .join(select_quarterly(cash_flow, "cashfromoperations"), join_keys)
    )
    ratio_exprs = (
        f"IF({denom} > 0, {numer} / {denom}, NULL) AS {name}"
        for name, (numer, denom) in _RATIOS.items()
    )
    results_expr = f"array({', '.join(_PIOTROSKI_TESTS)})"
    return (
        reports.selectExpr("*", *ratio_exprs, trends.DAY_NUMBER)
        .selectExpr(
            "*",
            f"{trends.lookback_expr(['date', 'weightedaverageshsout', *_RATIOS], trends.ONE_YEAR_DAYS)} AS prior",
        )
        .selectExpr(
            *REPORT_KEY,
            "prior.date AS prior_date",
            *(f"{test} AS {name}" for name, test in _PIOTROSKI_TESTS.items()),
        )
        .selectExpr(
            "*",
            f"size(filter({results_expr}, passed -> passed)) AS score",
            f"size(array_compact({results_expr})) AS n_tested",
        )
    )


def backtest_earnings_yield(
    income: DataFrame, enterprise_values: DataFrame, n_portfolios: int = 5
) -> DataFrame:
    """Compute next-quarter returns of equal-sized portfolios, formed each quarter by ascending earnings yield.

    Yields use only earnings filed before the quote date, to avoid look-ahead bias. Members without a next-quarter
    quote are excluded from ``n_scored``.
    """
    ranked = with_position(
        _compute_earnings_yields(income, enterprise_values),
        ["quarter_start"],
        ["earnings_yield", "symbol"],
    )
    members = ranked.selectExpr(
        "quarter_start",
        f"int({n_portfolios} * (position - 1) div group_size) + 1 AS portfolio",
        "next_return",
    )
    group_keys = ["quarter_start", "portfolio"]
    scored = with_position(
        members.filter("next_return IS NOT NULL"), group_keys, ["next_return"]
    )
    totals = aggregate(
        members,
        group_keys,
        "count(*) AS n_members",
        "count(next_return) AS n_scored",
        "avg(next_return) AS mean_return",
    )
    return totals.join(
        aggregate(scored, group_keys, f"{median_expr('next_return')} AS median_return"),
        group_keys,
        "left",
    )


def _compute_earnings_yields(
    income: DataFrame, enterprise_values: DataFrame
) -> DataFrame:
    """Compute ``earnings_yield`` and ``next_return`` from each company's last quote of each quarter."""
    quarter_keys = ["symbol", "quarter_start"]
    valid_quotes = history.dated(enterprise_values).filter(
        "stockprice > 0 AND marketcapitalization > 0"
    )
    quotes = history.latest(
        valid_quotes.selectExpr("*", "trunc(date, 'quarter') AS quarter_start"),
        "quarter_start",
    )
    window = over_clause(["symbol"], ["quarter_start"])
    has_next_quarter = f"lead(quarter_start) {window} = add_months(quarter_start, 3)"
    quotes = quotes.selectExpr(
        *quarter_keys,
        "date AS quoted",
        "marketcapitalization",
        f"IF({has_next_quarter}, lead(stockprice) {window} / stockprice - 1, NULL) AS next_return",
    )
    expiry_expr = f"date_add(date, {_MAX_EARNINGS_AGE_DAYS})"
    quarters_expr = f"explode(sequence(trunc(date, 'quarter'), {expiry_expr}, INTERVAL 3 MONTHS)) AS quarter_start"
    earnings = (
        trends.compute_ttm(income)
        .filter("ttm_netincome IS NOT NULL")
        .selectExpr("*", quarters_expr)
    )
    candidates = quotes.join(earnings, quarter_keys).filter(
        f"quoted BETWEEN date AND {expiry_expr} AND all_filed < quoted"
    )
    return first_per_key(candidates, quarter_keys, ["date DESC"]).selectExpr(
        *quarter_keys,
        "ttm_netincome / marketcapitalization AS earnings_yield",
        "next_return",
    )
