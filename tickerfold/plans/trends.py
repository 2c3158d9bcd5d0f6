"""Company time-series metrics and market-wide rankings.

Windows partitioned by symbol run after deduplication, when each company has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerfold.functions.numbers import relative_change
from tickerfold.functions.periods import IS_QUARTER
from tickerfold.operators.keys import over_clause
from tickerfold.operators.ordering import with_rank_counts
from tickerfold.plans import history

# Minimum and maximum days between period ends. The tolerance covers 52- and 53-week fiscal calendars.
ONE_QUARTER_DAYS = (75, 105)
THREE_QUARTERS_DAYS = (255, 295)
ONE_YEAR_DAYS = (350, 380)

DAY_NUMBER = "unix_date(date) AS day_no"


def lookback_expr(cols: Sequence[str], day_range: tuple[int, int]) -> str:
    """Build a window expression for a struct of ``cols`` from the company's latest row in the lookback range.

    ``day_range`` is the minimum and maximum number of days back. The input must include the `DAY_NUMBER` column.
    """
    frame = f"RANGE BETWEEN {day_range[1]} PRECEDING AND {day_range[0]} PRECEDING"
    return (
        f"last(struct({', '.join(cols)})) {over_clause(['symbol'], ['day_no'], frame)}"
    )


def compute_ttm(income: DataFrame) -> DataFrame:
    """Compute trailing twelve-month revenue, EBITDA and net income at each date ending four consecutive quarters.

    ``all_filed`` is the latest of the four filing dates, or null if any is missing.
    """
    ttm_window = over_clause(["symbol"], ["date"], "ROWS 3 PRECEDING")
    window = over_clause(["symbol"], ["date"])

    def ttm_sum_expr(name: str) -> str:
        return " + ".join(
            [*(f"lag({name}, {offset}) {window}" for offset in (3, 2, 1)), name]
        )

    rolling_totals = history.get_quarterly_rows(income).selectExpr(
        "symbol",
        "date",
        f"datediff(date, lag(date, 3) {window}) AS span_days",
        *(
            f"{ttm_sum_expr(name)} AS ttm_{name}"
            for name in ("revenue", "ebitda", "netincome")
        ),
        f"IF(count(fillingdate) {ttm_window} = 4, max(fillingdate) {ttm_window}, NULL) AS all_filed",
    )
    return rolling_totals.filter(
        "span_days BETWEEN {} AND {}".format(*THREE_QUARTERS_DAYS)
    ).selectExpr(
        "* EXCEPT (span_days)",
        "try_divide(ttm_netincome, ttm_revenue) AS ttm_net_margin",
    )


def growth(income: DataFrame) -> DataFrame:
    """Compute QoQ and YoY growth. Prior periods are matched by date, so a missing period yields null."""
    metrics = ("revenue", "netincome")
    return (
        history.get_quarterly_rows(income)
        .selectExpr("*", DAY_NUMBER)
        .selectExpr(
            "*",
            f"{lookback_expr(metrics, ONE_QUARTER_DAYS)} AS quarter_ago",
            f"{lookback_expr(metrics, ONE_YEAR_DAYS)} AS year_ago",
        )
        .selectExpr(
            "symbol",
            "date",
            "revenue",
            f"{relative_change('revenue', 'quarter_ago.revenue')} AS revenue_qoq",
            f"{relative_change('revenue', 'year_ago.revenue')} AS revenue_yoy",
            f"{relative_change('netincome', 'year_ago.netincome')} AS netincome_yoy",
        )
    )


def compute_market_ranks(
    ratios: DataFrame,
    metrics: Sequence[str] = ("netprofitmargin", "roe", "currentratio"),
) -> DataFrame:
    """Compute each company's market-wide rank and percentile per calendar quarter and metric. Ties share both."""
    quarterly = ratios.filter(f"date IS NOT NULL AND {IS_QUARTER}")
    reports = history.latest(
        quarterly.selectExpr("*", "trunc(date, 'quarter') AS quarter_start"),
        "quarter_start",
    )
    values = history.unpivot_metrics(reports, ["quarter_start", "symbol"], metrics)
    return with_rank_counts(values, ["quarter_start", "metric"], "value").selectExpr(
        "quarter_start",
        "metric",
        "symbol",
        "value",
        "group_size AS n_companies",
        "n_greater + 1 AS market_rank",
        "n_smaller / greatest(group_size - 1, 1) AS percentile",
    )
