"""Data quality checks for stored statements: accounting identities, cross-statement consistency and anomalies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickerfold.functions.numbers import exceeds_tolerance
from tickerfold.functions.periods import IS_QUARTER
from tickerfold.operators.keys import aggregate, match, union_all, over_clause
from tickerfold.plans import history
from tickerfold.plans.history import REPORT_KEY

# Relative tolerance for comparing amounts, since published figures are rounded.
TOLERANCE = 0.01

# Maps table -> rule -> (reported column, expression for its expected value from the same row).
ACCOUNTING_IDENTITIES = {
    "income_statements": {
        "gross_profit": ("grossprofit", "revenue - costofrevenue"),
        "operating_income": ("operatingincome", "grossprofit - operatingexpenses"),
    },
    "balance_sheets": {
        "balance": ("totalassets", "totalliabilities + totalstockholdersequity"),
        "total_debt": ("totaldebt", "shorttermdebt + longtermdebt"),
    },
    "cash_flow_statements": {
        "free_cash_flow": (
            "freecashflow",
            "cashfromoperations - abs(capitalexpenditure)",
        ),
    },
    "enterprise_values": {
        "enterprise_value": (
            "enterprisevalue",
            "marketcapitalization + addtotaldebt - minuscashandcashequivalents",
        ),
    },
}


def find_identity_violations(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return all violations of `ACCOUNTING_IDENTITIES`. A rule is skipped when any of its inputs is null."""

    def evaluate_rules(table_name: str, df: DataFrame) -> DataFrame:
        rules = ACCOUNTING_IDENTITIES[table_name]
        stack_args = ", ".join(
            f"'{rule}', {reported}, {expected}"
            for rule, (reported, expected) in rules.items()
        )
        return history.deduplicate_keep_first(df).selectExpr(
            *REPORT_KEY,
            f"stack({len(rules)}, {stack_args}) AS (rule, reported, expected)",
        )

    rule_results = union_all(
        evaluate_rules(name, df) for name, df in dfs_by_table.items()
    )
    return rule_results.filter(exceeds_tolerance("reported", "expected", TOLERANCE))


def find_statement_conflicts(
    income: DataFrame, balance: DataFrame, cash_flow: DataFrame
) -> DataFrame:
    """Find reporting dates where a statement is missing or statements disagree on period, currency or net income."""
    statements = {"income": income, "balance": balance, "cash_flow": cash_flow}
    compared_columns = {
        "period": "period",
        "currency": "reportedcurrency",
        "netincome": "netincome",
    }
    all_statements = union_all(
        history.dated(df).selectExpr(
            *REPORT_KEY,
            f"'{kind}' AS kind",
            *(name for name in compared_columns.values() if name in df.columns),
        )
        for kind, df in statements.items()
    )
    flags = aggregate(
        all_statements,
        REPORT_KEY,
        *(f"bool_or(kind = '{kind}') AS has_{kind}" for kind in statements),
        *(
            f"NOT min({name}) <=> max({name}) AS {check}_conflict"
            for check, name in compared_columns.items()
        ),
    )
    failure_conditions = [
        *(f"NOT has_{kind}" for kind in statements),
        *(f"{check}_conflict" for check in compared_columns),
    ]
    return flags.filter(" OR ".join(failure_conditions))


def reconcile_annual_revenue(income: DataFrame) -> DataFrame:
    """Reconcile each fiscal year's revenue with the sum of its four quarters. Status is ok, mismatch or incomplete."""
    periods = income.filter(
        f"fiscalyear IS NOT NULL AND (period = 'FY' OR {IS_QUARTER})"
    )
    yearly_totals = aggregate(
        history.deduplicate_keep_first(periods, ["symbol", "fiscalyear", "period"]),
        ["symbol", "fiscalyear"],
        "bool_or(period = 'FY') AS has_annual",
        "max(revenue) FILTER (WHERE period = 'FY') AS annual_revenue",
        "int(count(revenue) FILTER (WHERE period <> 'FY')) AS n_quarters",
        "sum(revenue) FILTER (WHERE period <> 'FY') AS quarter_sum",
    )
    return yearly_totals.filter("has_annual").selectExpr(
        "* EXCEPT (has_annual)",
        f"""CASE WHEN annual_revenue IS NULL OR n_quarters < 4 THEN 'incomplete'
        WHEN {exceeds_tolerance("annual_revenue", "quarter_sum", TOLERANCE)} THEN 'mismatch' ELSE 'ok' END AS status""",
    )


def find_missing_quarters(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find gaps between the calendar quarters present for each company and table."""
    quarters = (
        history.union_with_label(
            dfs_by_table, "table_name", "symbol", "trunc(date, 'quarter') AS start"
        )
        .dropna()
        .distinct()
    )
    with_next_quarter = quarters.selectExpr(
        "*",
        f"lead(start) {over_clause(['symbol', 'table_name'], ['start'])} AS next_start",
    )
    return with_next_quarter.selectExpr(
        "table_name",
        "symbol",
        "add_months(start, 3) AS gap_start",
        "date_sub(next_start, 1) AS gap_end",
        "4 * (year(next_start) - year(start)) + quarter(next_start) - quarter(start) - 1 AS n_quarters",
    ).filter("n_quarters > 0")


def find_outliers(
    df: DataFrame,
    metrics: Sequence[str],
    threshold: int = 10,
    min_observations: int = 8,
) -> DataFrame:
    """Find quarterly values more than ``threshold`` median absolute deviations from the company's median.

    Each series has at most one value per day, so window partitions are small enough for exact medians.
    """
    window = over_clause(["symbol", "metric"])
    return (
        history.unpivot_metrics(history.get_quarterly_rows(df), REPORT_KEY, metrics)
        .selectExpr(
            "*", f"median(value) {window} AS median", f"count(*) {window} AS n_values"
        )
        .selectExpr("*", f"median(abs(value - median)) {window} AS mad")
        .filter(
            f"n_values >= {min_observations} AND mad > 0 AND abs(value - median) > {threshold} * mad"
        )
        .drop("n_values")
    )


def find_ticker_variants(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find likely malformed tickers in each table: those with surrounding whitespace or lowercase letters.

    The loader matches tickers exactly, so each variant is treated as a separate company. ``n_standard_rows`` counts
    the rows in the same table that use the normalized ticker, ``standard``.
    """
    tickers = history.union_with_label(dfs_by_table, "table_name", "symbol")
    counts = aggregate(tickers, ["table_name", "symbol"], "count(*) AS n_rows")
    trim_expr = r"regexp_replace(symbol, r'^[\s\p{Z}]+|[\s\p{Z}]+$', '')"
    variants = counts.selectExpr("*", f"upper({trim_expr}) AS standard").filter(
        "symbol <> standard"
    )
    standard_counts = counts.selectExpr(
        "table_name", "symbol AS standard", "n_rows AS n_standard_rows"
    )
    return match(variants, standard_counts, ["table_name", "standard"]).fillna(0)
