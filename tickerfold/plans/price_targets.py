"""Analyst price targets: parsing, deduplication, consensus, and analyst behaviour and accuracy.

``raw_targets`` may contain duplicates. ``targets`` must be unique, as returned by `deduplicate_targets` or read from
the stored table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first, expr

from tickerfold.datasets import PRICE_TARGETS
from tickerfold.functions.periods import utc_day, utc_midnight
from tickerfold.operators.conform import conform_to_schema
from tickerfold.operators.keys import aggregate, first_per_key
from tickerfold.operators.lookup import greatest_until, least_from
from tickerfold.operators.ordering import OrderedGroups, median_expr, with_position
from tickerfold.operators.records import explode_records
from tickerfold.plans import history
from tickerfold.tables import get_arrival_order_columns

DAY = utc_day("published_date")
WEEK = f"trunc({DAY}, 'week')"

_TARGET_AGGREGATES = (
    "count(*) AS n_analysts",
    "min(adj_price_target) AS low_target",
    "avg(adj_price_target) AS mean_target",
    "max(adj_price_target) AS high_target",
)

# Put the timestamp first in the key: sorts compare the leading column fastest, and few rows share a timestamp.
_DEDUP_KEY = tuple(
    sorted(PRICE_TARGETS.key, key=lambda column: column != "published_date")
)


def deduplicate_targets(raw_targets: DataFrame) -> DataFrame:
    """Deduplicate targets, keeping the first to arrive. Firm, publisher and URL are not part of the key."""
    return history.deduplicate_keep_first(raw_targets, _DEDUP_KEY)


def deduplicate_with_counts(raw_targets: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_targets`, adding the number of duplicates dropped per key as ``n_removed``."""
    first_row_expr = f"min_by(struct(*), struct({', '.join(get_arrival_order_columns(raw_targets.columns))})) AS first"
    deduplicated = aggregate(
        raw_targets.filter("symbol IS NOT NULL"),
        _DEDUP_KEY,
        first_row_expr,
        "count(*) - 1 AS n_removed",
    )
    return deduplicated.select("first.*", "n_removed")


def fill_null_strings(targets: DataFrame) -> DataFrame:
    """Replace a null analyst name, firm or base URL with an empty string."""
    return targets.fillna("", ["analyst_name", "analyst_company", "news_base_url"])


def parse_targets(responses: DataFrame) -> DataFrame:
    """Parse price targets from API responses.

    The symbol comes from the record rather than the request, because an article can be about another company.
    """
    records = explode_records(
        responses.filter(f"data_source = '{PRICE_TARGETS.source}'")
    )
    field_exprs = (
        f"fields['{source_field}'] AS {name}"
        for name, source_field in PRICE_TARGETS.spellings.items()
    )
    extracted = records.selectExpr(
        "response_id",
        "position",
        "fetched_at",
        "fields['symbol'] AS symbol",
        *field_exprs,
    )
    return fill_null_strings(conform_to_schema(extracted, PRICE_TARGETS))


def listing(targets: DataFrame) -> DataFrame:
    """Number each company's targets in ``position``, ordered by publication date descending with nulls first."""
    output_columns = (
        "published_date",
        "news_title",
        "analyst_name",
        "price_target",
        "price_when_posted",
        "analyst_company",
    )
    arrival_expr = (
        f"struct({', '.join(get_arrival_order_columns(targets.columns))}) AS arrival"
    )
    df = fill_null_strings(targets).selectExpr("symbol", *output_columns, arrival_expr)
    ranked = with_position(
        df, ["symbol"], [desc_nulls_first("published_date"), "arrival"]
    )
    return ranked.select("symbol", "position", *output_columns)


def filter_comparable_targets(targets: DataFrame) -> DataFrame:
    """Keep targets that are comparable over time: those with a date, an analyst and a positive split-adjusted price."""
    return targets.filter(
        "published_date IS NOT NULL AND analyst_name <> '' AND adj_price_target > 0"
    )


def get_active_targets(
    targets: DataFrame, as_of: date, lookback_days: int = 365
) -> DataFrame:
    """Return the latest target per company and analyst in the ``lookback_days`` up to and including ``as_of``."""
    start = utc_midnight(as_of - timedelta(lookback_days - 1))
    end = utc_midnight(as_of + timedelta(1))
    return _get_latest_targets(
        filter_comparable_targets(targets).filter(
            f"published_date >= {start} AND published_date < {end}"
        )
    )


def compute_consensus(targets: DataFrame, as_of: date) -> DataFrame:
    """Compute each company's target range, mean, exact median and bullish share from `get_active_targets`."""
    active_targets = get_active_targets(targets, as_of).select(
        "symbol", "adj_price_target", "analyst_name", "bullish"
    )
    return aggregate(
        with_position(active_targets, ["symbol"], ["adj_price_target", "analyst_name"]),
        ["symbol"],
        *_TARGET_AGGREGATES,
        f"{median_expr('adj_price_target')} AS median_target",
        "avg(bullish) AS bullish_share",
    ).select(
        "symbol",
        "n_analysts",
        "low_target",
        "mean_target",
        "median_target",
        "high_target",
        "bullish_share",
    )


def compute_monthly_consensus(targets: DataFrame, active_months: int = 3) -> DataFrame:
    """Compute the consensus at each month end.

    A target stays active for ``active_months`` month ends or until the same analyst supersedes it.
    """
    month_ends = ", ".join(
        f"last_day(add_months(day, {offset}))" for offset in range(active_months)
    )
    comparable_targets = filter_comparable_targets(targets).selectExpr(
        "*", f"{DAY} AS day"
    )
    active_targets = comparable_targets.selectExpr(
        "*", f"explode(array({month_ends})) AS month_end"
    )
    return aggregate(
        _get_latest_targets(active_targets, "month_end"),
        ["symbol", "month_end"],
        *_TARGET_AGGREGATES,
    )


def classify_revisions(targets: DataFrame) -> DataFrame:
    """Classify each target as initiate, raise, cut or repeat against the analyst's previous target for the company."""
    arrival_columns = get_arrival_order_columns(targets.columns)
    output_columns = (
        *arrival_columns,
        "symbol",
        "analyst_name",
        "published_date",
        "adj_price_target",
    )
    return (
        OrderedGroups.of(
            filter_comparable_targets(targets).select(*output_columns),
            ["symbol", "analyst_name"],
            ["published_date", *arrival_columns],
        )
        .with_previous("published_date", "adj_price_target")
        .rows.selectExpr(
            *output_columns,
            "previous.adj_price_target AS previous_target",
            f"datediff({DAY}, {utc_day('previous.published_date')}) AS days_since",
        )
        .selectExpr(
            "*",
            "(adj_price_target - previous_target) / previous_target AS change",
            """CASE WHEN previous_target IS NULL THEN 'initiate' WHEN adj_price_target > previous_target THEN 'raise'
            WHEN adj_price_target < previous_target THEN 'cut' ELSE 'repeat' END AS action""",
        )
    )


def build_analyst_scorecard(
    targets: DataFrame,
    enterprise_values: DataFrame,
    horizon_days: int = 365,
    grace_days: int = 90,
) -> DataFrame:
    """Score each analyst's targets against realised share prices.

    The realised price is the first one at least ``horizon_days`` after publication. A target is scored only if that
    price is at most ``grace_days`` past the horizon.
    """
    prices = (
        history.dated(enterprise_values)
        .filter("stockprice > 0")
        .selectExpr("symbol", "date AS day", "struct(date, stockprice) AS quote")
    )
    with_horizon = filter_comparable_targets(targets).selectExpr(
        "*", f"date_add({DAY}, {horizon_days}) AS day"
    )
    scored = least_from(with_horizon, prices, "quote").selectExpr(
        "*",
        f"IF(datediff(quote.date, day) <= {grace_days}, quote.stockprice, NULL) AS realised",
    )
    return aggregate(
        scored,
        ["analyst_name"],
        "count(*) AS n_targets",
        "count(realised) AS n_scored",
        "avg(abs(adj_price_target - realised) / realised) AS mean_error",
        "avg(int(realised >= adj_price_target)) AS reached_share",
    )


def with_point_in_time_results(targets: DataFrame, income: DataFrame) -> DataFrame:
    """As-of join each target to the latest quarterly results filed before its date, avoiding look-ahead bias."""
    results_expr = "struct(date AS statement_date, fillingdate, revenue, eps)"
    filings = history.get_quarterly_rows(income).selectExpr(
        "symbol", "date_add(fillingdate, 1) AS day", f"{results_expr} AS known"
    )
    output_columns = (
        *get_arrival_order_columns(targets.columns),
        "symbol",
        "published_date",
    )
    return greatest_until(
        targets.selectExpr(*output_columns, f"{DAY} AS day"), filings, "known"
    ).select(*output_columns, "known.*")


def compute_earnings_call_reaction(
    targets: DataFrame,
    transcripts: DataFrame,
    days_before: int = 30,
    days_after: int = 7,
) -> DataFrame:
    """Compute the target count and mean before and after each earnings call, pre-aggregating targets by day."""
    valid_targets = targets.filter("adj_price_target > 0")
    daily_totals = aggregate(
        valid_targets,
        ["symbol", f"{DAY} AS day"],
        "count(*) AS n",
        "sum(adj_price_target) AS total",
    )
    event_windows = (
        transcripts.select("symbol", "date")
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(sequence({-days_before}, {days_after})) AS days_off")
        .selectExpr("*", "date_add(date, days_off) AS day")
    )
    filter_clauses = {
        "before": "FILTER (WHERE days_off < 0)",
        "after": "FILTER (WHERE days_off >= 0)",
    }
    return aggregate(
        event_windows.join(daily_totals, ["symbol", "day"], "left"),
        history.REPORT_KEY,
        *(
            f"coalesce(sum(n) {clause}, 0) AS n_{suffix}"
            for suffix, clause in filter_clauses.items()
        ),
        *(
            f"sum(total) {clause} / sum(n) {clause} AS mean_{suffix}"
            for suffix, clause in filter_clauses.items()
        ),
    ).selectExpr("*", "mean_after / mean_before AS target_ratio")


def compute_bullish_shares(targets: DataFrame) -> DataFrame:
    """Compute the share of bullish targets by firm and year, with subtotals for each and a grand total."""
    company_counts = aggregate(
        targets,
        ["coalesce(analyst_company, '') AS firm", f"year({DAY}) AS year", "symbol"],
        "count(*) AS n_targets",
        "sum(bullish) AS n_bullish",
    )
    agg_exprs = (
        "array('firm_year', 'firm', 'year', 'total')[grouping_id()] AS level",
        "sum(n_targets) AS n_targets",
        "sum(n_bullish) AS n_bullish",
        "count(DISTINCT symbol) AS n_symbols",
    )
    return (
        company_counts.cube("firm", "year")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "level", "* EXCEPT (level)", "n_bullish / n_targets AS bullish_share"
        )
    )


def weekly_sentiment(targets: DataFrame) -> DataFrame:
    """Compute the target count, bullish count and target range per company and UTC week, starting on Monday."""
    return aggregate(
        targets.filter("published_date IS NOT NULL"),
        ["symbol", f"{WEEK} AS week_start"],
        "count(*) AS n_targets",
        "sum(bullish) AS n_bullish",
        "min(price_target) AS low_target",
        "max(price_target) AS high_target",
    )


def _get_latest_targets(targets: DataFrame, *group_columns: str) -> DataFrame:
    order_by = [
        f"{name} DESC"
        for name in ("published_date", *get_arrival_order_columns(targets.columns))
    ]
    return first_per_key(targets, ["symbol", "analyst_name", *group_columns], order_by)
