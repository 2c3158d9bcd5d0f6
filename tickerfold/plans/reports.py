"""Format results as human-readable text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.functions import formatting
from tickerfold.functions.periods import utc_day
from tickerfold.operators.ordering import with_position

_COMPANY_WIDTH = 29
_MARGINS = {
    "gross": "grossprofitmargin",
    "ebit": "ebitmargin",
    "ebitda": "ebitdamargin",
    "net": "netprofitmargin",
}


def format_peer_comparison(comparison: DataFrame) -> DataFrame:
    """Format the peer comparison with revenue in millions and margins as percentages."""
    return comparison.selectExpr(
        "symbol",
        "peer_symbol",
        f"coalesce(left(company_name, {_COMPANY_WIDTH}), {formatting.MISSING}) AS company",
        f"{formatting.millions_text('revenue')} AS revenue_text",
        *(
            f"{formatting.percent_text(margin)} AS {label}_pct"
            for label, margin in _MARGINS.items()
        ),
    )


def format_peer_listing(edges: DataFrame) -> DataFrame:
    """Number each company's peers in ticker order and format the date each edge was last updated."""
    peer_edges = edges.select("symbol", "peer_symbol", "company_name", "updated_at")
    return with_position(peer_edges, ["symbol"], ["peer_symbol"]).selectExpr(
        "symbol",
        "peer_symbol",
        "int(position) AS position",
        "company_name",
        "updated_at",
        f"{formatting.day_text(utc_day('updated_at'))} AS updated_text",
    )


def price_targets(targets: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` followed by each target's formatted date, prices and names, using N/A if missing."""
    return targets.selectExpr(
        *keep_columns,
        f"{formatting.day_text(utc_day('published_date'))} AS date_text",
        f"{formatting.text_or_missing('analyst_name')} AS analyst",
        f"{formatting.text_or_missing('analyst_company')} AS company",
        f"{formatting.price_text('price_target')} AS target_text",
        f"{formatting.price_text('price_when_posted')} AS posted_text",
        f"{formatting.text_or_missing('news_title')} AS title",
    )
