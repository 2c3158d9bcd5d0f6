"""Compare companies with their peers.

Peer data can be heavily skewed: half the market may list one benchmark company, and list size is unbounded. Metrics
are therefore reduced to one row per peer before joining to the edges, and per-list statistics never collect a whole
list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.datasets import MARGINS
from tickerfold.operators.keys import aggregate, match
from tickerfold.operators.ordering import median_expr, with_position
from tickerfold.plans import history
from tickerfold.tables import FACT_KEY, STOCK_PEERS

_WORD_CHARACTER = "[A-Za-z0-9]"


def compare_peers(edges: DataFrame, ratios: DataFrame, income: DataFrame) -> DataFrame:
    """Join each edge to the peer's latest margins and revenue, dropping peers without ratios.

    Revenue comes from the latest income statement, whose date may differ from that of the margins.
    """
    margins = history.latest(ratios).select("symbol", "date", *MARGINS)
    metrics = margins.join(
        history.latest(income).select("symbol", "revenue"), "symbol", "left"
    )
    peer_edges = edges.select("symbol", "peer_symbol", "company_name")
    return match(
        peer_edges,
        metrics.withColumnRenamed("symbol", "peer_symbol"),
        ["peer_symbol"],
        "inner",
    )


def find_peers_without_ratios(edges: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the peers that `compare_peers` drops for missing ratios, with the number of companies listing each."""
    listing_counts = aggregate(
        edges, ["peer_symbol"], "count(DISTINCT symbol) AS n_subjects"
    )
    return listing_counts.join(
        ratios.selectExpr("symbol AS peer_symbol").distinct(),
        "peer_symbol",
        "left_anti",
    )


def benchmark_margins(edges: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return each company's latest margins with the peer range, the peer median and its rank among its peers."""
    latest_ratios = history.latest(ratios.filter("date IS NOT NULL"))
    margins = latest_ratios.selectExpr("symbol", f"array({', '.join(MARGINS)}) AS own")
    peer_margins = margins.selectExpr("symbol AS peer_symbol", "own AS theirs")
    pairs = match(
        match(_get_distinct_peer_edges(edges), peer_margins, ["peer_symbol"], "inner"),
        margins,
        ["symbol"],
        "inner",
    )
    stack_args = ", ".join(
        f"'{name}', own[{i}], theirs[{i}]" for i, name in enumerate(MARGINS)
    )
    unpivoted = pairs.selectExpr(
        *STOCK_PEERS.key,
        f"stack({len(MARGINS)}, {stack_args}) AS (metric, value, peer_value)",
    )
    return aggregate(
        with_position(
            unpivoted.dropna(), ["symbol", "metric"], ["peer_value", "peer_symbol"]
        ),
        ["symbol", "metric", "value"],
        "count(*) AS n_peers",
        "min(peer_value) AS peer_min",
        f"{median_expr('peer_value')} AS peer_median",
        "max(peer_value) AS peer_max",
        "1 + count_if(peer_value > value) AS peer_rank",
    )


def compute_implied_valuation(
    edges: DataFrame, ttm_metrics: DataFrame, enterprise_values: DataFrame
) -> DataFrame:
    """Compute each company's implied enterprise value from its peers' median EV / TTM revenue multiple."""
    metrics = _get_latest_positive(ttm_metrics, "ttm_revenue").join(
        _get_latest_positive(history.dated(enterprise_values), "enterprisevalue"),
        "symbol",
        "left",
    )
    multiples = metrics.selectExpr(
        "symbol AS peer_symbol", "enterprisevalue / ttm_revenue AS multiple"
    ).dropna()
    peer_multiples = match(
        _get_distinct_peer_edges(edges), multiples, ["peer_symbol"], "inner"
    )
    medians = aggregate(
        with_position(peer_multiples, ["symbol"], ["multiple", "peer_symbol"]),
        ["symbol"],
        "count(*) AS n_peers",
        f"{median_expr('multiple')} AS peer_multiple",
    )
    return metrics.join(medians, "symbol").selectExpr(
        "symbol",
        "ttm_revenue",
        "n_peers",
        "peer_multiple",
        "peer_multiple * ttm_revenue AS implied_value",
        "enterprisevalue",
    )


def mentions(edges: DataFrame, documents: DataFrame) -> DataFrame:
    """Count whole-word mentions of each peer's ticker in a company's documents, and the documents containing them.

    A word is a run of ASCII letters and digits. The full text is scanned, but only words made up of characters
    that occur in tickers (at most 62 distinct characters) are shuffled.
    """
    characters = edges.selectExpr(
        f"explode(regexp_extract_all(peer_symbol, '{_WORD_CHARACTER}', 0))"
    ).distinct()
    alphabet = (
        "".join(sorted(character for (character,) in characters.collect())) or "A"
    )
    ticker_pattern = f"(?<!{_WORD_CHARACTER})[{alphabet}]++(?!{_WORD_CHARACTER})"
    tokens = documents.selectExpr(
        *FACT_KEY,
        f"explode(regexp_extract_all(content, '{ticker_pattern}', 0)) AS peer_symbol",
    )
    counts_per_document = aggregate(tokens, [*FACT_KEY, "peer_symbol"], "count(*) AS n")
    mention_counts = aggregate(
        counts_per_document,
        STOCK_PEERS.key,
        "sum(n) AS n_mentions",
        "count(*) AS n_documents",
        "max(date) AS last_date",
    )
    # Force a sort-merge join: the optimizer cannot estimate the exploded row count, so a broadcast is unsafe.
    return (
        edges.select(*STOCK_PEERS.key)
        .join(mention_counts.hint("merge"), list(STOCK_PEERS.key), "left")
        .fillna(0)
    )


def _get_distinct_peer_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("peer_symbol <> symbol").select(*STOCK_PEERS.key).distinct()


def _get_latest_positive(df: DataFrame, column: str) -> DataFrame:
    return aggregate(
        df.filter(f"{column} > 0"), ["symbol"], f"max_by({column}, date) AS {column}"
    )
