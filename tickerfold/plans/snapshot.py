"""Current-state snapshot with one row per company."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickerfold.operators.keys import aggregate, union_all
from tickerfold.plans import history

# Columns selected from the latest row of each metric type.
_SNAPSHOT_COLUMNS = {
    "income": ("date AS income_date", "revenue", "netincome"),
    "balance": ("totaldebt", "totalstockholdersequity"),
    "cash_flow": ("freecashflow",),
    "enterprise_value": ("date AS valuation_date", "stockprice", "enterprisevalue"),
}


def build_snapshot(
    dfs_by_type: Mapping[str, DataFrame],
    active_targets: DataFrame,
    peer_edges: DataFrame,
) -> DataFrame:
    """Return each company's latest statements and valuation, mean analyst price target and peer count.

    Each source has at most one row per company, so a union and one aggregation replace a chain of outer joins.
    """
    latest = union_all(
        history.latest(dfs_by_type[metric_type].filter("date IS NOT NULL")).selectExpr(
            "symbol", *cols
        )
        for metric_type, cols in _SNAPSHOT_COLUMNS.items()
    )
    metrics = aggregate(
        latest,
        ["symbol"],
        *(f"max({name}) AS {name}" for name in latest.columns if name != "symbol"),
    )
    mean_targets = aggregate(
        active_targets, ["symbol"], "avg(adj_price_target) AS mean_target"
    )
    peer_counts = aggregate(peer_edges, ["symbol"], "count(*) AS n_peers")
    return (
        metrics.join(mean_targets, "symbol", "left")
        .join(peer_counts, "symbol", "left")
        .fillna({"n_peers": 0})
    )
