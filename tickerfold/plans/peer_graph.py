"""Graph analysis of company peer lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerfold.operators import graph
from tickerfold.operators.keys import aggregate, match


def find_peer_groups(edges: DataFrame) -> DataFrame:
    """Group companies into connected components over mutual edges, each identified by its smallest ticker."""
    graph_edges = _to_graph_edges(edges)
    mutual_edges = aggregate(
        graph_edges,
        ["least(src, dst) AS low", "greatest(src, dst) AS high"],
        "bool_or(src < dst) AND bool_or(src > dst) AS both_ways",
    ).filter("both_ways")
    roots = graph.find_component_roots(
        mutual_edges.selectExpr("low AS src", "high AS dst")
    )
    companies = graph_edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    members = companies.join(roots, "node", "left").selectExpr(
        "node AS symbol", "coalesce(root, node) AS group_symbol"
    )
    group_sizes = aggregate(
        roots, ["root AS group_symbol"], "count(*) + 1 AS group_size"
    )
    return match(members, group_sizes, ["group_symbol"]).fillna({"group_size": 1})


def compute_centrality(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each company's PageRank in the peer graph. Widely listed benchmark companies score highest."""
    return graph.page_rank(_to_graph_edges(edges).distinct(), iterations).selectExpr(
        "node AS symbol", "score", "in_degree AS n_listed_by", "out_degree AS n_peers"
    )


def compute_crawl_depth(edges: DataFrame, covered_companies: DataFrame) -> DataFrame:
    """Find each reachable company's nearest origin in ``covered_companies`` and the number of hops from it."""
    reachable = graph.find_nearest_origins(
        _to_graph_edges(edges), covered_companies.selectExpr("symbol AS node")
    )
    return reachable.withColumnRenamed("node", "symbol")


def suggest_peers(edges: DataFrame, limit: int = 5) -> DataFrame:
    """Suggest up to ``limit`` new peers per company, ranked by how many of its current peers list them."""
    return graph.rank_two_hop_neighbours(
        _to_graph_edges(edges).distinct(), limit
    ).selectExpr("src AS symbol", "position", "candidate", "n_paths")


def _to_graph_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("symbol AS src", "peer_symbol AS dst")
