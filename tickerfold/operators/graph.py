"""Algorithms on a directed graph represented as distinct ``(src, dst)`` edges.

Iteration results are materialized as tables in the shared folder to truncate lineage, so losing an executor reruns
at most one job. Neighbours are combined with partial aggregation and with joins that adaptive query execution (AQE)
can split on skewed keys, so no node's neighbourhood has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickerfold.operators.keys import aggregate, match, top_per_key, union_all
from tickerfold.operators.ordering import with_position
from tickerfold.session import materialize

# Chaining steps in one job reuses the edge shuffle, at the cost of a larger query plan.
_STEPS_PER_JOB = 4


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of every ``node``. Self-loops add the node but are not counted."""
    endpoints = edges.selectExpr(
        "src <> dst AS counts", "stack(2, src, true, dst, false) AS (node, outgoing)"
    )
    return aggregate(
        endpoints,
        ["node"],
        "count_if(counts AND NOT outgoing) AS in_degree",
        "count_if(counts AND outgoing) AS out_degree",
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return `compute_degrees` with each node's PageRank ``score``. Dangling nodes distribute their score uniformly.

    Each iteration propagates scores along the edges, then adds a uniform teleport term so that they sum to one. The
    result is therefore a weighted sum of each node's mass after 0, 1, 2, ... steps, starting from unit mass, with the
    teleport terms as weights. Propagation needs no global aggregate, so several steps share one job and edge shuffle.
    """
    nodes = materialize(compute_degrees(edges))
    shares = nodes.filter("out_degree > 0").selectExpr(
        "node AS src", f"{damping!r}D / out_degree AS share"
    )
    weighted_edges = materialize(
        match(edges.filter("src <> dst"), shares, ["src"], "inner")
    )

    mass_dfs = [nodes.selectExpr("node AS src", "1D AS mass", "0 AS step")]
    for start_step in range(0, iterations, _STEPS_PER_JOB):
        n_steps = min(_STEPS_PER_JOB, iterations - start_step)
        mass_dfs.append(
            materialize(
                _traverse(
                    weighted_edges,
                    mass_dfs[-1],
                    start_step,
                    n_steps,
                    "sum(mass * share) AS mass",
                )
            )
        )

    masses = union_all(mass_dfs)
    mass_by_step = dict(aggregate(masses, ["step"], "sum(mass)").collect())
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * mass_by_step.get(step, 0.0)
            for step, term in enumerate(teleport_terms, 1)
        )
        teleport_terms.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    weights = ", ".join(f"{term!r}D" for term in teleport_terms)
    return aggregate(
        masses, ["src AS node"], f"sum(mass * array({weights})[step]) AS score"
    ).join(nodes, "node")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, its nearest ``origin`` (smallest on ties) and the ``hops``."""
    visited = materialize(
        origins.distinct().selectExpr("node AS src", "0 AS step", "node AS origin")
    )
    depth = 0
    while not visited.filter(f"step = {depth}").isEmpty():
        visits = _traverse(
            edges, visited, depth, _STEPS_PER_JOB, "min(origin) AS origin"
        )
        first_visits = aggregate(
            visits, ["src"], "min(step) AS step", "min_by(origin, step) AS origin"
        )
        visited = materialize(
            visited.unionByName(first_visits.join(visited, "src", "left_anti"))
        )
        depth += _STEPS_PER_JOB
    return visited.selectExpr("src AS node", "step AS hops", "origin")


def _traverse(
    edges: DataFrame, state: DataFrame, start_step: int, n_steps: int, agg_expr: str
) -> DataFrame:
    """Advance ``state`` by ``n_steps`` from ``start_step``, aggregating ``agg_expr`` per ``step`` and node."""
    frontiers = [state.filter(f"step = {start_step}")]
    for step in range(start_step + 1, start_step + n_steps + 1):
        messages = match(edges, frontiers[-1].drop("step"), ["src"], "inner")
        frontiers.append(
            aggregate(messages, ["dst AS src"], agg_expr, f"{step} AS step")
        )
    return union_all(frontiers[1:])


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an undirected graph to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step adds edges, and chains shrink geometrically, so even long ones converge quickly.
    """
    pairs = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS root"
    )
    pairs = materialize(pairs)
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs


def _large_star(pairs: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = aggregate(pairs, ["node"], "min(root) AS least").withColumnRenamed(
        "node", "root"
    )
    return match(pairs, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(pairs, ["node"], "min(root) AS least")
    return (
        match(pairs, min_neighbours, ["node"])
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one pair."""
    endpoints = pairs.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        aggregate(
            endpoints, ["node"], "bool_or(has_root) AND count(*) > 1 AS unsettled"
        )
        .filter("unsettled")
        .isEmpty()
    )


def rank_two_hop_neighbours(
    edges: DataFrame, limit: int, hub_degree: int = 200
) -> DataFrame:
    """For each ``src``, return the top ``limit`` nodes it has no edge to, ranked by number of two-hop paths.

    The result has ``candidate``, ``n_paths`` and ``position``; ties go to the smaller candidate. Paths through
    non-hub nodes are enumerated, at most ``hub_degree`` per edge. Paths through hubs, whose out-degree exceeds
    that threshold, are counted without enumeration. The result is exact for any ``hub_degree``.
    """
    edges = materialize(edges.filter("src <> dst"))
    out_degrees = aggregate(edges, ["src"], "count(*) AS degree")
    hubs = out_degrees.filter(f"degree > {hub_degree}").selectExpr("src AS dst")
    second_hops = edges.selectExpr("src AS dst", "dst AS candidate")
    has_hubs = not hubs.isEmpty()

    non_hub_hops = (
        materialize(match(second_hops, hubs, ["dst"], "left_anti"))
        if has_hubs
        else second_hops
    )
    counts = aggregate(
        match(edges, non_hub_hops, ["dst"], "inner"),
        ["src", "candidate"],
        "count(*) AS n_paths",
    )
    if has_hubs:
        to_hubs, from_hubs = (
            materialize(match(df, hubs, ["dst"], "left_semi"))
            for df in (edges, second_hops)
        )
        rank_limits = out_degrees.selectExpr("src", f"degree + 1 + {limit} AS n_places")
        counts = _add_hub_paths(counts, to_hubs, from_hubs, rank_limits)
    existing_edges = edges.selectExpr("src", "dst AS candidate")
    candidates = counts.filter("candidate <> src").join(
        existing_edges, ["src", "candidate"], "left_anti"
    )
    return top_per_key(
        candidates, ["src"], ["n_paths DESC", "candidate"], limit, "position"
    )


def _add_hub_paths(
    counts: DataFrame, to_hubs: DataFrame, from_hubs: DataFrame, rank_limits: DataFrame
) -> DataFrame:
    """Add paths through hubs to ``counts`` for every candidate that could rank among a node's top results.

    Nodes that link to the same hubs form a ``hub_set``, and candidates linked from the same hubs form a ``crowd``.
    Paths are counted between these groups rather than their members. A node excludes only itself and its direct
    neighbours, so candidates reached only through hubs are enumerated just for its first ``n_places`` ranks.
    """
    hub_sets, hub_set_edges = _group_by_hub_set(to_hubs, "src", "hub_set")
    candidate_groups, group_edges = _group_by_hub_set(from_hubs, "candidate", "crowd")
    paths = match(hub_set_edges, group_edges, ["dst"], "inner")
    hub_counts = aggregate(
        paths, ["hub_set", "crowd"], "count(*) AS via_hubs", "min(candidate) AS least"
    )
    ranking = materialize(
        with_position(hub_counts, ["hub_set"], [desc("via_hubs"), "least"]).drop(
            "group_size"
        )
    )

    top_groups = _join_top_ranked(hub_sets.join(rank_limits, "src"), ranking, "hub_set")
    # Each higher-ranked group has at least one candidate that outranks every member of this group.
    remaining_limits = top_groups.selectExpr(
        "src", "crowd", "via_hubs", "n_places + 1 - position AS n_places"
    )
    top_candidates = _join_top_ranked(
        remaining_limits,
        with_position(candidate_groups, ["crowd"], ["candidate"]),
        "crowd",
    )
    joined_counts = match(
        match(match(counts, hub_sets, ["src"]), candidate_groups, ["candidate"]),
        ranking,
        ["hub_set", "crowd"],
    )
    count_dfs = [
        top_candidates.selectExpr("src", "candidate", "via_hubs AS n_paths"),
        joined_counts.selectExpr(
            "src", "candidate", "n_paths + coalesce(via_hubs, 0) AS n_paths"
        ),
    ]
    return aggregate(
        union_all(count_dfs), ["src", "candidate"], "max(n_paths) AS n_paths"
    )


def _group_by_hub_set(
    edges: DataFrame, node_col: str, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes labelled with a hash of their hub set (``dst``), and the edges of each label's smallest node."""
    fingerprint = ", ".join(
        f"sum(CAST(xxhash64({seed}, dst) AS decimal(20, 0)))" for seed in range(2)
    )
    labelled = materialize(
        aggregate(edges, [node_col], f"concat_ws(':', {fingerprint}) AS {label_col}")
    )
    return labelled, match(
        edges,
        aggregate(labelled, [label_col], f"min({node_col}) AS {node_col}"),
        [node_col],
        "inner",
    )


def _join_top_ranked(rank_limits: DataFrame, ranking: DataFrame, key: str) -> DataFrame:
    """Join each row of ``rank_limits`` to the top ``n_places`` rows for its ``key`` in ``ranking``.

    Ranks are bucketed by bit length for the range join, so each row matches at most twice as many ranks as it needs.
    """
    bucketed_limits = rank_limits.selectExpr(
        "*", "explode(sequence(1, length(bin(n_places)))) AS band"
    )
    bucketed_ranks = ranking.selectExpr("*", "length(bin(position)) AS band")
    return match(bucketed_limits, bucketed_ranks, [key, "band"], "inner").filter(
        "position <= n_places"
    )
