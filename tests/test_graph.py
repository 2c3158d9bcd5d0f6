"""Test graph algorithms on topologies that are rare in peer lists: long chains, stars and dense hubs."""

import random
from itertools import pairwise

import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df, collect_tuples
from tickerfold.operators import graph
from tickerfold.session import materialize


def create_edges_df(spark, edges):
    return create_df(spark, "src int, dst int", *set(edges))


def random_edges_with_hubs(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    for hub in (3, 30, 59):
        edges += [(hub, node) for node in rng.sample(range(80), 50)]
        edges += [(node, hub) for node in rng.sample(range(60), 35)]
    return edges


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 501),
        (501, 502),
        (502, 500),
        (7, 7),
    ]
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert sorted(
        collect_tuples(graph.find_component_roots(create_edges_df(spark, edges)))
    ) == sorted(expected.items())


def test_find_nearest_origins_traverses_full_chain_and_respects_edge_direction(spark):
    edges = [*pairwise(range(1, 30)), (0, 1), (29, 2), (100, 2), (50, 100)]
    actual_df = graph.find_nearest_origins(
        create_edges_df(spark, edges),
        create_df(spark, "node int", (100,), (1,), (1,), (999,)),
    )
    expected = brute_force.nearest_origins(edges, [1, 100, 999])
    assert sorted(collect_tuples(actual_df)) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_reference(spark, iterations):
    edges = random_edges_with_hubs(1)
    scores = dict(
        collect_tuples(
            graph.page_rank(create_edges_df(spark, edges), iterations), "node", "score"
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, iterations), rel=1e-10)


@pytest.mark.parametrize("hub_degree", [0, 3, 20, 1000])
def test_two_hop_neighbours_are_exact_for_any_hub_threshold(spark, hub_degree):
    edges = random_edges_with_hubs(hub_degree)
    actual_df = graph.rank_two_hop_neighbours(
        create_edges_df(spark, edges), 5, hub_degree
    )
    assert_same_rows(actual_df, list(brute_force.two_hop_neighbours(edges, 5)))


def test_materialized_hub_paths_scale_linearly_with_node_count(spark, monkeypatch):
    def count_materialized_rows(n_nodes):
        rng, materialized_dfs = random.Random(0), []
        edges = [
            (node, hub)
            for node in range(30, n_nodes)
            for hub in rng.sample(range(30), 6)
        ]
        edges += [(node % 30, node) for node in range(30, n_nodes)]
        monkeypatch.setattr(
            graph,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
        actual_df = graph.rank_two_hop_neighbours(
            create_edges_df(spark, edges), 5, hub_degree=10
        )
        assert_same_rows(actual_df, list(brute_force.two_hop_neighbours(edges, 5)))
        return sum(df.count() for df in materialized_dfs)

    assert count_materialized_rows(1230) < 2.2 * count_materialized_rows(630)
