"""Test graph and market basket algorithms against brute-force reference results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from footfall.analytics.queries import page_importance
from footfall.operators.baskets import SLICE_SIZE, find_frequent_pairs
from footfall.operators.graphs import (
    find_component_roots,
    compute_shortest_paths,
    pagerank,
)
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.samples import CLUSTER_LIKE_SETTINGS, make_spark_session, table, values


def make_graph(spark, nodes, weights):
    edges = [(source, target, weight) for (source, target), weight in weights.items()]
    return (
        table(spark, "node string", [(node,) for node in nodes]),
        table(spark, "source string, target string, weight bigint", edges),
    )


def solve_stationary_distribution(nodes, weights):
    """Solve the PageRank linear system for the random walk's stationary distribution."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(node_index), 0.15 / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - 0.85 * transitions.T, teleport_probs
            ),
        )
    )


def test_pagerank_handles_hub_rank_sink_dangling_and_isolated_nodes(spark):
    leaves = [f"leaf {i}" for i in range(30)]
    weights = {("hub", leaf): 1 + len(leaf) for leaf in leaves}
    weights |= {(leaf, "hub"): 2 for leaf in leaves[:20]}
    weights |= {("hub", "trap"): 5, ("trap", "pit"): 1, ("pit", "trap"): 1}
    nodes = ["hub", "trap", "pit", "island", *leaves]
    scores_df = pagerank(
        *make_graph(make_spark_session(spark, CLUSTER_LIKE_SETTINGS), nodes, weights)
    )
    assert dict(values(scores_df)) == pytest.approx(
        solve_stationary_distribution(nodes, weights), rel=0.001
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_page_importance_matches_pagerank_of_observed_transitions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions = fetch_sql_rows(
        data_dir, "page_steps", "SELECT from_page, to_page FROM page_steps"
    )
    weights = Counter(edge for edge in transitions if edge[1] not in (None, edge[0]))
    expected = solve_stationary_distribution(
        {source for source, _ in transitions}, weights
    )
    in_degrees = Counter(target for _, target in weights)

    pages = page_importance(spark, data_dir).collect()
    assert {page.page_id: page.score for page in pages} == pytest.approx(
        expected, rel=0.001
    )
    assert all(page.linking_pages == in_degrees[page.page_id] for page in pages)
    assert sum(page.score for page in pages) == pytest.approx(1)


def test_shortest_paths_have_no_depth_limit_and_prefer_smallest_predecessor(spark):
    chain = [f"step {i}" for i in range(18)]
    edges = [("/", "b"), ("/", "a"), ("b", chain[0]), ("a", chain[0]), *pairwise(chain)]
    edges += [(chain[-1], "/"), (chain[9], chain[2]), ("unreached", "/")]
    nodes = ["/", "a", "b", "unreached", *chain]
    paths_df = compute_shortest_paths(
        *make_graph(spark, nodes, dict.fromkeys(edges, 1)), "/"
    )
    expected = [("/", 0, None), ("a", 1, "/"), ("b", 1, "/")]
    expected += [
        (node, 2 + i, predecessor)
        for i, (predecessor, node) in enumerate(pairwise(["a", *chain]))
    ]
    assert_same_rows(paths_df.collect(), expected)


def test_shortest_paths_converge_with_back_edges_to_hub(spark):
    leaves = [f"leaf {i}" for i in range(150)]
    tail = ["leaf 0", "x", "y", "z"]
    edges = [("/", "hub"), *(("hub", leaf) for leaf in leaves), *pairwise(tail)]
    edges += [(page, "hub") for page in leaves + tail]
    nodes = ["/", "hub", *leaves, *tail[1:]]
    spark_session = make_spark_session(spark, CLUSTER_LIKE_SETTINGS)
    paths_df = compute_shortest_paths(
        *make_graph(spark_session, nodes, dict.fromkeys(edges, 1)), "/"
    )
    expected = [("/", 0, None), ("hub", 1, "/"), *((leaf, 2, "hub") for leaf in leaves)]
    assert_same_rows(
        paths_df.collect(),
        [*expected, ("x", 3, "leaf 0"), ("y", 4, "x"), ("z", 5, "y")],
    )


def test_connected_components_handle_long_chains_with_random_node_ids(spark):
    nodes = Random(4).sample(range(300), 300)
    chain = nodes[:200]
    cycle = nodes[200:240]
    star = nodes[240:]
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        *((star[0], n) for n in star),
    ]
    roots_df = find_component_roots(
        table(spark, "node int, other int", edges + edges[:5])
    )
    expected = [
        (n, min(component))
        for component in (chain, cycle, star)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(roots_df.collect(), expected)


def test_frequent_pairs_match_brute_force_counts(spark):
    rng = Random(6)
    baskets = [set(rng.sample(range(25), rng.randint(1, 5))) for _ in range(120)]
    large_basket_size = SLICE_SIZE + 20
    baskets += [
        set(range(large_basket_size)),
        set(range(10, large_basket_size + 30)),
        set(range(1000, 1500)),
    ]

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        find_frequent_pairs(table(spark, "basket int, item int", rows)).collect(),
        [
            (a, b, n, item_counts[a], item_counts[b], len(baskets))
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )
