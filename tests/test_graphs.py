import random
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.operators import graphs
from tests.helpers.compare import assert_same_rows, collect_sorted_rows
from tests.helpers.rows import create_df

EDGES_DDL = "source long, target long"


def nodes(spark, ids):
    return create_df(spark, [(node,) for node in ids], "node long")


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[[3, 4]] = 1
    scores = np.full(5, 0.2)
    for _ in range(6):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    edges_df = create_df(spark, edges, f"{EDGES_DDL}, weight long")
    assert_same_rows(
        graphs.page_rank(nodes(spark, range(5)), edges_df, 6, 0.85), enumerate(scores)
    )


def test_reach_probability_respects_step_limit(spark):
    probabilities = create_df(
        spark, [(1, 0.0), (2, 0.0), (3, 0.5), (4, 0.0)], "node long, chance double"
    )
    edges = [(4, 1, 1.0), (1, 2, 0.5), (2, 3, 1.0), (3, 3, 0.5)]
    result = graphs.reach_probability(
        probabilities, create_df(spark, edges, f"{EDGES_DDL}, chance double"), 3
    )
    assert collect_sorted_rows(result) == [(1, 0.25), (2, 0.75), (3, 0.875), (4, 0.0)]


def test_label_propagation_converges_on_cliques_and_pair_without_oscillating(spark):
    cliques = [
        (a + offset, b + offset, 5)
        for a, b in [(1, 2), (2, 3), (3, 1)]
        for offset in (0, 3)
    ]
    edges = create_df(
        spark, [*cliques, (3, 4, 1), (8, 7, 1)], f"{EDGES_DDL}, weight long"
    )
    labels = graphs.propagate_labels(nodes(spark, range(1, 10)), edges, 5)
    assert [label for _, label in collect_sorted_rows(labels)] == [
        1,
        1,
        1,
        4,
        4,
        4,
        7,
        7,
        9,
    ]


def test_bfs_selects_smallest_parent_and_handles_cycles(spark):
    edges = create_df(
        spark,
        [(1, 3), (1, 2), (3, 4), (2, 4), (4, 1), (4, 4), (4, 5), (9, 1)],
        EDGES_DDL,
    )
    visited = graphs.breadth_first_search(nodes(spark, [1]), edges)
    assert collect_sorted_rows(visited) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 3, 4),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_chain_and_star(spark, shuffled):
    chain = list(range(-100, 200))
    if shuffled:
        random.Random(2).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
    ]
    assert collect_sorted_rows(
        graphs.connected_components(create_df(spark, edges * 2, EDGES_DDL))
    ) == [
        *((node, -100) for node in range(-99, 200)),
        *((node, 500) for node in [*range(501, 600), 900]),
    ]


def test_find_ancestors_on_deep_chain_ending_in_cycle(spark):
    parents = {
        0: 4,
        **{node: node - 1 for node in range(1, 40)},
        50: None,
        51: 404,
        52: 52,
    }
    expected = [
        (node, ancestor) for node in range(40) for ancestor in range(max(node, 4) + 1)
    ]
    parents_df = create_df(spark, list(parents.items()), "node long, parent long")
    assert collect_sorted_rows(graphs.find_ancestors(parents_df)) == [
        *expected,
        (50, 50),
        (51, 51),
        (52, 52),
    ]
