"""Test spanning forests against Kruskal's algorithm, and the cluster hierarchy against brute-force DBSCAN at each radius."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from blotter.operators.reachability import build_reachability_tree
from blotter.operators.spanning import minimum_spanning_forest
from blotter.operators.stability import select_stable_clusters
from blotter.schemas import create_local_df
from tests.brute_force import squared_distances
from tests.points import make_edge_case_points, make_points_df

POSITIONS = np.random.default_rng(0).permutation(
    np.unique(make_edge_case_points(seed=2), axis=0)
)
WEIGHTS = np.random.default_rng(1).choice([1] * 12 + [2, 7], len(POSITIONS))


def kruskal(edges: list[tuple]) -> tuple[list[tuple], dict]:
    """Return the minimum spanning forest of `(length, src, dst)` edges and each node's connected component."""
    components = {
        node: frozenset([node]) for _, *endpoints in edges for node in endpoints
    }
    forest = []
    for length, src, dst in sorted(edges):
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
            forest.append((length, src, dst))
    return forest, components


def all_mutual_reachabilities(min_samples: int) -> list[tuple]:
    """Return the mutual reachability distance of every pair, plus each point's core distance as a self-loop."""
    distances = np.sqrt(squared_distances(POSITIONS, POSITIONS))
    core_distances = [
        row[order][WEIGHTS[order].cumsum() >= min_samples][0]
        for row in distances
        for order in [row.argsort()]
    ]
    pairs = [
        *combinations(range(len(core_distances)), 2),
        *((point, point) for point in range(len(core_distances))),
    ]
    return [
        (max(distances[a, b], core_distances[a], core_distances[b]), a, b)
        for a, b in pairs
    ]


def test_spanning_forest_matches_kruskal_even_with_ties(spark, at_any_size):
    rng = random.Random(1)
    pairs = [
        sorted(rng.choices(range(start, start + 150), k=2))
        for start in (0, 1_000)
        for _ in range(250)
    ]
    edges = [
        (float(rng.randrange(9)), *pair)
        for pair in [*pairs, *([0, leaf] for leaf in range(500, 560))]
    ]
    schema = {"length": "double", "src": "bigint", "dst": "bigint", "place": "bigint"}
    edges_df = create_local_df(
        spark,
        schema,
        [(length, dst, src, src) for length, src, dst in edges + edges[:20]],
    )
    assert (
        sorted(minimum_spanning_forest(edges_df).drop("place").collect())
        == kruskal(edges)[0]
    )


@pytest.mark.parametrize("min_samples", [1, 5])
def test_reachability_tree_edge_lengths_match_all_pairs_mst(spark, min_samples):
    _, tree_df = build_reachability_tree(
        make_points_df(spark, POSITIONS, weight=WEIGHTS), ("x", "y"), min_samples
    )
    expected = [
        length for length, _, _ in kruskal(all_mutual_reachabilities(min_samples))[0]
    ]
    assert sorted(row.length for row in tree_df.collect()) == expected


def test_stable_clusters_match_brute_force_clustering_at_every_radius(spark):
    radii = [2.0**power for power in range(-4, 3)]
    edges = all_mutual_reachabilities(5)
    previous_level, expected = {}, {}
    for radius, lambda_span in zip(
        radii, -np.diff([*(1 / radius for radius in radii), 0])
    ):
        current_level = {}
        for cluster in set(
            kruskal([edge for edge in edges if edge[0] <= radius])[1].values()
        ):
            if (mass := WEIGHTS[list(cluster)].sum()) >= 5:
                child_scores = [
                    scores
                    for child, scores in previous_level.items()
                    if child <= cluster
                ]
                previous_stability, subtree_stability = (
                    child_scores[0]
                    if len(child_scores) == 1
                    else (0, sum(map(max, child_scores)))
                )
                current_level[cluster] = (
                    stability := previous_stability + mass * lambda_span
                ), subtree_stability
                if stability >= subtree_stability:
                    expected |= dict.fromkeys(
                        cluster, (min(cluster), radius, stability)
                    )
        previous_level = current_level
    actual = select_stable_clusters(
        make_points_df(spark, POSITIONS, weight=WEIGHTS), ("x", "y"), radii, 5
    ).collect()
    assert (
        len(set(expected.values())) > 3
        and {row.id: tuple(row[1:]) for row in actual} == expected
    )
