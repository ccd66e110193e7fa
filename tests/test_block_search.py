"""Compare nearest-neighbour searches within a Z-order block against brute-force all-pairs results."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators import reachability
from blotter.operators.block_search import BlockSearch, ZOrderCurve
from tests.brute_force import squared_distances
from tests.points import make_points_df
from tests.test_spanning import POSITIONS, WEIGHTS, all_mutual_reachabilities, kruskal


@pytest.mark.parametrize("eighth", [None, 0, 1, 2, 3])
def test_settled_search_matches_global_nearest_neighbours(eighth):
    curve = ZOrderCurve(0, 60)
    points = np.unique(
        np.random.default_rng(0).integers(0, 60, (1_500, 2)), axis=0
    ).astype(float)
    points = points[curve.order(points.T).argsort()]
    block = points[300:800]
    search = BlockSearch(block.T, curve, (False, False))
    sq_dists = squared_distances(block, points)
    result = (
        search.around(3, np.ones(len(block), int))
        if eighth is None
        else search.towards(3, eighth)
    )
    if eighth is not None:
        angle = np.degrees(
            np.arctan2(points[:, 1] - block[:, 1:], points[:, 0] - block[:, :1])
        ).round(9)
        sq_dists[
            (angle < 45 * eighth) | (angle > 45 * eighth + 45) | (sq_dists == 0)
        ] = np.inf
    kth_sq_dist = np.sort(sq_dists)[:, 2]
    assert 0.5 < result.is_settled.mean() < 1 and (result.bound >= kth_sq_dist).all()
    nearest_pairs = np.argwhere(
        np.isfinite(sq_dists) & (sq_dists <= kth_sq_dist[:, None])
    )
    expected = {
        (src, dst - 300) for src, dst in nearest_pairs if result.is_settled[src]
    }
    assert {
        pair for pair in zip(result.src, result.dst) if result.is_settled[pair[0]]
    } == expected


def test_multiple_blocks_yield_minimum_spanning_tree_from_few_candidate_edges(
    spark, monkeypatch
):
    original_msf = reachability.minimum_spanning_forest
    captured_edges = []
    monkeypatch.setattr(
        reachability,
        "minimum_spanning_forest",
        lambda edges: captured_edges.append(edges) or original_msf(edges),
    )
    monkeypatch.setattr("blotter.operators.nearest.BLOCK_POINTS", 200)
    _, tree_df = reachability.build_reachability_tree(
        make_points_df(spark, POSITIONS, weight=WEIGHTS), ("x", "y"), 5
    )
    assert sorted(row.length for row in tree_df.collect()) == [
        edge[0] for edge in kruskal(all_mutual_reachabilities(5))[0]
    ]
    assert captured_edges[0].count() < 8 * len(POSITIONS)
