"""Tests that dual-tree pair counting matches a brute-force comparison of all points."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from blotter.operators import dual_tree
from tests.brute_force import squared_distances
from tests.points import make_edge_case_points, make_points_df

RADII, GAPS = (0, 0.5, 1), (0, 7, 14)


@pytest.mark.parametrize("block_points", [4096, 5])
def test_pair_counts_match_brute_force(spark, at_any_size, monkeypatch, block_points):
    monkeypatch.setattr(dual_tree, "BLOCK_POINTS", block_points)
    rng = np.random.default_rng(0)
    positions = make_edge_case_points(seed=3, size=240)
    attributes = rng.choice([0] * 6 + [1, 1, 2], len(positions)), rng.integers(
        -20, 40, len(positions)
    )
    x, y, kinds, days = np.unique(np.column_stack((positions, *attributes)), axis=0).T
    positions = np.column_stack((x, y))
    weights = rng.choice([1, 1, 1, 2, 3_000_001], len(x))

    distance_bins = np.searchsorted(
        np.square(RADII), squared_distances(positions, positions)
    )
    time_bins = np.searchsorted(GAPS, abs(days[:, None] - days))
    expected = Counter()
    for i, j in np.argwhere(
        np.triu((kinds[:, None] == kinds) & (distance_bins < len(RADII)))
    ):
        pair_count = (
            weights[i] * weights[j] if i != j else weights[i] * (weights[i] - 1) // 2
        )
        expected[f"kind {kinds[i]}", distance_bins[i, j], time_bins[i, j]] += pair_count

    points_df = make_points_df(
        spark,
        positions,
        kind=[f"kind {kind}" for kind in kinds],
        day=days.astype(int),
        weight=weights,
    )
    result_rows = dual_tree.count_pairs(
        points_df, ("x", "y"), "kind", RADII, "day", GAPS
    ).collect()
    assert {tuple(row[:3]): row.pairs for row in result_rows} == +expected
