"""Test tile-partitioned DBSCAN against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators.dbscan import dbscan
from blotter.operators.space import euclidean_space
from blotter.operators.tile_grid import TileGrid
from tests import brute_force
from tests.points import make_edge_case_points, make_points_df
from tests.workload import workload

EUCLIDEAN_2D = euclidean_space(("x", "y"), 1)


def expected(
    positions: np.ndarray, min_samples: int, weights: np.ndarray | None = None
) -> dict:
    adjacency = brute_force.squared_distances(positions, positions) <= 1
    return brute_force.dbscan(
        list(range(len(positions))), adjacency, min_samples, weights
    )


def assert_grid_is_exact(
    positions: np.ndarray, min_samples: int, weights: np.ndarray
) -> None:
    is_core, row_indices, roots = TileGrid(
        np.zeros(len(positions), int), positions.T, 1.0
    ).clusters(weights, min_samples)
    actual = {
        point: (is_core[point], list(roots[row_indices == point]))
        for point in range(len(positions))
    }
    assert actual == {
        point: label[:2]
        for point, label in expected(positions, min_samples, weights).items()
    }


@pytest.mark.parametrize(
    ("dimensions", "min_samples"), [(1, 3), (2, 1), (2, 5), (2, 40), (3, 4), (4, 3)]
)
def test_tile_grid_clusters_match_brute_force(dimensions, min_samples):
    positions = make_edge_case_points(min_samples, dimensions)
    assert_grid_is_exact(
        positions,
        min_samples,
        np.random.default_rng(0).choice([1, 1, 1, 3], len(positions)),
    )


@pytest.mark.parametrize("gap", [0.999, 1.001])
def test_single_pair_determines_whether_dense_cells_merge(gap):
    dense_points = np.random.default_rng(0).uniform(0.01, 0.09, (400, 2))
    positions = np.vstack(
        [dense_points, dense_points + (1.2, 0), [(0.15, 0.05), (0.15 + gap, 0.05)]]
    )
    assert_grid_is_exact(positions, 5, np.ones(len(positions), int))


@pytest.mark.parametrize("tile_rows", [1_000, 150], ids=["roomy", "partly crowded"])
def test_clusters_merge_across_boundaries_of_narrow_tiles(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr("blotter.operators.tiles.TILE_RADII", 5)
    monkeypatch.setattr("blotter.operators.tiles.TILE_ROWS", tile_rows)
    monkeypatch.setattr("blotter.workspace.BROADCAST_BYTES", 0)
    positions = np.vstack(
        [
            make_edge_case_points(seed=3),
            np.random.default_rng(3).uniform(20, 42, (650, 2)),
        ]
    )
    labelled = dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5).collect()
    assert len(labelled) == len(positions)
    assert {
        row.id: (row.is_core, row.near_roots, row.cluster) for row in labelled
    } == expected(positions, 5)


def test_dbscan_does_not_shuffle_neighbour_pairs(spark):
    positions = np.random.default_rng(0).uniform(0, 64, (8_000, 2))
    with workload(spark) as metrics:
        dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5, label=None).collect()
    assert len(positions) <= metrics.shuffled_rows < 2 * len(positions)
