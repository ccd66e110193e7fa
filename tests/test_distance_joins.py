from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from blotter.operators.boxes import BoxTree
from blotter.operators.nearest import PointTree
from blotter.operators.proximity import neighbor_pairs, with_neighbor_count
from blotter.operators.space import euclidean_space
from tests.brute_force import squared_distances
from tests.points import make_edge_case_points, make_points_df

EUCLIDEAN_2D = euclidean_space(("x", "y"), 1)
POSITIONS = np.random.default_rng(0).permutation(
    np.unique(make_edge_case_points(seed=0), axis=0)
)
WEIGHTS = np.random.default_rng(1).choice([1, 1, 1, 2, 7], len(POSITIONS))
PROBES = np.unique(make_edge_case_points(seed=1), axis=0)


@pytest.fixture
def points(spark, at_any_size):
    return make_points_df(spark, POSITIONS, weight=WEIGHTS, kind=WEIGHTS)


def test_neighbor_pairs_match_brute_force(points):
    actual = neighbor_pairs(points, EUCLIDEAN_2D).select("id", "point.id").collect()
    assert (
        sorted(map(list, actual))
        == np.argwhere(squared_distances(POSITIONS, POSITIONS) <= 1).tolist()
    )


def test_neighbor_counts_are_per_group_and_include_duplicates(spark, at_any_size):
    positions = make_edge_case_points(seed=2)
    groups = np.arange(len(positions)) % 2
    counts_df = with_neighbor_count(
        make_points_df(spark, positions, half=groups), EUCLIDEAN_2D, ["half"]
    ).orderBy("id")
    adjacency = (squared_distances(positions, positions) <= 1) & (
        groups == groups[:, None]
    )
    assert [row.neighbor_count for row in counts_df.collect()] == adjacency.sum(
        axis=1
    ).tolist()


def test_neighbor_weights_are_summed_by_band(spark, points):
    weights_df = BoxTree.build(points, EUCLIDEAN_2D).weigh_neighbors(
        make_points_df(spark, PROBES), ["id"], band="int({0} > 0.25)"
    )
    actual = {(id, band): total for id, band, total in weights_df.collect()}
    expected = Counter()
    for probe, point in np.argwhere(squared_distances(PROBES, POSITIONS) <= 1):
        expected[probe, abs(PROBES[probe, 0] - POSITIONS[point, 0]) > 0.25] += WEIGHTS[
            point
        ]
    assert actual == expected


def test_labels_within_radius_are_deduplicated(spark, points):
    result_df = BoxTree.build(points, EUCLIDEAN_2D, labels=["kind"]).labels_in_reach(
        make_points_df(spark, PROBES), ["id"]
    )
    expected = {
        (probe, WEIGHTS[point])
        for probe, point in np.argwhere(squared_distances(PROBES, POSITIONS) <= 1)
    }
    assert sorted(result_df.collect()) == sorted(expected)


def test_kth_distance_is_weighted_and_unbounded(points):
    actual = {
        (x, y): distance
        for x, y, distance in PointTree.build(points, ("x", "y"))
        .kth_distances(5)
        .collect()
    }
    distances = np.sort(
        np.sqrt(squared_distances(POSITIONS, np.repeat(POSITIONS, WEIGHTS, axis=0)))
    )
    assert actual == dict(zip(map(tuple, POSITIONS), distances[:, 4]))


def test_nearest_neighbors_include_all_ties(spark, points):
    result_df = (
        PointTree.build(points, ("x", "y"))
        .nearest(make_points_df(spark, PROBES))
        .select("x", "y", "point.id")
    )
    sq_distances = squared_distances(PROBES, POSITIONS)
    expected = [
        (*PROBES[probe], point)
        for probe, point in np.argwhere(
            sq_distances == sq_distances.min(axis=1, keepdims=True)
        )
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_kth_distances_are_empty_when_total_weight_is_below_k(spark):
    points_df = make_points_df(spark, POSITIONS[:2], weight=[2, 2])
    assert PointTree.build(points_df, ("x", "y")).kth_distances(5).collect() == []
