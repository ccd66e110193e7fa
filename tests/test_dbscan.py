from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.dbscan import dbscan
from blotter.operators.incremental import update_clusters
from blotter.operators.space import euclidean_space
from blotter.operators.stability import select_stable_clusters
from blotter.plans.correlation_views import cyclic_neighborhood
from blotter.plans.correlations import DEFAULTS, with_spacetime_features
from blotter.workspace import materialize
from tests import brute_force
from tests.points import AXES, make_edge_case_points, make_points_df

EUCLIDEAN_2D = euclidean_space(("x", "y"), 1)

# Each case is (longitudes on the equator in id order, expected labels) for radius=0.01 and min_samples=5.
SPATIAL_CASES = {
    "a point counts itself": ([0] * 5, [0] * 5),
    "one too few": ([0] * 4, [-1] * 4),
    "the radius is inclusive": ([0] * 4 + [0.01], [0] * 5),
    "just outside": ([0] * 4 + [0.01000001], [-1] * 5),
    "a contested border leaves four": (
        [0, *[-0.008] * 3, 0.009, 0.018, *[0.026] * 3, 1],
        [0] * 5 + [1] * 4 + [-1],
    ),
    "numbers follow the first core": (
        [1.009, *[0] * 5, 1, *[0.992] * 3],
        [1] + [0] * 5 + [1] * 4,
    ),
    "a chain across many cells": ([0.004 * step for step in range(50)], [0] * 50),
    "no wrap at 180": ([179.999] * 3 + [-179.999] * 2, [-1] * 5),
}

# Each case lists (weekday, hour) slots at one location, then whether they cluster with linear and with cyclic time.
TEMPORAL_CASES = {
    "three hours apart": ([(1, 10), (1, 13), (1, 16)], True, True),
    "five hours apart": ([(1, 5), (1, 10), (1, 15)], False, False),
    "four hours, inside in doubles": ([(1, 0), (1, 0), (1, 4)], True, True),
    "four hours, outside in doubles": ([(1, 3), (1, 3), (1, 7)], False, True),
    "adjacent weekdays": ([(1, 10), (2, 10), (3, 10)], True, True),
    "Saturday and Sunday": ([(6, 10), (6, 10), (0, 10)], False, True),
    "around midnight": ([(1, 23), (1, 23), (2, 0)], False, True),
}


def labels(labeled_df) -> dict:
    return {
        row.id: (row.is_core, row.near_roots, row.cluster)
        for row in labeled_df.collect()
    }


def expected(positions, min_samples, weights=None, ids=None) -> dict:
    adjacency = brute_force.squared_distances(positions, positions) <= 1
    return brute_force.dbscan(
        list(range(len(positions)) if ids is None else ids),
        adjacency,
        min_samples,
        weights,
    )


def clusters_by_case(labeled_df) -> dict[str, list[int]]:
    return (
        labeled_df.toPandas()
        .sort_values("id")
        .groupby("name")
        .cluster.agg(list)
        .to_dict()
    )


def test_spatial_edge_cases(spark):
    rows = [
        (name, id, 0.0, float(y))
        for name, (longitudes, _) in SPATIAL_CASES.items()
        for id, y in enumerate(longitudes)
    ]
    points_df = spark.createDataFrame(rows, "name string, id int, x double, y double")
    actual = clusters_by_case(
        dbscan(points_df, euclidean_space(("x", "y"), 0.01), 5, ["name"])
    )
    assert actual == {
        name: expected_labels for name, (_, expected_labels) in SPATIAL_CASES.items()
    }


@pytest.mark.parametrize("wraps", [False, True])
def test_temporal_edge_cases(spark, wraps):
    rows = [
        (name, id, 0.0, 0.0, *slot)
        for name, (slots, *_) in TEMPORAL_CASES.items()
        for id, slot in enumerate(slots)
    ]
    schema = "name string, id int, latitude double, longitude double, day_of_week int, hour_of_day int"
    points_df = with_spacetime_features(spark.createDataFrame(rows, schema))
    actual = clusters_by_case(
        dbscan(
            points_df,
            cyclic_neighborhood() if wraps else DEFAULTS.neighborhood,
            3,
            ["name"],
        )
    )
    assert actual == {
        name: [0 if clustered[wraps] else -1] * 3
        for name, (_, *clustered) in TEMPORAL_CASES.items()
    }


@pytest.mark.parametrize(
    ("dimensions", "min_samples"), [(1, 5), (2, 5), (2, 12), (3, 3)]
)
def test_matches_brute_force(spark, at_any_size, dimensions, min_samples):
    positions = make_edge_case_points(seed=min_samples, dimensions=dimensions)
    weights = np.random.default_rng(0).choice([1, 1, 1, 2, 3], len(positions))
    points_df = make_points_df(spark, positions, mass=weights).repartition(5)
    result_df = dbscan(
        points_df, euclidean_space(AXES[:dimensions], 1), min_samples, weight="mass"
    )
    assert labels(result_df) == expected(positions, min_samples, weights)


def test_multiple_min_samples_and_groups_on_large_data_path(spark, as_if_large):
    positions = make_edge_case_points(seed=8, size=90)
    points_df = make_points_df(spark, positions, half=np.arange(len(positions)) % 2)
    result_df = materialize(dbscan(points_df, EUCLIDEAN_2D, [2, 6], ["half"]))
    for half, min_samples in product([0, 1], [2, 6]):
        expected_labels = expected(
            positions[half::2], min_samples, ids=range(half, len(positions), 2)
        )
        assert (
            labels(result_df.where(f"half = {half} AND min_samples = {min_samples}"))
            == expected_labels
        )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-8, 8)] * 2), min_size=8, max_size=40),
        min_size=12,
        max_size=12,
    )
)
def test_each_group_and_min_samples_matches_brute_force(spark, groups):
    rows = [
        (trial, id, x / 5, y / 5)
        for trial, positions in enumerate(groups)
        for id, (x, y) in enumerate(positions)
    ]
    points_df = spark.createDataFrame(rows, "trial int, id int, x double, y double")
    result_rows = dbscan(points_df, EUCLIDEAN_2D, [1, 4, 7], ["trial"]).collect()
    for (trial, positions), min_samples in product(enumerate(groups), [1, 4, 7]):
        group_rows = [
            row
            for row in result_rows
            if (row.trial, row.min_samples) == (trial, min_samples)
        ]
        expected_labels = expected(np.array(positions) / 5, min_samples)
        assert {
            row.id: (row.is_core, row.near_roots, row.cluster) for row in group_rows
        } == expected_labels


@pytest.mark.parametrize(("gap", "clusters"), [(0.999, 1), (1.001, 2)])
def test_dense_cells_are_connected_through_unsampled_points(spark, gap, clusters):
    segment = np.linspace(0, 0.3, 400)[:, None] * [1, -1] + [0.1, 0.5]
    unit_normal = np.array([1, 1]) / math.sqrt(2)
    positions = np.vstack(
        [segment, segment + 1.05 * unit_normal, segment[-1:] + gap * unit_normal]
    )
    actual = labels(dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5))
    assert actual == expected(positions, 5)
    assert len({cluster for *_, cluster in actual.values()}) == clusters


@pytest.mark.parametrize(("unlisted_neighbors", "is_core"), [(2, False), (3, True)])
def test_sparse_cell_point_counts_each_dense_cell_neighbor_once(
    spark, unlisted_neighbors, is_core
):
    dense_points = np.random.default_rng(0).uniform(0, 0.1, (400, 2))
    neighbors = [[0.6, 0.01 * step] for step in range(unlisted_neighbors + 1)]
    positions = np.vstack([[[1.5, 0]], neighbors[:1], dense_points, neighbors[1:]])
    actual = labels(dbscan(make_points_df(spark, positions), EUCLIDEAN_2D, 5))
    assert actual == expected(positions, 5)
    assert actual[0][0] == is_core


def test_supports_string_ids(spark):
    positions = make_edge_case_points(seed=3, size=20)
    ids = [f"{'Zaé🔥ｔ'[index % 5]}{index}" for index in range(len(positions))]
    assert labels(
        dbscan(make_points_df(spark, positions, id=ids), EUCLIDEAN_2D, 4)
    ) == expected(positions, 4, ids=ids)


def test_rows_with_null_group_or_non_finite_position_are_noise(spark):
    rows = [
        ("a", 0.0),
        ("a", -0.0),
        ("a", None),
        ("a", math.nan),
        ("a", math.inf),
        (None, 0.0),
        (None, 0.0),
    ]
    rows_with_ids = [(id, *row, 0.0) for id, row in enumerate(rows)]
    points_df = spark.createDataFrame(
        rows_with_ids, "id int, g string, x double, y double"
    )
    result_rows = dbscan(points_df, EUCLIDEAN_2D, 2, ["g"]).orderBy("id").collect()
    assert [row.cluster for row in result_rows] == [0, 0, -1, -1, -1, -1, -1]


@pytest.mark.parametrize("radius", [0, -1, math.inf, math.nan])
def test_rejects_invalid_radius(radius):
    with pytest.raises(ValueError, match="radius"):
        euclidean_space(("x", "y"), radius)


@pytest.mark.parametrize("seed", [0, 1])
def test_incremental_update_matches_full_recompute_and_stays_local(spark, seed):
    rng = np.random.default_rng(seed)
    positions = rng.uniform(0, 45, (2200, 2))
    ids = rng.permutation(2200)
    initial_df = materialize(
        dbscan(
            make_points_df(spark, positions[:-12], id=ids[:-12]),
            EUCLIDEAN_2D,
            5,
            label=None,
        )
    )
    removed_df = initial_df.where(initial_df.id.isin(ids[:12].tolist()))
    changed_rows = update_clusters(
        initial_df,
        removed_df,
        make_points_df(spark, positions[-12:], id=ids[-12:]),
        EUCLIDEAN_2D,
        5,
    ).collect()

    merged_by_id = {
        row.id: row
        for row in initial_df.collect() + changed_rows
        if row.id not in ids[:12]
    }
    expected_labels = {
        id: label[:2]
        for id, label in expected(positions[12:], 5, ids=ids[12:].tolist()).items()
    }
    assert {
        id: (row.is_core, row.near_roots) for id, row in merged_by_id.items()
    } == expected_labels
    assert all(row.root_id == min(row.near_roots, default=None) for row in changed_rows)
    assert len(changed_rows) < 0.7 * len(merged_by_id)


def test_stable_cluster_radius_adapts_to_density(spark):
    rng = np.random.default_rng(0)
    spreads = {(0, 0): 0.05, (1.2, 0): 0.05, (60, 0): 2.5}
    positions = np.vstack(
        [
            center + rng.uniform(-spread, spread, (30, 2))
            for center, spread in spreads.items()
        ]
    )
    points_df = make_points_df(
        spark, positions, weight=np.ones(len(positions), dtype=int)
    )
    result_pdf = (
        select_stable_clusters(points_df, ("x", "y"), [0.1, 0.5, 4, 100], min_samples=8)
        .toPandas()
        .sort_values("id")
    )
    assert list(result_pdf.root_id) == [0] * 30 + [30] * 30 + [60] * 30
    assert list(result_pdf.groupby("root_id").radius.first()) == [0.5, 0.5, 4]
