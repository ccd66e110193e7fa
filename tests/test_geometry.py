from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from blotter.operators.hull import convex_hulls
from blotter.operators.median import TOLERANCE, geometric_medians
from tests import brute_force

_rng = np.random.default_rng(0)


def test_convex_hulls(spark, at_any_size):
    large_coord = 10**11
    shapes = [
        [(3, 4)] * 3,
        [(step, 2 * step) for step in range(80)],
        [(5, step) for step in range(80)],
        [(x, y) for x in range(12) for y in range(12)],
        [(x, x * x) for x in range(-90, 90)],
        list(map(tuple, _rng.integers(-50, 50, (400, 2)).tolist())),
        [
            (-large_coord, -large_coord),
            (large_coord - 1, large_coord - 2),
            (large_coord, large_coord - 1),
            (-large_coord, large_coord),
        ],
    ]
    rows = [
        (shape_id, *point) for shape_id, shape in enumerate(shapes) for point in shape
    ]
    points_df = spark.createDataFrame(
        rows, "shape int, x bigint, y bigint"
    ).repartition(3)
    hull_rows = sorted(convex_hulls(points_df, "shape").collect())
    for shape_id, shape in enumerate(shapes):
        vertices = [row for row in hull_rows if row.shape == shape_id]
        assert [row.vertex_no for row in vertices] == list(range(1, len(vertices) + 1))
        brute_force.assert_is_hull([(row.x, row.y) for row in vertices], shape)


def test_geometric_medians(spark, at_any_size):
    random_points = _rng.normal(size=(300, 2))
    shapes = [
        ([[36.083146, -0.051273]], [7]),
        ([[0, 0], [1, 1]], [5, 5]),
        ([[0, 0], [1, 1]], [1001, 1000]),
        (np.arange(9)[:, None] ** 2 * [1, 3], [1] * 9),
        (np.arange(9)[:, None] ** 2 * [0, 1], [1] * 9),
        (random_points, [1] * 300),
        (random_points * 1e-6 + 179, [1] * 300),
        (random_points, [10**6] + [1] * 299),
        (np.vstack([random_points * 1e-3, [[500, 0]]]), [1] * 301),
        (np.vstack([random_points * 1e-4, random_points[:299] * 1e-4 + 1]), [1] * 599),
    ]
    shape_pdfs = [
        pd.DataFrame(np.asarray(points, dtype=float), columns=["x", "y"]).assign(
            weight=weights, number=shape_id
        )
        for shape_id, (points, weights) in enumerate(shapes)
    ]
    medians = sorted(
        geometric_medians(
            spark.createDataFrame(pd.concat(shape_pdfs)), "number"
        ).collect()
    )
    for median, pdf in zip(medians, shape_pdfs, strict=True):
        min_distance = brute_force.min_total_distance(
            pdf[["x", "y"]].values, pdf.weight.values
        )
        total_distance = (
            np.hypot(pdf.x - median.median_x, pdf.y - median.median_y) @ pdf.weight
        )
        assert median.total_distance == pytest.approx(total_distance)
        assert (
            total_distance <= min_distance * (1 + TOLERANCE) + 1e-9 * pdf.weight.sum()
        )
