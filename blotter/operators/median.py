"""Geometric medians for groups of any size, with a guaranteed error bound.

Each iteration bins a group's points on a polar grid around its current estimate and aggregates every cell to its
centroid. The grid bounds the size of this summary, and by convexity the summary's minimum total distance never
exceeds the group's. Solving the summary therefore yields both the next estimate and a lower bound. A group has
converged once its exact total distance is within tolerance of that bound, which usually takes two iterations.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import NotConvergedError
from blotter.operators.skew import salted_join
from blotter.workspace import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 9e-4
# Distances below this are treated as zero.
RESOLUTION = 1e-10
MAX_ITERATIONS = 20

# Angular width of a grid cell, and also the log of the ratio of its outer to inner radius.
# The relative error from merging a cell's points is at most a quarter of this value squared, well within tolerance.
_CELL_ANGLE = 2 * math.pi / 192
_SOLVER_TOLERANCE = 1e-6
_MAX_SOLVER_STEPS = 400


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return `(key, weight, median_x, median_y, total_distance)` for points with `x`, `y` and a positive `weight`.

    `total_distance` is exact for the returned point, and within a relative `TOLERANCE` of the optimum.
    """
    points = materialize(points.select(key, "x", "y", "weight"))
    means = (
        F.expr(f"sum({axis} * weight) / sum(weight) AS median_{axis}") for axis in "xy"
    )
    estimates = points.groupBy(key).agg(*means)
    converged = []
    for _ in range(MAX_ITERATIONS):
        joined = salted_join(points, estimates, [key])
        evaluated, metrics = materialize_with_metrics(
            _evaluate_estimates(joined, key), groups=F.expr("count_if(NOT good_enough)")
        )
        converged.append(
            evaluated.where("good_enough").select(
                key, "weight", "median_x", "median_y", "total_distance"
            )
        )
        if not metrics["groups"]:
            return reduce(DataFrame.unionByName, converged)
        update_exprs = (
            f"median_{axis} + best.d{axis} AS median_{axis}" for axis in "xy"
        )
        estimates = evaluated.where("NOT good_enough").selectExpr(key, *update_exprs)
    raise NotConvergedError(f"Medians were still moving after {MAX_ITERATIONS} passes")


def _evaluate_estimates(points_with_estimates: DataFrame, key: str) -> DataFrame:
    group_cols = (key, "median_x", "median_y")
    offsets = points_with_estimates.selectExpr(
        "*", "x - median_x AS dx", "y - median_y AS dy"
    )
    cells = offsets.selectExpr("*", "sqrt(dx * dx + dy * dy) AS distance").groupBy(
        *group_cols,
        F.expr(f"floor(ln(greatest(distance, {RESOLUTION}D)) / {_CELL_ANGLE}D)"),
        F.expr(f"floor(atan2(dy, dx) / {_CELL_ANGLE}D)"),
    )
    centroids = cells.agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(weight * distance) AS total_distance"),
        F.expr(
            "array(sum(weight * dx) / sum(weight), sum(weight * dy) / sum(weight), sum(weight)) AS centroid"
        ),
    )
    summaries = centroids.groupBy(*group_cols).agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(total_distance) AS total_distance"),
        F.expr("flatten(collect_list(centroid)) AS summary"),
    )
    solve_udf = F.pandas_udf(
        _solve_summaries, "dx double, dy double, lower_bound double"
    )
    converged_expr = f"total_distance <= best.lower_bound * {1 + TOLERANCE}D + weight * {RESOLUTION}D AS good_enough"
    return (
        summaries.withColumn("best", solve_udf("summary"))
        .drop("summary")
        .selectExpr("*", converged_expr)
    )


def _solve_summaries(summaries: pd.Series) -> pd.DataFrame:
    """Find the geometric median of each summary with the ellipsoid method, vectorized over the batch.

    Unlike Weiszfeld's algorithm, it does not slow down when the median coincides with a point or the points are
    collinear, and every step yields a lower bound. Each summary is a flat list of `x, y, weight` triples.
    """
    sizes = summaries.map(len).to_numpy() // 3
    starts = np.cumsum(sizes) - sizes
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    centroids = np.concatenate(summaries.to_list()).reshape(-1, 3)
    positions = centroids[:, :2]
    weights = centroids[:, 2]

    center = np.zeros((len(sizes), 2))
    shape = (
        np.eye(2)
        * 2
        * np.maximum.reduceat(np.hypot(*positions.T), starts)[:, None, None]
    )
    best_center = center.copy()
    best_cost = np.full(len(sizes), np.inf)
    lower_bound = np.zeros(len(sizes))
    for _ in range(_MAX_SOLVER_STEPS):
        offsets = center[group_idx] - positions
        distances = np.hypot(*offsets.T)
        cost = np.add.reduceat(weights * distances, starts)
        gradient = np.add.reduceat(
            offsets * (weights / np.where(distances > 0, distances, 1))[:, None], starts
        )
        scaled_gradient = np.einsum("gij,gi->gj", shape, gradient)
        max_improvement = np.hypot(*scaled_gradient.T)

        best_center[cost < best_cost] = center[cost < best_cost]
        best_cost = np.minimum(best_cost, cost)
        lower_bound = np.maximum(lower_bound, cost - max_improvement)
        active = best_cost - lower_bound > _SOLVER_TOLERANCE * best_cost
        if not active.any():
            break
        cut = scaled_gradient[active] / max_improvement[active, None]
        step = np.einsum("gij,gj->gi", shape[active], cut)
        center[active] -= step / 3
        shape[active] = (
            shape[active] * (2 / np.sqrt(3))
            + (2 / 3 - 2 / np.sqrt(3)) * step[:, :, None] * cut[:, None, :]
        )
    return pd.DataFrame(
        {"dx": best_center[:, 0], "dy": best_center[:, 1], "lower_bound": lower_bound}
    )
