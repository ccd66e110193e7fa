"""Synthetic point sets that cover edge cases for grid-based spatial algorithms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

AXES = ("x", "y", "z")


def make_edge_case_points(seed: int, dimensions: int = 2, size: int = 60) -> np.ndarray:
    """Generate test points for radius 1: clusters, a lattice with exact unit gaps, duplicates, noise, a chain and outliers."""
    rng = np.random.default_rng(seed)
    point_sets = (
        rng.normal(0, 0.3, (size, dimensions)),
        rng.normal(1.6, 0.1, (size, dimensions)),
        rng.integers(-16, -6, (size, dimensions)) / 2,
        np.full((size // 3, dimensions), 4.25),
        rng.uniform(-5, 5, (2 * size, dimensions)),
        np.linspace(6, 18, size)[:, None] * np.ones(dimensions),
        rng.uniform(-1e4, 1e4, (4, dimensions)),
    )
    return rng.permutation(np.vstack(point_sets))


def make_points_df(
    spark: SparkSession, positions: np.ndarray, **columns: object
) -> DataFrame:
    """Build a DataFrame with coordinates `x`, `y`, ... and any extra `columns`. `id` defaults to the 0-based row index."""
    coordinates = dict(zip(AXES, np.asarray(positions, dtype=float).T))
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(positions)), **coordinates, **columns})
    )
