"""Convex hulls for groups of any size.

The hull of a group equals the hull of its partial hulls. Each partition therefore first reduces its rows of each
group to their hull vertices, and only those few points are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return the hull vertices of each group as `(key, vertex_no, x, y)`. `key`, `x` and `y` must be integers.

    Vertices are numbered from 1, counter-clockwise from the smallest `(x, y)`. Collinear edge points are excluded.
    """
    schema = f"{key} bigint, vertex_no int, x bigint, y bigint"

    def compute_partition_hulls(rows: DataFrame) -> DataFrame:
        return (
            rows.select(key, "x", "y")
            .sortWithinPartitions(key)
            .mapInPandas(_compute_group_hulls, schema)
        )

    return compute_partition_hulls(compute_partition_hulls(points).repartition(key))


def _compute_group_hulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute hulls over key-sorted batches, buffering only the vertices of the group that may span the next batch."""
    pending = np.empty((0, 4), dtype=np.int64)
    for batch in batches:
        rows = np.vstack([pending[:, [0, 2, 3]], batch.to_numpy(dtype=np.int64)])
        *completed, pending = map(
            _monotone_chain_hull,
            np.split(rows, np.flatnonzero(np.diff(rows[:, 0])) + 1),
        )
        if completed:
            yield pd.DataFrame(np.vstack(completed))
    yield pd.DataFrame(pending)


def _monotone_chain_hull(rows: np.ndarray) -> np.ndarray:
    """Run Andrew's monotone chain on `(key, x, y)` rows. The upper hull is the lower hull of the negated points."""
    points = rows[np.lexsort((rows[:, 2], rows[:, 1])), 1:]
    upper = [(-x, -y) for x, y in _lower_hull(-points[::-1])]
    vertices = dict.fromkeys(_lower_hull(points) + upper)
    return np.array(
        [(rows[0, 0], number, x, y) for number, (x, y) in enumerate(vertices, start=1)],
        dtype=np.int64,
    )


def _lower_hull(points: np.ndarray) -> list[tuple[int, int]]:
    ys = points[:, 1]
    # A point with lower points on both sides cannot be a vertex. Pruning these leaves few points for the loop,
    # which uses Python integers for exact arithmetic.
    is_candidate = (ys == np.minimum.accumulate(ys)) | (
        ys == np.minimum.accumulate(ys[::-1])[::-1]
    )
    chain: list[tuple[int, int]] = []
    for x, y in points[is_candidate].tolist():
        while len(chain) > 1:
            (x0, y0), (x1, y1) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append((x, y))
    return chain
