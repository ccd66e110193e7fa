"""Distance self-joins for finding neighbour pairs and counting the neighbours of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.boxes import BoxTree
from blotter.operators.skew import salted_join
from blotter.operators.space import Space
from blotter.workspace import materialize


def deduplicate_points(
    rows: DataFrame,
    axes: Sequence[str],
    by: Sequence[str] = (),
    *,
    key: str = "id",
    weight: str | None = None,
) -> DataFrame:
    """Merge rows with the same coordinates into one point, with their minimum key as `id` and their total `weight`.

    Rows are partially aggregated before the shuffle, so heavily duplicated coordinates do not cause skew.
    Rows with null or non-finite coordinates are dropped.
    """
    valid_rows = rows.filter(
        " AND ".join(f"abs({axis}) < double('inf')" for axis in axes)
    )
    total_weight = F.sum(weight) if weight else F.count("*")
    return valid_rows.groupBy(*by, *axes).agg(
        F.min(key).alias("id"), total_weight.alias("weight")
    )


def neighbor_pairs(
    points: DataFrame, space: Space, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each point from `deduplicate_points` with every neighbour (the `point` struct), including itself."""
    points = materialize(points)
    return BoxTree.build(points, space, by).pairs(points)


def with_neighbor_count(
    rows: DataFrame,
    space: Space,
    by: Sequence[str] = (),
    *,
    key: str = "id",
    weight: str | None = None,
) -> DataFrame:
    """Add `neighbor_count`, the exact total weight of each row's neighbours, including the row itself.

    No pairs are shuffled. Dense areas are counted by whole bounding boxes, except at the neighbourhood boundary.
    """
    rows = materialize(rows)
    join_keys = [*by, *space.names]
    points = materialize(
        deduplicate_points(rows, space.names, by, key=key, weight=weight)
    )
    counts = BoxTree.build(points, space, by).weigh_neighbors(points, join_keys)
    return salted_join(
        rows,
        counts.selectExpr(*join_keys, "neighbor_weight AS neighbor_count"),
        join_keys,
        "left",
    )
