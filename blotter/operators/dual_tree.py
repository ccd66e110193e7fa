"""Dual-tree counting of point pairs by distance (Gray and Moore, NIPS 2000).

If the minimum and maximum distance between two bounding boxes fall in the same distance bin (*ring*), their pairs are
counted in bulk from each box's weight per mark. Only box pairs that straddle a bin boundary are expanded, and each
unordered pair is visited once.

The upper tree levels are DataFrames, traversed with joins: *blocks* of consecutive points on a Z-order curve, runs of
blocks, and so on. Each remaining pair of blocks becomes one row, and its traversal continues in two small k-d trees.
A dense area can therefore be spread over as many tasks as it has block pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.operators.nearest import (
    FANOUT,
    sort_by_z_order,
    run_lengths_by_level,
    squared,
)
from blotter.operators.skew import get_shuffle_partitions
from blotter.operators.space import Extent, double, euclidean_space
from blotter.workspace import broadcast_if_small, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POINTS = 4096
_LEAF_POINTS = 8
# Leaf pairs per batch of point-by-point comparisons, sized to keep the arrays in the CPU cache.
_LEAF_PAIRS = 512

_SIDES = ("one", "other")


def count_pairs(
    points: DataFrame,
    axes: Sequence[str],
    by: str,
    radii: Sequence[float],
    mark: str,
    gaps: Sequence[int],
) -> DataFrame:
    """Count unordered item pairs with the same `by` within the largest of `radii`, as `(by, ring, gap, pairs)`.

    Each row of `points` has two axes and an integer `mark`, such as a day, and represents `weight` items. Values must
    be non-null, and rows must be unique ignoring their weight. A pair's `ring` is the number of `radii` its distance
    exceeds, and its `gap` is the number of `gaps` its mark difference exceeds. Both sequences must be ascending.
    """
    renamed = points.selectExpr(
        f"{by} AS kind",
        *map("double({}) AS {}".format, axes, "xy"),
        f"{mark} AS mark",
        "weight",
    )
    ordered, num_points = sort_by_z_order(
        renamed, ["x", "y"], by=["kind"], ties=["mark"]
    )
    blocks = materialize(
        _summarize_blocks(
            ordered.withColumn("block", F.expr(f"slot div {BLOCK_POINTS}"))
        )
    )
    bins = _PairBins([float(radius) * radius for radius in radii], list(gaps))

    # Repartition explicitly: Spark sizes tasks by bytes and would keep all pairs in one if the points are broadcast.
    pairs = _candidate_block_pairs(
        blocks, math.ceil(num_points / BLOCK_POINTS), bins
    ).repartition(get_shuffle_partitions(points), *_SIDES)
    for side in _SIDES:
        block_points = broadcast_if_small(blocks).selectExpr(
            f"block AS {side}", "points", "stand_ins"
        )
        points_expr = f"if(is_whole, stand_ins, points) AS {side}_points"
        pairs = pairs.join(block_points, side).selectExpr(*pairs.columns, points_expr)

    schema = points.selectExpr(
        by, "0 AS ring", "0 AS gap", "0L AS pairs"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_block, left, right in zip(*batch.columns):
                rows = bins.count_blocks(
                    left.values, right.values, is_same_block.as_py()
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
                )

    partial_counts = pairs.selectExpr(
        "one = other", "one_points", "other_points"
    ).mapInArrow(count_partition, schema)
    return partial_counts.groupBy(by, "ring", "gap").agg(F.sum("pairs").alias("pairs"))


def _summarize_blocks(points: DataFrame) -> DataFrame:
    """Return each block's bounding box, `points` and `stand_ins`: one point in the box per mark, with its weight."""
    point = F.struct("kind", "x", "y", "mark", "weight")
    by_mark = points.repartition("block").groupBy("block", "mark")
    by_mark = by_mark.agg(
        *_box(Extent.point()),
        F.collect_list(point).alias("points"),
        F.sum("weight").alias("weight"),
    )
    representative = F.expr(
        "struct(lo_kind AS kind, lo_x AS x, lo_y AS y, mark, weight)"
    )
    list_aggs = F.flatten(F.collect_list("points")).alias("points"), F.collect_list(
        representative
    ).alias("stand_ins")
    return by_mark.groupBy("block").agg(*_box(Extent.box("")), *list_aggs)


def _box(parts: Extent) -> list[Column]:
    """Return the aggregate expressions for the bounding box of `parts` over the group key (`kind`), `x` and `y`."""
    bounds = (("min", parts.low, "lo_"), ("max", parts.high, "hi_"))
    return [
        F.expr(f"{agg}({src}{name}) AS {dst}{name}")
        for agg, src, dst in bounds
        for name in ("kind", "x", "y")
    ]


def _candidate_block_pairs(
    blocks: DataFrame, count: int, bands: _PairBins
) -> DataFrame:
    """Return `(one, other, is_whole)` for the block pairs that may contain a pair in range, with `one <= other`."""
    run_lengths = [1, *run_lengths_by_level(count)] if count > FANOUT else [1]
    runs = blocks.withColumn("length", F.explode(F.lit(run_lengths))).groupBy(
        "length", F.expr("block div length AS run")
    )
    runs = broadcast_if_small(materialize(runs.agg(*_box(Extent.box("")))))

    plane = euclidean_space(["x", "y"], 1)
    boxes = [Extent.box(f"{side}_box.") for side in _SIDES]
    min_ring, max_ring = (
        " + ".join(
            f"int({squared(gaps_fn(*boxes))} > {double(limit)})"
            for limit in bands.squared_radii
        )
        for gaps_fn in (plane.least_gaps, plane.greatest_gaps)
    )
    kinds_overlap = (
        "one_box.lo_kind <= other_box.hi_kind AND other_box.lo_kind <= one_box.hi_kind"
    )
    pairs = blocks.sparkSession.range(1).selectExpr("id AS one", "id AS other")
    for length in reversed(run_lengths):
        level = runs.where(F.col("length") == length)
        pairs = pairs.select(*_SIDES)
        for side in _SIDES:
            children = level.selectExpr(
                f"run div {FANOUT} AS {side}", f"struct(*) AS {side}_box"
            )
            pairs = pairs.join(children, side).withColumn(
                side, F.col(f"{side}_box.run")
            )
        pairs = pairs.where(
            f"one <= other AND {kinds_overlap} AND {min_ring} < {len(bands.squared_radii)}"
        )
    return pairs.selectExpr(
        *_SIDES,
        f"one_box.lo_kind = other_box.hi_kind AND {min_ring} = {max_ring} AS is_whole",
    )


class _KDTree:
    """A balanced k-d tree. Points are stored in leaf order, padded with zero-weight points to fill every leaf."""

    def __init__(self, points: pa.StructArray):
        self.depth = ((len(points) - 1) // _LEAF_POINTS).bit_length()
        coords = np.array([points.field(axis) for axis in "xy"])
        slots = np.arange(_LEAF_POINTS << self.depth)
        for level in range(self.depth):
            slots = slots.reshape(2**level, -1)
            x, y = coords[:, slots % len(points)]
            split_coords = np.where(
                (np.ptp(x, axis=1) >= np.ptp(y, axis=1))[:, None], x, y
            )
            slots = np.take_along_axis(
                slots, split_coords.argpartition(slots.shape[1] // 2), axis=1
            )
        slots = slots.reshape(-1, _LEAF_POINTS)
        rows = slots % len(points)
        self.places = coords[:, rows]
        self.marks = np.asarray(points.field("mark"), np.int64)[rows]
        self.weights = np.asarray(points.field("weight"))[rows] * (slots < len(points))

    def corners(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_node = self.places.reshape(2, 2**level, -1)
        return by_node.min(axis=2)[:, nodes], by_node.max(axis=2)[:, nodes]

    def weights_by_mark(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct marks and the node-by-mark weight matrix for `level`."""
        marks, columns = np.unique(self.marks.ravel(), return_inverse=True)
        weights = np.zeros((2**level, len(marks)), np.int64)
        np.add.at(
            weights,
            (np.arange(len(columns)) * 2**level // len(columns), columns),
            self.weights.ravel(),
        )
        return marks, weights


@dataclass(frozen=True)
class _PairBins:
    squared_radii: list[float]
    gaps: list[int]

    def count_blocks(
        self, left: pa.StructArray, right: pa.StructArray, is_same_block: bool
    ) -> Iterator[tuple]:
        """Yield `(kind, ring, gap, pairs)` counts between two blocks, or within a single block."""
        kinds = pc.unique(left.field("kind"))
        for kind in kinds.filter(pc.is_in(kinds, right.field("kind"))):
            left_tree = _KDTree(left.filter(pc.equal(left.field("kind"), kind)))
            right_tree = (
                left_tree
                if is_same_block
                else _KDTree(right.filter(pc.equal(right.field("kind"), kind)))
            )
            counts = self._count_trees(left_tree, right_tree)
            for ring, gap in np.argwhere(counts).tolist():
                yield kind.as_py(), ring, gap, int(counts[ring, gap])

    def _count_trees(self, left: _KDTree, right: _KDTree) -> np.ndarray:
        """Count pairs by ring and gap, correcting for the double counts and self-pairs of a node paired with itself."""
        between, within = np.zeros(
            (2, len(self.squared_radii) + 1, len(self.gaps) + 1), np.int64
        )
        nodes = np.zeros((2, 1), np.int64)
        for level in range(max(left.depth, right.depth) + 1):
            for side, tree in enumerate((left, right)):
                if 0 < level <= tree.depth:
                    nodes = nodes.repeat(2, axis=1)
                    nodes[side] = 2 * nodes[side] + np.arange(nodes.shape[1]) % 2
            if left is right:
                nodes = nodes[:, nodes[0] <= nodes[1]]
            levels = min(level, left.depth), min(level, right.depth)
            (left_low, left_high), (right_low, right_high) = map(
                _KDTree.corners, (left, right), levels, nodes
            )
            min_ring = self._ring(
                np.maximum(right_low - left_high, left_low - right_high).clip(0)
            )
            in_single_ring = min_ring == self._ring(
                np.maximum(right_high - left_low, left_high - right_low)
            )
            is_same_node = (nodes[0] == nodes[1]) & (left is right)
            for counts, mask in (
                (between, in_single_ring & ~is_same_node),
                (within, in_single_ring & is_same_node),
            ):
                for ring in set(min_ring[mask].tolist()) - {len(self.squared_radii)}:
                    counts[ring] += self._count_whole(
                        left, right, levels, nodes[:, mask & (min_ring == ring)]
                    )
            nodes = nodes[:, ~in_single_ring]
            is_same_node = is_same_node[~in_single_ring]
        self._count_leaves(left, right, nodes[:, ~is_same_node], between)
        self._count_leaves(left, right, nodes[:, is_same_node], within)
        within[0, 0] -= left.weights.sum() * (left is right)
        return (between + within // 2)[:-1]

    def _count_whole(
        self, left: _KDTree, right: _KDTree, levels: tuple[int, int], nodes: np.ndarray
    ) -> np.ndarray:
        (left_marks, left_weights), (right_marks, right_weights) = map(
            _KDTree.weights_by_mark, (left, right), levels
        )
        adjacency = np.zeros((len(left_weights), len(right_weights)))
        adjacency[*nodes] = 1
        prefix_sums = np.pad(
            (adjacency @ right_weights).astype(np.int64).cumsum(axis=1),
            ((0, 0), (1, 0)),
        )
        spans = (
            right_marks.searchsorted([left_marks - gap, left_marks + gap + 1])
            for gap in self.gaps
        )
        cumulative = [
            (left_weights * (prefix_sums[:, end] - prefix_sums[:, start])).sum()
            for start, end in spans
        ]
        return np.diff([0, *cumulative, left_weights.sum(axis=1) @ prefix_sums[:, -1]])

    def _count_leaves(
        self, left: _KDTree, right: _KDTree, leaves: np.ndarray, counts: np.ndarray
    ) -> None:
        for start in range(0, leaves.shape[1], _LEAF_PAIRS):
            left_idx, right_idx = leaves[:, start : start + _LEAF_PAIRS]
            ring = self._ring(
                left.places[:, left_idx, :, None] - right.places[:, right_idx, None, :]
            )
            gap = _count_limits_exceeded(
                np.abs(left.marks[left_idx, :, None] - right.marks[right_idx, None, :]),
                self.gaps,
            )
            pair_weights = (
                left.weights[left_idx, :, None] * right.weights[right_idx, None, :]
            )
            np.add.at(
                counts.reshape(-1),
                (ring * counts.shape[1] + gap).ravel(),
                pair_weights.ravel(),
            )

    def _ring(self, gaps: np.ndarray) -> np.ndarray:
        return _count_limits_exceeded(
            gaps[0] * gaps[0] + gaps[1] * gaps[1], self.squared_radii
        )


def _count_limits_exceeded(values: np.ndarray, limits: Sequence[float]) -> np.ndarray:
    count = np.zeros(values.shape, np.int32)
    for limit in limits:
        count += values > limit
    return count
