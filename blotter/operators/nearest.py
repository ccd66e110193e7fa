"""Exact nearest-neighbour search in the plane, with no distance limit.

Points are sorted along a Z-order curve and grouped recursively into fixed-length runs, which form the nodes of a
packed R-tree with one table per level. Probes (query points) are joined to these tables from the top down. Each level
tightens a probe's upper bound on the search distance and prunes the nodes whose bounding box lies beyond it.

When the probes are the indexed points themselves, nearly all have their neighbours close by on the curve. Each
*block* of the curve is therefore searched locally by one task first, and only unresolved probes traverse the tree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.block_search import CURVE_BITS, BlockSearch, ZOrderCurve
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import get_shuffle_partitions
from blotter.operators.space import Extent, Space, euclidean_space
from blotter.workspace import materialize, materialize_with_metrics

FANOUT = 16
# Number of points per block. Each block is searched locally by one task.
BLOCK_POINTS = 65_536
# Maximum number of fixed-width rows in a broadcast tree level; larger levels use a shuffle join.
BROADCAST_ROWS = 200_000
# Relative tolerance on the distance bound, so that callers can break near ties in exact arithmetic.
TIE_MARGIN = 1e-12

_BOX = Extent.box("")
_SEARCH_LIMIT = f"bound * {1 + TIE_MARGIN}D"


@dataclass(frozen=True)
class PointTree:
    """Packed R-tree for nearest-neighbour search over 2D points with an `id` and a positive integer `weight`."""

    axes: Sequence[str]
    points: DataFrame
    runs: DataFrame
    size: int
    curve: ZOrderCurve

    @classmethod
    def build(cls, points: DataFrame, axes: Sequence[str]) -> PointTree:
        """Sort the points and compute the nodes of all levels in a single aggregation."""
        points, size, curve = _sort_and_fit_curve(points, axes)
        run_lengths = F.lit(run_lengths_by_level(size)).cast("array<bigint>")
        points_by_level = points.withColumn("length", F.explode(run_lengths))
        nodes = points_by_level.groupBy("length", F.expr("slot div length AS run")).agg(
            F.expr("sum(weight) AS run_weight"),
            F.expr("min_by(weight, slot) AS first_weight"),
            *(F.expr(f"min_by({axis}, slot) AS first_{axis}") for axis in axes),
            *(F.expr(f"min({axis}) AS {_BOX.low}{axis}") for axis in axes),
            *(F.expr(f"max({axis}) AS {_BOX.high}{axis}") for axis in axes),
            *(
                F.expr(f"max({projection}) AS farthest_{i}")
                for i, projection in enumerate(_compass_projections(axes))
            ),
        )
        return cls(axes, points, materialize(nodes), size, curve)

    def nearest(self, probes: DataFrame, k: int = 1) -> DataFrame:
        """Return each probe's nearest points until their cumulative weight reaches `k`, including ties.

        `probes` must be distinct on the axes and may include `bound`, an upper bound on the squared search distance.
        The result has the axes, the `point` struct and `k_distance`. It is empty if the total weight is below `k`.
        """
        probe_window = Window.partitionBy(*self.axes)
        has_reached_k = (
            F.sum("point.weight").over(probe_window.orderBy("squared_distance")) >= k
        )
        return (
            self._leaves_in_reach(probes, k)
            .join(self._sized(self._leaves(), 1), "parent")
            .withColumn(
                "squared_distance", F.expr(squared(self._plane.gaps("", "point.")))
            )
            .filter(f"squared_distance <= {_SEARCH_LIMIT}")
            .withColumn("enough", F.when(has_reached_k, F.col("squared_distance")))
            .withColumn("bound", F.min("enough").over(probe_window))
            .filter(f"squared_distance <= {_SEARCH_LIMIT}")
            .selectExpr(*self.axes, "point", "sqrt(bound) AS k_distance")
        )

    def kth_distances(self, k: int) -> DataFrame:
        """Return each point's coordinates and `k_distance`, the radius enclosing weight `k`, including its own."""
        return self.with_kth_distance(k).select(*self.axes, "k_distance")

    def with_kth_distance(self, k: int) -> DataFrame:
        """Return `points` with `k_distance` added (see `kth_distances`), or no rows if the total weight is below `k`."""

        def append_bounds(block: pa.Table, search: BlockSearch) -> pa.Table:
            neighbors = search.around(k, block["weight"].to_numpy())
            return block.append_column("bound", [neighbors.bound]).append_column(
                "is_settled", [neighbors.is_settled]
            )

        schema = self.points.selectExpr("*", "0D AS bound", "true AS is_settled").schema
        is_unresolved = ~F.col("is_settled")
        bounded, metrics = materialize_with_metrics(
            self.per_block(self.points, append_bounds, schema),
            open=F.count_if(is_unresolved),
        )
        resolved = bounded.filter("is_settled AND bound < double('inf')").withColumn(
            "k_distance", F.sqrt("bound")
        )
        if metrics["open"]:
            distances = (
                self.nearest(bounded.filter(is_unresolved), k).drop("point").distinct()
            )
            resolved = resolved.unionByName(
                bounded.filter(is_unresolved).join(distances, list(self.axes))
            )
        return resolved.drop("bound", "is_settled")

    def per_block(
        self,
        points: DataFrame,
        func: Callable[[pa.Table, BlockSearch], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each block of `points`, which must be the tree's points, optionally with extra columns."""
        axes = self.axes
        curve = self.curve
        last_id = max(self.size - 1, 0) // BLOCK_POINTS

        def search_block(block: pa.Table) -> pa.Table:
            coords = np.array([block[axis].to_numpy() for axis in axes], float)
            block_id = block["_block"][0].as_py()
            return func(
                block.drop_columns("_block"),
                BlockSearch(coords, curve, (block_id == 0, block_id == last_id)),
            )

        blocks = points.selectExpr(
            "*", f"int(slot div {BLOCK_POINTS}) AS _block"
        ).repartitionById(last_id + 1, "_block")
        return blocks.groupBy("_block").applyInArrow(search_block, schema.toNullable())

    def nearest_by_direction(self, probes: DataFrame, k: int) -> DataFrame:
        """Return `(src, dst, distance, place)` for each probe's `k` nearest neighbours in its octant, including ties.

        Each probe has a point ID (`src`), its coordinates, its position on the curve (`place`), an octant from 0 to 3
        (`eighth`) and an upper bound on the squared search distance (`bound`).
        """
        probe_window = Window.partitionBy("place", "eighth")
        num_directions = len(_compass_projections(self.axes))

        def in_octant(max_projections: Sequence[str]) -> str:
            checks = [
                f"{target} >= {origin}"
                for target, origin in zip(
                    max_projections, _compass_projections(self.axes)
                )
            ]
            cases = (
                f"WHEN {octant} THEN {checks[octant - 1]} AND {checks[octant + 2]}"
                for octant in range(4)
            )
            return f"CASE eighth {' '.join(cases)} END"

        def tighten_bound(df: DataFrame, prefix: str) -> DataFrame:
            sq_dist = squared(self._plane.gaps("", prefix))
            octant_sq_dist = F.expr(
                f"if({in_octant(_compass_projections([prefix + axis for axis in self.axes]))}, nullif({sq_dist}, 0), NULL)"
            )
            nearest_first = probe_window.orderBy(F.asc_nulls_last("seen"))
            kth_sq_dist = F.nth_value("seen", k).over(
                nearest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            return df.withColumn("seen", octant_sq_dist).withColumn(
                "bound", F.least("bound", kth_sq_dist)
            )

        min_sq_dist = squared(self._plane.least_gaps(Extent.point(), _BOX))
        probe_cols = ["src", "place", *self.axes, "eighth", "bound"]
        frontier = probes.select(*probe_cols).repartition(
            get_shuffle_partitions(probes), "place"
        )
        frontier = frontier.selectExpr(
            "*", f"explode(sequence(0L, {FANOUT - 1})) AS run"
        )
        join_key = "run"
        for run_length in reversed(run_lengths_by_level(self.size)):
            nodes = self.runs.filter(F.col("length") == run_length).selectExpr(
                "*", f"run div {FANOUT} AS parent"
            )
            may_overlap = in_octant([f"farthest_{i}" for i in range(num_directions)])
            candidates = frontier.join(self._sized(nodes, run_length), join_key).filter(
                f"{may_overlap} AND {min_sq_dist} <= bound"
            )
            bounded = tighten_bound(candidates, "first_").withColumn(
                "bound", F.min("bound").over(probe_window)
            )
            frontier = bounded.filter(f"{min_sq_dist} <= bound").selectExpr(
                *probe_cols, "run AS parent"
            )
            join_key = "parent"

        sq_dist = squared(self._plane.gaps("", "point."))
        projections = _compass_projections([f"point.{axis}" for axis in self.axes])
        candidates = frontier.join(self._sized(self._leaves(), 1), "parent").filter(
            f"{in_octant(projections)} AND {sq_dist} <= bound"
        )
        nearest = tighten_bound(candidates, "point.").filter("seen <= bound")
        return nearest.selectExpr(
            "src", "point.id AS dst", "sqrt(seen) AS distance", "place"
        )

    @property
    def _plane(self) -> Space:
        return euclidean_space(self.axes, 1)

    def _leaves_in_reach(self, probes: DataFrame, k: int) -> DataFrame:
        """Return one row per probe and leaf node (`parent`) that may contain a point within the probe's `bound`."""
        min_sq_dist = squared(self._plane.least_gaps(Extent.point(), _BOX))
        node_bound = (
            f"CASE WHEN first_weight >= {k} THEN {squared(self._plane.gaps('', 'first_'))} "
            f"WHEN run_weight >= {k} THEN {squared(self._plane.greatest_gaps(Extent.point(), _BOX))} END"
        )
        initial_bound = "bound" if "bound" in probes.columns else "NULL"
        frontier = probes.selectExpr(
            *self.axes, f"coalesce({initial_bound}, double('inf')) AS bound"
        ).repartition(*self.axes)
        frontier = frontier.selectExpr(
            "*", f"explode(sequence(0L, {FANOUT - 1})) AS run"
        )
        join_key = "run"
        for run_length in reversed(run_lengths_by_level(self.size)):
            nodes = self.runs.filter(F.col("length") == run_length).selectExpr(
                "*", f"run div {FANOUT} AS parent"
            )
            frontier = (
                frontier.join(self._sized(nodes, run_length), join_key)
                .filter(f"{min_sq_dist} <= {_SEARCH_LIMIT}")
                .withColumn(
                    "bound",
                    F.min(F.expr(f"least(bound, {node_bound})")).over(
                        Window.partitionBy(*self.axes)
                    ),
                )
                .filter(f"{min_sq_dist} <= {_SEARCH_LIMIT}")
                .selectExpr(*self.axes, "bound", "run AS parent")
            )
            join_key = "parent"
        return frontier

    def _leaves(self) -> DataFrame:
        point = F.struct("id", "weight", *self.axes).alias("point")
        return self.points.select(F.expr(f"slot div {FANOUT} AS parent"), point)

    def _sized(self, level_df: DataFrame, run_length: int) -> DataFrame:
        return (
            F.broadcast(level_df)
            if math.ceil(self.size / run_length) <= BROADCAST_ROWS
            else level_df
        )


def sort_by_z_order(
    points: DataFrame,
    axes: Sequence[str],
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Return the points with a zero-based `slot` index, ordered by group and then Z-order, and the point count."""
    return _sort_and_fit_curve(points, axes, by, ties)[:2]


def _sort_and_fit_curve(
    points: DataFrame,
    axes: Sequence[str],
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> tuple[DataFrame, int, ZOrderCurve]:
    min_coord = F.least(*map(F.min, axes))
    max_coord = F.greatest(*map(F.max, axes))
    points, metrics = materialize_with_metrics(
        points, count=F.count("*"), low=min_coord, span=max_coord - min_coord
    )
    curve = ZOrderCurve(float(metrics["low"] or 0), float(metrics["span"] or 1))
    ordered = sort_rows(
        _with_z_order(points, axes, *curve), [*by, "z_order", *axes, *ties]
    ).with_position("slot")
    return ordered.to_frame().drop("z_order"), metrics["count"], curve


def _compass_projections(axes: Sequence[str]) -> list[str]:
    """Return SQL for a point's unnormalized projections onto the eight compass directions, in angular order."""
    x, y = axes
    return [
        x,
        f"({x} + {y})",
        y,
        f"({y} - {x})",
        f"-{x}",
        f"-({x} + {y})",
        f"-{y}",
        f"({x} - {y})",
    ]


def run_lengths_by_level(num_points: int) -> list[int]:
    """Return the points per node at each level, from the leaves up to a level with at most `FANOUT` nodes."""
    lengths = [FANOUT]
    while lengths[-1] * FANOUT < num_points:
        lengths.append(lengths[-1] * FANOUT)
    return lengths


def _with_z_order(
    points: DataFrame, axes: Sequence[str], min_coord: float, span: float
) -> DataFrame:
    """Add `z_order` by interleaving the bits of both axes. Parsing binary as base 4 inserts a zero between bits."""
    quantized = (
        F.floor((F.col(axis) - min_coord) / span * (2**CURVE_BITS - 1)) for axis in axes
    )
    x_bits, y_bits = (F.conv(F.bin(coord), 4, 10).cast("bigint") for coord in quantized)
    return points.withColumn("z_order", x_bits * 2 + y_bits)


def squared(deltas: Sequence[str]) -> str:
    """Return SQL for the squared Euclidean distance, given the per-axis distances."""
    return f"({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"
