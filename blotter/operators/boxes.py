"""Distance joins against points that are grouped into bounding boxes.

The points of each grid cell are aggregated into one row: their bounding box, total weight and a capped point list.
A probe joins only the boxes in its own tile, and their number is bounded by geometry regardless of data density.
A box that is entirely in or out of range is resolved without scanning its points. A box with more points than its
list can hold is *crowded*. It is split into child boxes, which are joined only to the probes it left unresolved.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.skew import salted_join, get_shuffle_partitions
from blotter.operators.space import Extent, Space
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    with_size_bound,
)

# Maximum points listed per row. For limits up to 1,000, Spark applies the limit both before and after the shuffle.
BOX_CAPACITY = 256
# Number of parts a crowded box is split into along each axis.
SPLITS_PER_AXIS = 4
# Cost of one probe relative to a row of a plain join, since each probe is compared with the points of several boxes.
PROBE_COST = 50
# Upper limit on the average number of probes per task when collecting the labels in range.
PROBES_PER_TASK = 20_000
# In dense regions, checking this many points per box resolves nearly every label lookup.
NUM_REPRESENTATIVES = 2

PROBE, BOX = Extent.point(), Extent.box()


def build_bounding_boxes(
    points: DataFrame, space: Space, keys: Sequence[str], at_least: int = 0
) -> DataFrame:
    """Aggregate distinct `points` (axis columns, `id` and `weight`) into one bounding box per value of `keys`.

    Each box has its corners, `box_weight`, its minimum id `box_first`, and `box_points`, a sorted list of the points
    with the smallest ids. The list capacity is no less than `at_least`; `box_crowded` marks a truncated list.
    """
    capacity = max(BOX_CAPACITY, at_least)
    extents = points.groupBy(*keys).agg(
        F.expr(f"count(*) > {capacity} AS box_crowded"),
        F.expr("min(id) AS box_first"),
        F.expr("sum(weight) AS box_weight"),
        *(F.expr(f"min({name}) AS {BOX.low}{name}") for name in space.names),
        *(F.expr(f"max({name}) AS {BOX.high}{name}") for name in space.names),
    )
    point_lists = (
        points.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        )
        .filter(f"_rank <= {capacity}")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(id, weight, {', '.join(space.names)}))) AS box_points"
            )
        )
    )
    # Both sides are already partitioned by `keys`, so the sort-merge join needs no extra shuffle.
    return extents.join(point_lists.hint("merge"), list(keys))


@dataclass(frozen=True)
class BoxTree:
    """A reusable spatial index for distance joins. Probes must have the axis columns and the `by` columns."""

    space: Space
    by: Sequence[str]
    labels: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        points: DataFrame,
        space: Space,
        by: Sequence[str] = (),
        labels: Sequence[str] = (),
    ) -> BoxTree:
        """Index `points`, which must have `id` and `weight` and be distinct on the axes, `by` and `labels`.

        A probe matches only points with the same `by` values. Points with different `labels` never share a box.
        """
        group_cols = [*by, *labels]
        points = space.with_cell(points)
        keys = [*space.cell_keys, *group_cols]
        levels = []
        while True:
            boxes = build_bounding_boxes(points, space, keys).withColumn(
                "box_id", F.monotonically_increasing_id()
            )
            boxes, metrics = materialize_with_metrics(
                boxes, crowded=F.count_if("box_crowded")
            )
            levels.append(boxes)
            if not metrics["crowded"]:
                return cls(space, by, labels, levels)
            points = _split_dense_boxes(points, boxes, keys, space, group_cols)
            keys = ["_parent", "_part", *group_cols]

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and neighbour, with the neighbour in the `point` struct."""
        level_joins = self._descend(probes, self.by, unsettled=lambda crowded: crowded)
        return _union_all(
            self._neighbors(joined.filter("NOT box_crowded"), probes.columns)
            for joined in level_joins
        )

    def weigh_neighbors(
        self,
        probes: DataFrame,
        keys: Sequence[str],
        band: str = "0",
        multiplier: str = "1",
    ) -> DataFrame:
        """Sum the probes' `neighbor_weight` per `keys` and `band`, scaling each probe's share by `multiplier`.

        `band` is a SQL template over the per-axis gaps, like the rule of a `Space`, that assigns neighbours to buckets.
        If the minimum and maximum gaps to a box fall in the same bucket, so must every gap between them.
        """
        space = self.space
        min_gaps = space.least_gaps(PROBE, BOX)
        max_gaps = space.greatest_gaps(PROBE, BOX)
        contained = f"(({space.rule.format(*max_gaps)}) AND ({band.format(*min_gaps)}) = ({band.format(*max_gaps)}))"

        def sum_weights(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys, "band").agg(
                F.sum("neighbor_weight").alias("neighbor_weight")
            )

        def compute_weights(joined: DataFrame) -> DataFrame:
            resolved = joined.selectExpr("*", f"{contained} AS _whole").filter(
                "_whole OR NOT box_crowded"
            )
            # A box that is fully in range and in a single band is represented by its first point.
            return self._neighbors(
                resolved, ["*"], among="if(_whole, slice(box_points, 1, 1), box_points)"
            ).selectExpr(
                *keys,
                f"{band.format(*space.gaps('', 'point.'))} AS band",
                f"{multiplier} * if(_whole, box_weight, point.weight) AS neighbor_weight",
            )

        # Aggregating before the union keeps the pairs in one whole-stage codegen loop, so they are never materialized.
        level_joins = self._descend(
            probes,
            self.by,
            unsettled=lambda crowded: crowded.filter(f"NOT {contained}"),
        )
        return sum_weights(
            _union_all(sum_weights(compute_weights(joined)) for joined in level_joins)
        )

    def labels_in_reach(
        self, probes: DataFrame, keys: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        """Return the distinct `keys` and labels for which a probe with those keys has a neighbour with those labels.

        One matching pair is enough, so the search for each combination stops at the first step that finds one.
        `condition` is an additional SQL predicate over the probe and `point` that a pair must satisfy.
        """
        result_cols, matches = [*keys, *self.labels], []
        sample = f"slice(box_points, 1, {NUM_REPRESENTATIVES})"
        has_more = f"size(box_points) > {NUM_REPRESENTATIVES}"
        # If `keys` covers all probe columns, distinct probes never share a result, so no cross-tile merge is needed.
        is_per_probe = set(probes.columns) <= set(keys)

        def filter_unmatched(df: DataFrame) -> DataFrame:
            matches[-1] = materialize(matches[-1])
            return df.join(broadcast_if_small(matches[-1]), result_cols, "left_anti")

        def search(
            tree: BoxTree, pending_probes: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            for joined in tree._descend(
                pending_probes, join_keys, unsettled=filter_unmatched
            ):
                neighbors = self._neighbors(
                    joined, ["*"], among=f"if(box_crowded, {sample}, box_points)"
                )
                matches.append(
                    neighbors.filter(condition).select(*result_cols).distinct()
                )
            return _union_all(matches).distinct()

        if len(self.levels) == 1 and not is_per_probe:
            return search(self, probes, self.by)
        joined, probe_cols = self._meet_by_probe(probes)
        if len(self.levels) == 1:
            return (
                self._neighbors(joined, ["*"])
                .filter(condition)
                .select(*probe_cols, *self.labels)
                .distinct()
                .select(*result_cols)
            )

        has_match = F.expr(
            f"bool_or({self.space.neighbors('', 'point.')} AND ({condition})) AS _hit"
        )
        first_pass = joined.selectExpr("*", f"{has_more} AS _more").selectExpr(
            "*", f"explode({sample}) AS point"
        )
        first_pass = first_pass.groupBy(*probe_cols, *self.labels).agg(
            has_match, F.bool_or("_more").alias("_more")
        )
        # A box with no points beyond its sample is fully searched, as is a probe that joined only such boxes.
        first_pass = materialize(
            first_pass.filter("_hit OR _more").select(
                *probes.columns, *self.labels, "_hit"
            )
        )
        remaining_tree = replace(
            self,
            levels=[materialize(self.levels[0].filter(has_more)), *self.levels[1:]],
        )
        second_pass = search(
            remaining_tree,
            first_pass.filter("NOT _hit").drop("_hit"),
            [*self.by, *self.labels],
        )
        result = first_pass.filter("_hit").select(*result_cols).unionByName(second_pass)
        return result if is_per_probe else result.distinct()

    def _neighbors(
        self, joined: DataFrame, columns: Sequence[str], among: str = "box_points"
    ) -> DataFrame:
        return joined.selectExpr(*columns, f"explode({among}) AS point").filter(
            self.space.neighbors("", "point.")
        )

    def _descend(
        self,
        probes: DataFrame,
        join_keys: Sequence[str],
        unsettled: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        """Yield the `_meet` join for each level. `unsettled` selects the crowded-box pairs that need the next level."""
        joined = self._meet(probes, join_keys)
        yield joined
        for depth in range(1, len(self.levels)):
            pending = unsettled(joined.filter("box_crowded")).selectExpr(
                *probes.columns, "box_id AS _parent"
            )
            pending, count = materialize_with_count(pending)
            if not count:
                return
            joined = self._meet(pending, join_keys, depth)
            yield joined

    def _meet_by_probe(self, probes: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the `_meet` join and the columns that group its rows by probe without another shuffle."""
        probes, count = materialize_with_count(probes)
        joined = self._meet(
            probes,
            self.by,
            tasks=max(
                get_shuffle_partitions(probes), math.ceil(count / PROBES_PER_TASK)
            ),
        )
        return joined, [
            name
            for name in joined.columns
            if name in (*probes.columns, *self.space.tile_keys, "_salt")
        ]

    def _meet(
        self,
        probes: DataFrame,
        join_keys: Sequence[str],
        depth: int = 0,
        tasks: int | None = None,
    ) -> DataFrame:
        """Join probes to the boxes at level `depth` that match on `join_keys` and may be in range."""
        space = self.space
        probes = materialize(probes)
        boxes = self.levels[depth]
        spatial_keys = ["_parent"]
        if depth == 0:
            # A box expanded by the search radius is narrower than a tile, so it overlaps at most two tiles per axis.
            boxes = with_size_bound(
                space.copied_to_tiles(boxes, BOX),
                boxes,
                times=2 ** len(space.tile_keys),
            )
            probes = with_size_bound(space.with_tile(probes), probes)
            spatial_keys = space.tile_keys
        may_touch = space.may_touch(PROBE, BOX)
        return salted_join(
            probes,
            boxes,
            [*spatial_keys, *join_keys],
            condition=may_touch,
            cost=PROBE_COST,
            tasks=tasks,
        )


def _split_dense_boxes(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    space: Space,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the points of crowded boxes, tagged with their box (`_parent`) and their subdivision of it (`_part`)."""
    part = "0"
    for name in space.names:
        fraction = f"coalesce(try_divide({name} - {BOX.low}{name}, {BOX.high}{name} - {BOX.low}{name}), 0)"
        part = f"({part}) * {SPLITS_PER_AXIS} + least(floor({fraction} * {SPLITS_PER_AXIS}), {SPLITS_PER_AXIS - 1})"
    crowded_points = salted_join(
        points, materialize(boxes.filter("box_crowded").drop("box_points")), keys
    )
    point_cols = (*group_cols, *space.names, "id", "weight")
    return materialize(
        crowded_points.selectExpr(*point_cols, "box_id AS _parent", f"{part} AS _part")
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
