"""The graph that `dbscan` works on: which dense cells and loose points touch each other.

Each cell lists a bounded number of its points, and the lists settle nearly every question. What they leave open
about a crowded cell is answered exactly from all the rows of that cell. A costly question about two dense cells is
put off until the components are known, because by then most such pairs are connected anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.boxes import BOX, PROBE, BoxTree, build_bounding_boxes
from blotter.operators.proximity import deduplicate_points
from blotter.operators.skew import salted_join
from blotter.operators.space import Extent, Space
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Up to about this many comparisons, going through the lists of all dense cells is quicker than a second look.
IMMEDIATE_COMPARISONS = 10_000_000

_OWN = Extent.box("own_")
_ASKER = Extent.point("asker.")


class CellGraph:
    """The cells of one clustering. A node is named by its smallest key.

    A *contact* is a row that says that the node `id` has neighbours of some `weight` in the node `near`.
    """

    def __init__(
        self,
        rows: DataFrame,
        space: Space,
        min_samples: int,
        by: Sequence[str],
        key: str,
        weight: str | None,
    ):
        self.space = space
        self.min_samples = min_samples
        self.by = list(by)
        self.rows = rows.selectExpr(
            *by, *space.names, f"{key} AS id", f"bigint({weight or 1}) AS weight"
        )
        points = space.with_cell(
            deduplicate_points(self.rows, space.names, by, weight="weight")
        )
        # With room for `min_samples` points in every list, only dense cells can be crowded.
        boxes = build_bounding_boxes(
            points, space, [*space.cell_keys, *by], at_least=min_samples
        )
        self.cells, found = materialize_with_metrics(
            boxes.withColumn("box_dense", F.col("box_weight") >= min_samples).drop(
                "box_weight", *space.cell_keys
            ),
            crowded=F.count_if("box_crowded"),
            listed=F.expr("coalesce(sum(if(box_dense, size(box_points) - 1, 0)), 0)"),
        )
        self.any_crowded = found["crowded"] > 0
        self.lists_put_off = (
            found["listed"] * 3 ** len(space.axes) > IMMEDIATE_COMPARISONS
        )

    def nodes(self) -> DataFrame:
        """One row per node: its `id`, the position of that point, and whether it `is_cell`.

        `weight` is that of its neighbours, exact up to `min_samples`. `near_cells` and `near_points` are nodes that
        it touches, itself included. A loose point lists them all. A dense cell lists only later dense cells, and
        leaves out those that `remaining_links` will find.
        """
        contacts = self._listed_contacts()
        if self.any_crowded and (unlisted := self._unlisted_contacts()) is not None:
            contacts = contacts.unionByName(unlisted)
        return contacts.groupBy("id", *self.by, *self.space.names, "is_cell").agg(
            F.expr("sum(weight) AS weight"),
            F.expr("collect_set(if(near_is_cell, near, NULL)) AS near_cells"),
            F.expr("collect_list(if(near_is_cell, NULL, near)) AS near_points"),
        )

    def remaining_links(
        self, components: DataFrame, by: Sequence[str]
    ) -> DataFrame | None:
        """The edges that `nodes` left out, between the roots of `components`; nothing if there can be none.

        `by` names the groups of `components`, which may be finer than those of the cells.
        """
        if not (self.lists_put_off or self.any_crowded):
            return None
        roots = broadcast_if_small(components).withColumnsRenamed(
            {"node": "box_first", "root": "box_root"}
        )
        dense = self.cells.filter("box_dense").join(roots, ["box_first", *self.by])
        apart = self._meetings(dense, by, "own_root < box_root")
        is_doubtful = "NOT linked AND (own_crowded OR box_crowded)"
        judged, found = materialize_with_metrics(
            apart.selectExpr("*", f"{self._lists_touch()} AS linked").drop(
                "own_points", "box_points"
            ),
            linked=F.count_if("linked"),
            doubtful=F.count_if(F.expr(is_doubtful)),
        )
        edge = [*by, "own_root AS src", "box_root AS dst"]
        links = judged.filter("linked").selectExpr(*edge)
        if found["doubtful"]:
            links = links.union(
                self._touching(judged.filter(is_doubtful), by).selectExpr(*edge)
            )
        return links.distinct() if found["linked"] or found["doubtful"] else None

    def _listed_contacts(self) -> DataFrame:
        """What the lists show. Between two dense cells, the first point of each stands for it."""
        linked = (
            "false" if self.lists_put_off else f"own_dense AND {self._lists_touch()}"
        )
        own, other = (
            f"if(own_dense, slice({name}, 1, 1), {name})"
            for name in ("own_points", "box_points")
        )
        return (
            self._meetings(
                self.cells,
                self.by,
                "if(own_dense, box_dense AND own_first <= box_first, true)",
            )
            .selectExpr("*", f"{linked} AS linked")
            .selectExpr("*", f"inline({own})")
            .selectExpr("*", f"explode({other}) AS point")
            .filter(f"linked OR {self.space.neighbors('', 'point.')}")
            .selectExpr(
                "id",
                *self.by,
                *self.space.names,
                "own_dense AS is_cell",
                "if(box_dense, box_first, point.id) AS near",
                "box_dense AS near_is_cell",
                f"if(own_dense, {self.min_samples}, point.weight) AS weight",
            )
        )

    def _unlisted_contacts(self) -> DataFrame | None:
        """The other neighbours of loose points. Few of those fit around a cell, so this is linear in its rows."""
        space = self.space
        crowded = space.copied_to_tiles(
            broadcast_if_small(materialize(self.cells.filter("box_crowded"))), BOX
        )
        loose = self.cells.filter("NOT box_dense").selectExpr(
            *self.by, "explode(box_points) AS asker"
        )
        # A loose point that is core by a cell's list alone needs nothing more from that cell.
        too_few = f"size(filter(box_points, point -> {space.neighbors('asker.', 'point.')})) < {self.min_samples}"
        unsure, count = materialize_with_count(
            space.with_tile(loose, "asker.")
            .join(crowded, [*space.tile_keys, *self.by])
            .filter(f"{space.may_touch(_ASKER, BOX)} AND {too_few}")
            .withColumn("last_listed", F.expr("element_at(box_points, -1).id"))
            .drop("box_points")
        )
        if not count:
            return None
        asker = (f"asker.{name}" for name in ("id", *space.names))
        contact = (
            *asker,
            *self.by,
            "false AS is_cell",
            "box_first AS near",
            "true AS near_is_cell",
            "weight",
        )
        return (
            self._points_facing(unsure, BOX, _ASKER)
            .filter("id > last_listed")
            .selectExpr(*contact)
        )

    def _touching(self, pairs: DataFrame, by: Sequence[str]) -> DataFrame:
        """The pairs of dense cells that hold two neighbours, judged by all their points."""
        pair = ["own_first", "box_first", "own_root", "box_root", *by]
        probes, targets = (
            self._points_facing(pairs, *sides).select(
                F.struct(*pair).alias("pair"), *self.space.names, "id", "weight"
            )
            for sides in ((_OWN, BOX), (BOX, _OWN))
        )
        tree = BoxTree.build(materialize(targets), self.space, ["pair"])
        return tree.labels_in_reach(probes, ["pair"]).select("pair.*")

    def _points_facing(
        self, questions: DataFrame, inside: Extent, facing: Extent
    ) -> DataFrame:
        """Each of `questions` once per point in the cell of its extent `inside` that may touch its extent `facing`."""
        space = self.space
        rows = space.with_cell(self.rows)
        cells = materialize(space.with_cell(questions, inside.low))
        found = salted_join(
            rows,
            cells,
            [*space.cell_keys, *self.by],
            condition=space.may_touch(PROBE, facing),
        )
        return deduplicate_points(
            found, space.names, questions.columns, weight="weight"
        )

    def _meetings(
        self, cells: DataFrame, by: Sequence[str], condition: str
    ) -> DataFrame:
        """Each ordered pair of `cells` that meets `condition` and may touch, as `own_...` and `box_...`."""
        space = self.space
        copies = self.space.copied_for_pairing(cells, BOX, "box_home")
        # Renaming only after the join leaves its two sides identical, so that one shuffle serves both.
        met = copies.alias("own").join(copies.alias("box"), [*space.tile_keys, *by])
        traits = [
            name.removeprefix("box_")
            for name in copies.columns
            if name not in (*by, *space.tile_keys)
        ]
        renamed = (
            f"{side}.box_{trait} AS {side}_{trait}"
            for side in ("own", "box")
            for trait in traits
        )
        cheapest_first = (
            space.is_first_meeting("own_home", "box_home"),
            condition,
            space.may_touch(_OWN, BOX),
        )
        return met.selectExpr(*by, *renamed).filter(" AND ".join(cheapest_first))

    def _lists_touch(self) -> str:
        faces_other = self.space.may_touch(Extent.point("a."), BOX)
        touch = self.space.neighbors("a.", "b.")
        any_pair = f"exists(own_points, a -> {faces_other} AND exists(box_points, b -> {touch}))"
        return f"({self.space.neighbors('own_points[0].', 'box_points[0].')} OR {any_pair})"
