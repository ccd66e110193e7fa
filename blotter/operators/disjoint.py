"""Greedy selection of non-overlapping squares of grid cells, in priority order.

This is a greedy maximal independent set, so whether a square is kept depends only on the higher-priority squares it
overlaps (Blelloch, Fineman and Shun, SPAA 2012). Grid tiles are therefore processed in parallel, each with a halo
around it. A square stays undecided only if a chain of overlapping squares of increasing priority leads from it out of
the halo; the next round continues from the neighbouring tiles' decisions. The result is identical to that of a single
sequential pass over all squares.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import NotConvergedError
from blotter.workspace import materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_CELLS = 256
# A tile's halo is wide enough for a chain of this many overlapping squares.
RIM_RIVALS = 4
MAX_ROUNDS = 500

_TILE = ("_tile_y", "_tile_x")


def select_disjoint_squares(
    squares: DataFrame, axes: Sequence[str], max_reach: int, order: Sequence[str]
) -> DataFrame:
    """Greedily select non-overlapping squares in ascending `order`, which must have no ties.

    A square extends `reach` cells, at most `max_reach`, in each direction from the cell given by `axes`. There must
    be at most one square per cell and reach, which bounds the number of rows in a tile.
    """
    tiling = _Tiling(
        list(axes), list(order), max_reach, TILE_CELLS, RIM_RIVALS * 2 * max_reach
    )
    squares = squares.withColumn("_kept", F.lit(False))
    for _ in range(MAX_ROUNDS):
        by_tile = tiling.copied(squares).groupBy(*_TILE)
        remaining = by_tile.applyInArrow(
            lambda table: tiling.decide(table), squares.schema.toNullable()
        )
        squares, metrics = materialize_with_metrics(
            remaining, open=F.count_if(~F.col("_kept"))
        )
        if not metrics["open"]:
            return squares.drop("_kept")
    raise NotConvergedError(f"Squares were still undecided after {MAX_ROUNDS} rounds")


@dataclass(frozen=True)
class _Tiling:
    axes: list[str]
    order: list[str]
    most_reach: int
    side: int
    rim: int

    def copied(self, squares: DataFrame) -> DataFrame:
        """Replicate each square to every tile whose interior or halo contains its centre."""
        for axis, tile_col in zip(self.axes, _TILE):
            first, last = (
                F.floor((F.col(axis) + shift) / self.side)
                for shift in (-self.rim, self.rim)
            )
            squares = squares.withColumn(tile_col, F.explode(F.sequence(first, last)))
        return squares

    def decide(self, table: pa.Table) -> pa.Table:
        """Run the greedy pass on one tile and its halo, and return the tile's own kept or undecided squares."""
        table = table.sort_by(
            [("_kept", "descending"), *((name, "ascending") for name in self.order)]
        )
        coords = np.array(
            [
                np.asarray(table[a]) - np.asarray(table[t]) * self.side
                for a, t in zip(self.axes, _TILE)
            ]
        )
        distance_outside = np.maximum(-coords, coords - (self.side - 1)).max(axis=0)
        may_overlap_beyond_halo = distance_outside + 2 * self.most_reach > self.rim

        margin = self.rim + self.most_reach
        occupied, undecided = np.zeros(
            (2, self.side + 2 * margin, self.side + 2 * margin), bool
        )
        kept = np.array(table["_kept"])
        dropped = np.zeros(len(table), bool)
        for row, (y, x, reach) in enumerate(
            zip(*(coords + margin).tolist(), table["reach"].to_pylist())
        ):
            cells = np.s_[y - reach : y + reach + 1, x - reach : x + reach + 1]
            if occupied[cells].any():
                dropped[row] = True
            elif kept[row] or not (
                may_overlap_beyond_halo[row] or undecided[cells].any()
            ):
                kept[row] = occupied[cells] = True
            else:
                undecided[cells] = True
        result = table.drop_columns([*_TILE, "_kept"]).append_column(
            "_kept", pa.array(kept)
        )
        return result.filter((distance_outside <= 0) & ~dropped)
