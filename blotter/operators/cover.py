"""Exact greedy maximum coverage of weighted points by discs centred on a square grid.

The greedy algorithm repeatedly selects the site with the largest marginal gain, breaking ties by smallest row and then
column. Gains never increase, so a site that outranks every site it shares an uncovered point with will be selected
with exactly that gain, regardless of other selections. Distant regions can therefore be processed in parallel.

Points in a grid cell that are covered by the same sites are aggregated into one *patch*. Geometry limits a cell to a
few dozen patches regardless of data density. In each round, every tile of cells is processed with a halo and selects
the sites that nothing beyond the halo can affect. Sites that depend on a neighbouring tile wait for the next round.
"""

from __future__ import annotations

import heapq
import sys
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import NotConvergedError
from blotter.operators.skew import get_shuffle_partitions
from blotter.workspace import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Initial tile width in cells, and the patch limit per tile. Tiles grow once no larger tile would exceed the limit.
TILE_CELLS, PATCHES_PER_TILE = 64, 200_000
# Halo width in disc diameters. At two or more, a tile fully sees every site that competes with its own sites, so each
# round selects at least one site.
MARGIN_DISCS = 3
MAX_ROUNDS = 500

NODE = ("node_y", "node_x")


@dataclass(frozen=True)
class SiteGrid:
    """A grid of candidate sites. Site `(node_y, node_x)` is at those multiples of `spacing` and covers up to `radius`.

    Both are integers in the same unit as the points, so distances are exact. A cell is identified by its lowest corner.
    """

    spacing: int
    radius: int

    def __post_init__(self) -> None:
        if not 0 < self.radius <= 3 * self.spacing:
            raise ValueError(
                "The radius must be positive and at most three times the spacing"
            )

    @property
    def steps(self) -> range:
        """The row or column offsets, relative to a cell, of the sites that may cover part of it."""
        return range(
            -(self.radius // self.spacing), (self.radius - 1) // self.spacing + 2
        )

    @property
    def offsets(self) -> list[tuple[int, int]]:
        """The offsets of the sites around a cell, in the bit order of a patch's `sites` bitmask."""
        return list(product(self.steps, repeat=2))


def greedy_cover(
    points: DataFrame, grid: SiteGrid, min_gain: int = 1, max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Select sites greedily until none would add at least `min_gain`, returning `(node_y, node_x, gain, reach)`.

    `points` has integer `y` and `x` columns and a positive `weight`. `gain` is the marginal weight a site adds and
    `reach` is the total weight it covers. Sorting by descending `gain`, then `node_y` and `node_x`, gives the
    selection order. Raises `NotConvergedError` if the cover is incomplete after `max_rounds`.
    """
    if min_gain < 1:
        raise ValueError("A site must add at least 1")
    patches = pending = materialize(_build_coverage_patches(points, grid))
    selected, tile_size = [], TILE_CELLS
    for _ in range(max_rounds):
        result, metrics = materialize_with_metrics(
            _run_greedy_round(pending, grid, tile_size, min_gain),
            patches=F.count("sites"),
        )
        selected.append(
            result.filter("sites IS NULL").selectExpr(*NODE, "weight AS gain")
        )
        if not metrics["patches"]:
            covered = _join_sites(
                patches, reduce(DataFrame.union, selected), grid, "inner"
            )
            return (
                covered.groupBy("site")
                .agg(F.sum("weight").alias("reach"))
                .select("site.*", "reach")
            )
        pending = materialize(
            _join_sites(
                result.filter("sites IS NOT NULL"), selected[-1], grid, "left_anti"
            )
        )
        if (
            metrics["patches"] <= PATCHES_PER_TILE
            or _max_tile_count(pending, 4 * tile_size) <= PATCHES_PER_TILE
        ):
            tile_size = min(4 * tile_size, 2**30)
    raise NotConvergedError(f"The cover was not finished after {max_rounds} rounds")


def _build_coverage_patches(points: DataFrame, grid: SiteGrid) -> DataFrame:
    """Aggregate points into `(node_y, node_x, sites, weight)`; `sites` is a bitmask of the covering `grid.offsets`."""
    local_y, local_x = (f"pmod(bigint({axis}), {grid.spacing})" for axis in "yx")
    cell_cols = (
        f"int(({axis} - {rem}) div {grid.spacing}) AS node_{axis}"
        for axis, rem in zip("yx", (local_y, local_x))
    )
    binned = points.dropna(subset=["y", "x"]).selectExpr(
        *cell_cols, f"{local_y} AS y", f"{local_x} AS x", "weight"
    )

    def squared_distance(axis: str, step: int) -> str:
        return " * ".join([f"({axis} - ({step * grid.spacing}))"] * 2)

    bits = (
        f"if({squared_distance('y', dy)} + {squared_distance('x', dx)} <= {grid.radius**2}L, {2**bit}L, 0L)"
        for bit, (dy, dx) in enumerate(grid.offsets)
    )
    with_bitmask = binned.selectExpr(*NODE, f"{' | '.join(bits)} AS sites", "weight")
    return with_bitmask.groupBy(*NODE, "sites").agg(F.sum("weight").alias("weight"))


def _join_sites(
    patches: DataFrame, selected: DataFrame, grid: SiteGrid, how: str
) -> DataFrame:
    """Join each patch to the `selected` sites that cover it, with each site's row in the `site` struct."""
    cell_structs = (
        f"named_struct('cell_y', node_y - ({dy}), 'cell_x', node_x - ({dx}), 'bit', {2**bit}L)"
        for bit, (dy, dx) in enumerate(grid.offsets)
    )
    site_cells = selected.selectExpr(
        "struct(*) AS site", f"inline(array({', '.join(cell_structs)}))"
    )
    return patches.join(
        site_cells.hint("merge"),
        F.expr("node_y = cell_y AND node_x = cell_x AND sites & bit != 0"),
        how,
    )


def _tile(node: Column, tile_size: int) -> Column:
    return F.floor(node / tile_size)


def _max_tile_count(patches: DataFrame, tile_size: int) -> int:
    tile_counts = patches.groupBy(
        *(_tile(F.col(name), tile_size) for name in NODE)
    ).count()
    return tile_counts.agg(F.max("count")).first()[0] or 0


def _run_greedy_round(
    patches: DataFrame, grid: SiteGrid, tile_size: int, min_gain: int
) -> DataFrame:
    """Run one round. Return the pending patches, plus the selected sites with null `sites` and the gain as `weight`."""
    steps = grid.steps
    offsets = np.array(grid.offsets)
    halo = MARGIN_DISCS * len(grid.steps)

    def process_tile(tile_key: tuple, table: pa.Table) -> pa.Table:
        origin = np.array([index.as_py() for index in tile_key]) * tile_size
        cells = np.column_stack([table[name].to_numpy() for name in NODE]) - origin
        patch_ids, bit = np.nonzero(
            table["sites"].to_numpy()[:, None] >> np.arange(len(offsets)) & 1
        )
        nodes = cells[patch_ids] + offsets[bit]
        in_bounds = (
            (nodes - steps[-1] >= -halo) & (nodes - steps[0] < tile_size + halo)
        ).all(axis=1)
        is_blocked = np.bincount(patch_ids[~in_bounds], minlength=len(cells)) > 0
        selected = _select_sites(
            nodes[in_bounds],
            patch_ids[in_bounds],
            table["weight"].to_numpy().copy(),
            is_blocked,
            min_gain,
        )

        pending = table.filter(
            is_blocked & ((cells >= 0) & (cells < tile_size)).all(axis=1)
        ).drop(["tile_y", "tile_x"])
        site_rows = [
            {"node_y": y + origin[0], "node_x": x + origin[1], "weight": gain}
            for y, x, gain in selected
        ]
        return pa.concat_tables(
            [pending, pa.Table.from_pylist(site_rows, pending.schema)]
        )

    replicated = patches.to(schema := patches.schema.toNullable())
    for axis, node in zip("yx", map(F.col, NODE)):
        tile_range = F.sequence(
            _tile(node - halo, tile_size), _tile(node + halo, tile_size)
        )
        replicated = replicated.withColumn(f"tile_{axis}", F.explode(tile_range))
    tiles = replicated.repartition(
        get_shuffle_partitions(patches), "tile_y", "tile_x"
    ).groupBy("tile_y", "tile_x")
    # Tiles that select the same site compute the same gain, so `distinct` deduplicates it.
    return tiles.applyInArrow(process_tile, schema).distinct()


def _select_sites(
    nodes: np.ndarray,
    patch_ids: np.ndarray,
    uncovered: np.ndarray,
    is_blocked: np.ndarray,
    min_gain: int,
) -> list[tuple[int, int, int]]:
    """Run lazy greedy selection, where site `nodes[i]` covers patch `patch_ids[i]`. Return `(y, x, gain)` tuples.

    A site that covers a blocked patch with uncovered weight is deferred, which blocks its other uncovered patches too.
    Both `is_blocked` and `uncovered`, the remaining weight of each patch, are updated in place.
    """
    order = np.lexsort(nodes.T)
    nodes, patch_ids = nodes[order], patch_ids[order]
    starts = np.flatnonzero(np.diff(nodes, axis=0, prepend=nodes[:1] - 1).any(axis=1))
    gains = np.add.reduceat(uncovered[patch_ids], starts)
    ends = np.append(starts, len(patch_ids))[1:]
    heap = np.column_stack((-gains, nodes[starts], starts, ends))[
        gains >= min_gain
    ].tolist()
    selected = []
    heapq.heapify(heap)
    while heap:
        neg_cached_gain, y, x, start, end = heapq.heappop(heap)
        site_patches = patch_ids[start:end][uncovered[patch_ids[start:end]] > 0]
        gain = int(uncovered[site_patches].sum())
        if gain < min_gain:
            continue
        if gain < -neg_cached_gain:
            heapq.heappush(heap, [-gain, y, x, start, end])
        elif is_blocked[site_patches].any():
            is_blocked[site_patches] = True
        else:
            uncovered[site_patches] = 0
            selected.append((y, x, gain))
    return selected
