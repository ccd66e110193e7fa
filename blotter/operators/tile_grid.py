"""Cluster the points in one partition's tiles in memory, using the grid method described in `dbscan`."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import cloudpickle

from blotter.operators.components import find_component_roots
from blotter.operators.segments import split_by_budget, expand_runs
from blotter.operators.space import GRID_MARGIN

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_AT_ONCE, _PAIRS_AT_ONCE = 8_192, 250_000
# Points per cell to compare between two unconnected dense cells before falling back to an exhaustive check.
_REPRESENTATIVE_COUNTS = (1, 4, 32)


class TileGrid:
    """A grid index over points. `positions` has one row per axis, and neighbours must share an integer `group` ID."""

    def __init__(self, group: np.ndarray, positions: np.ndarray, radius: float):
        self.limit = radius * radius
        self.reach = radius * (1 + GRID_MARGIN)
        self.width = radius * (1 - GRID_MARGIN) / math.sqrt(len(positions))
        # Each axis subdivides the buckets of the previous axes. The buckets of the last axis are the grid cells.
        bucket_ids, self.axes = group.astype(np.int64), []
        for values in positions:
            bins, bin_ids = np.unique(
                np.floor(values / self.width), return_inverse=True
            )
            bucket_keys, bucket_ids = np.unique(
                bucket_ids * len(bins) + bin_ids, return_inverse=True
            )
            self.axes.append((bins, bucket_keys, bucket_ids))
        self.order = np.argsort(bucket_ids)
        self.sizes = np.bincount(bucket_ids)
        self.group = group
        self.cell, self.positions = bucket_ids[self.order], np.ascontiguousarray(
            positions[:, self.order]
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.low, self.high = (
            ufunc.reduceat(self.positions, self.starts, 1)
            for ufunc in (np.minimum, np.maximum)
        )

    def clusters(
        self, weights: np.ndarray, min_samples: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the core rows, followed by two parallel arrays of sorted `(row, root)` pairs.

        A row has one pair for each cluster that it belongs to or borders. The root is the cluster's first core row.
        """
        num_rows = len(weights)
        weights = weights[self.order]
        is_dense = np.add.reduceat(weights, self.starts) >= min_samples
        node_ids = np.where(
            is_dense[self.cell], self.starts[self.cell], np.arange(num_rows)
        ).astype(np.int32)
        neighborhood_weights = weights.copy()
        cell_roots = np.arange(len(is_dense))
        pairs = []
        for a, b in self._cell_pairs():
            both_dense = is_dense[a] & is_dense[b]
            cell_roots = self._join_dense(cell_roots, a[both_dense], b[both_dense])
            sparse_cells, other_cells = np.where(is_dense[a], [b, a], [a, b])[
                :, ~both_dense
            ]
            for i, j in self._neighbors(sparse_cells, other_cells, num_rows):
                np.add.at(neighborhood_weights, i, weights[j])
                np.add.at(neighborhood_weights, j, weights[i])
                batch_pairs = np.array([node_ids[i], node_ids[j]])
                pairs.append(batch_pairs[:, np.diff(batch_pairs, prepend=-1).any(0)])

        is_core = is_dense[self.cell] | (neighborhood_weights >= min_samples)
        pairs = np.hstack(pairs)
        edges = np.hstack(
            [pairs[:, is_core[pairs].all(0)], [self.starts, self.starts[cell_roots]]]
        )
        component = find_component_roots(num_rows, *edges)[node_ids]
        first_row = np.full(num_rows, num_rows)
        np.minimum.at(first_row, component, self.order)
        border_pairs = pairs[:, np.not_equal(*is_core[pairs])]
        point, core = np.hstack(
            [
                np.where(is_core[border_pairs[1]], border_pairs, border_pairs[::-1]),
                [np.flatnonzero(is_core)] * 2,
            ]
        )
        memberships = np.sort(self.order[point] * num_rows + first_row[component[core]])
        return is_core[self.order.argsort()], *np.divmod(
            memberships[np.diff(memberships, prepend=-1) > 0], num_rows
        )

    def _cell_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each cell with itself and with every later cell that may contain a neighbour."""
        for offset in range(0, len(self.sizes), _CELLS_AT_ONCE):
            cells = np.arange(offset, min(offset + _CELLS_AT_ONCE, len(self.sizes)))
            rows = self.order[self.starts[cells]]
            query_idx, candidates = np.arange(len(cells)), self.group[rows].astype(
                np.int64
            )
            for (bins, bucket_keys, bucket_ids), low, high in zip(
                self.axes, self.low, self.high
            ):
                bin_start = np.searchsorted(
                    bins, np.floor((low[cells] - self.reach) / self.width)
                )
                bin_end = np.searchsorted(
                    bins, np.floor((high[cells] + self.reach) / self.width), "right"
                )
                start, end = (
                    np.searchsorted(
                        bucket_keys, candidates * len(bins) + bound[query_idx]
                    )
                    for bound in (bin_start, bin_end)
                )
                start = np.maximum(start, bucket_ids[rows][query_idx])
                run_idx, candidates = expand_runs(start, (end - start).clip(0))
                query_idx = query_idx[run_idx]
            a = cells[query_idx]
            gaps = (
                np.maximum(low[a] - high[candidates], low[candidates] - high[a])
                for low, high in zip(self.low, self.high)
            )
            in_range = self._within(gap.clip(0) for gap in gaps)
            yield a[in_range], candidates[in_range]

    def _neighbors(
        self, a: np.ndarray, b: np.ndarray, max_points: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the unique neighbour pairs between the paired cells, using the first `max_points` of each cell."""
        sizes_a = self.sizes[a].clip(max=max_points)
        sizes_b = self.sizes[b].clip(max=max_points)
        for batch in split_by_budget(sizes_a * sizes_b, _PAIRS_AT_ONCE):
            pair_idx, i = expand_runs(self.starts[a[batch]], sizes_a[batch])
            run_idx, j = expand_runs(
                self.starts[b[batch]][pair_idx], sizes_b[batch][pair_idx]
            )
            i = i[run_idx]
            is_neighbor = self._within(axis[i] - axis[j] for axis in self.positions)
            is_neighbor &= (i < j) | (self.cell[i] != self.cell[j])
            yield i[is_neighbor], j[is_neighbor]

    def _join_dense(
        self, cell_roots: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Merge the dense cell pairs that contain neighbours and return the smallest cell in each cell's component."""
        for max_points in _REPRESENTATIVE_COUNTS:
            is_disconnected = cell_roots[a] != cell_roots[b]
            a, b = a[is_disconnected], b[is_disconnected]
            for neighbors in self._neighbors(a, b, max_points):
                cell_roots = find_component_roots(
                    len(cell_roots), *cell_roots[self.cell[np.array(neighbors)]]
                )[cell_roots]
            has_unchecked_points = np.maximum(self.sizes[a], self.sizes[b]) > max_points
            a = a[has_unchecked_points]
            b = b[has_unchecked_points]
        is_disconnected = cell_roots[a] != cell_roots[b]
        for pair in np.c_[a[is_disconnected], b[is_disconnected]]:
            min_root, max_root = sorted(cell_roots[pair])
            cell_points = (
                self.positions[:, self.starts[cell] :][:, : self.sizes[cell]]
                for cell in pair
            )
            if min_root != max_root and self._touch(*cell_points):
                cell_roots[cell_roots == max_root] = min_root
        return cell_roots

    def _touch(self, points: np.ndarray, other_points: np.ndarray) -> bool:
        """Return whether any point in one set is a neighbour of a point in the other.

        The larger set is pruned by bounding box and bisected until few enough pairs remain to compare directly.
        """
        other_points, points = sorted((points, other_points), key=np.size)
        gaps = np.maximum(
            other_points.min(1, keepdims=True) - points,
            points - other_points.max(1, keepdims=True),
        )
        points = points[:, self._within(gaps.clip(0))]
        if (
            points.shape[1] * other_points.shape[1]
            <= 4 * _REPRESENTATIVE_COUNTS[-1] ** 2
        ):
            return self._within(points[:, :, None] - other_points[:, None]).any()
        sorted_points = points[:, points[np.ptp(points, axis=1).argmax()].argsort()]
        return any(
            self._touch(half, other_points)
            for half in np.array_split(sorted_points, 2, axis=1)
        )

    def _within(self, gaps: Iterable[np.ndarray]) -> np.ndarray:
        return sum(gap * gap for gap in gaps) <= self.limit
