"""Nearest-neighbour search within one block, a contiguous range of the Z-order curve held by a single task.

The Z-order index is monotonic in both coordinates. If both corners of a bounding box fall within the block's range,
the box contains no points from other blocks, so the result of a search confined to that box is final.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from blotter.operators.segments import expand_runs

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CURVE_BITS = 31
_LEAF_POINTS, _PROBES_AT_ONCE = 8, 2_048


class ZOrderCurve(NamedTuple):
    """A Z-order (Morton) curve over a square domain."""

    low: float
    span: float

    def order(self, positions: np.ndarray) -> np.ndarray:
        """Return the Z-order index of each position. Positions outside the square are clamped to its boundary."""
        max_coord = 2**CURVE_BITS - 1
        coords = np.clip(
            np.floor((positions - self.low) / self.span * max_coord), 0, max_coord
        ).astype(np.int64)
        for shift in (16, 8, 4, 2, 1):
            coords = (coords | coords << shift) & (2**64 - 1) // (2**shift + 1)
        return coords[0] * 2 + coords[1]


class NeighborSearchResult(NamedTuple):
    """Row index pairs and their squared distances, plus each row's squared search radius and whether it is final."""

    src: np.ndarray
    dst: np.ndarray
    squared: np.ndarray
    bound: np.ndarray
    is_settled: np.ndarray


class BlockSearch:
    """A k-d tree over distinct `positions` (one row per axis). `is_end` is `(is first block, is last block)`."""

    def __init__(
        self, positions: np.ndarray, curve: ZOrderCurve, is_end: tuple[bool, bool]
    ):
        count = positions.shape[1]
        ranks = positions.argsort().argsort()
        z_index = curve.order(positions)
        self.curve = curve
        self.stretch = (
            -1 if is_end[0] else z_index.min(),
            2**62 if is_end[1] else z_index.max(),
        )
        levels = range((count // _LEAF_POINTS).bit_length() + 1)
        self.order = np.arange(count)
        self.cuts = [np.arange(2**level + 1) * count >> level for level in levels]
        for offsets in self.cuts[:-1]:
            ordered = positions[:, self.order]
            node = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            extents = np.maximum.reduceat(
                ordered, offsets[:-1], 1
            ) - np.minimum.reduceat(ordered, offsets[:-1], 1)
            self.order = self.order[
                np.argsort(node * count + ranks[extents.argmax(0)[node], self.order])
            ]
        a, b = self.positions = np.ascontiguousarray(positions[:, self.order])
        self.facings = np.array([a, a + b, b, b - a, -a, -(a + b), -b, a - b])
        self.farthest = [
            np.maximum.reduceat(self.facings, offsets[:-1], 1) for offsets in self.cuts
        ]

    def around(self, k: int, weights: np.ndarray) -> NeighborSearchResult:
        """Find each point's nearest neighbours, including itself, until their total weight reaches `k`."""
        return self._search(
            k, weights[self.order], (), below=(True, True), above=(True, True)
        )

    def towards(self, k: int, octant: int) -> NeighborSearchResult:
        """Find each point's `k` nearest neighbours in `octant` (0 to 3), including ties and excluding itself."""
        weights = np.ones(len(self.order), np.int64)
        return self._search(
            k,
            weights,
            (octant - 1, octant + 2),
            below=(octant > 1, False),
            above=(octant < 2, True),
        )

    def _search(
        self, k: int, weights: np.ndarray, directions: tuple, below: tuple, above: tuple
    ) -> NeighborSearchResult:
        """Search the sector of points that lie ahead of each probe in all `directions`.

        `below` and `above` indicate, per axis, whether the sector extends to that side of the probe.
        """
        count = len(self.order)
        bound = np.full(count, np.inf)
        kth_sq_dist = np.full(count, np.inf)
        pairs = []
        for start in range(0, count, _PROBES_AT_ONCE):
            src, dst = self._candidates(
                np.arange(start, min(start + _PROBES_AT_ONCE, count)),
                bound,
                k,
                directions,
            )
            sq_dist = sum((axis[src] - axis[dst]) ** 2 for axis in self.positions)
            idx = np.flatnonzero(sq_dist <= bound[src])
            for direction in directions:
                idx = idx[
                    (
                        self.facings[direction][dst[idx]]
                        >= self.facings[direction][src[idx]]
                    )
                    & (sq_dist[idx] > 0)
                ]
            idx = idx[sq_dist[idx].argsort()]
            idx = idx[(src[idx] - start).astype(np.uint16).argsort(kind="stable")]
            src, dst, sq_dist = src[idx], dst[idx], sq_dist[idx]
            cum_weight = np.cumsum(weights[dst])
            reaches_k = (
                cum_weight - (cum_weight - weights[dst])[np.searchsorted(src, src)] >= k
            )
            np.minimum.at(kth_sq_dist, src[reaches_k], sq_dist[reaches_k])
            is_neighbor = sq_dist <= kth_sq_dist[src]
            pairs.append(
                (
                    self.order[src[is_neighbor]],
                    self.order[dst[is_neighbor]],
                    sq_dist[is_neighbor],
                )
            )

        radius = np.sqrt(kth_sq_dist) * (1 + 1e-9)
        tolerance = 16 * np.spacing(np.abs(self.positions).max(0))
        z_min = self.curve.order(
            self.positions - np.where(np.c_[list(below)], radius, 0) - tolerance
        )
        z_max = self.curve.order(
            self.positions + np.where(np.c_[list(above)], radius, 0) + tolerance
        )
        is_final = (z_min > self.stretch[0]) & (z_max < self.stretch[1])
        inverse_order = self.order.argsort()
        return NeighborSearchResult(
            *map(np.concatenate, zip(*pairs)),
            kth_sq_dist[inverse_order],
            is_final[inverse_order],
        )

    def _candidates(
        self, probe: np.ndarray, bound: np.ndarray, k: int, directions: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate `(probe, point)` pairs from the leaves within each probe's search radius.

        A node that has more than `k` points and lies entirely in the search sector tightens `bound` in place.
        """
        node, bound[probe] = np.zeros_like(probe), self._first_bound(
            probe, k, directions
        )
        for offsets, node_max in zip(self.cuts[1:], self.farthest[1:]):
            probe = np.repeat(probe, 2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            overlaps_sector = True
            can_tighten = offsets[node + 1] - offsets[node] > k
            for direction in directions:
                projection = self.facings[direction][probe]
                overlaps_sector &= node_max[direction][node] >= projection
                can_tighten &= -node_max[direction - 4][node] >= projection
            min_sq = max_sq = 0
            for direction in (0, 2):
                projection = self.facings[direction][probe]
                gap_hi = projection - node_max[direction][node]
                gap_lo = -node_max[direction + 4][node] - projection
                min_sq = min_sq + np.maximum(gap_hi, gap_lo).clip(0) ** 2
                max_sq = max_sq + np.minimum(gap_hi, gap_lo) ** 2
            np.minimum.at(bound, probe[can_tighten], max_sq[can_tighten])
            is_candidate = overlaps_sector & (min_sq <= bound[probe])
            probe = probe[is_candidate]
            node = node[is_candidate]
        leaf, point = expand_runs(self.cuts[-1][node], np.diff(self.cuts[-1])[node])
        return probe[leaf], point

    def _first_bound(self, probe: np.ndarray, k: int, directions: tuple) -> np.ndarray:
        """Return each probe's `k`-th smallest squared distance to the in-sector points near it in tree order."""
        center = probe[:, None]
        window = center + np.arange(-max(k, _LEAF_POINTS), max(k, _LEAF_POINTS) + 1)
        is_valid, window = (window >= 0) & (window < len(self.order)), window.clip(
            0, len(self.order) - 1
        )
        sq_dist = sum((axis[center] - axis[window]) ** 2 for axis in self.positions)
        for direction in directions:
            is_valid &= (
                self.facings[direction][window] >= self.facings[direction][center]
            ) & (sq_dist > 0)
        return np.sort(np.where(is_valid, sq_dist, np.inf))[:, k - 1]
