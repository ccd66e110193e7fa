"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from itertools import product

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared distances, summed axis by axis."""
    return sum(
        (left[:, None, axis] - right[None, :, axis]) ** 2
        for axis in range(left.shape[1])
    )


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent: dict = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in list(parent)}


def dbscan(
    ids: Sequence,
    adjacency: np.ndarray,
    min_samples: int,
    weights: np.ndarray | None = None,
) -> dict:
    """Map each id to its core-point flag, the sorted roots of its adjacent clusters, and its cluster label."""
    is_core = (
        adjacency @ (np.ones(len(ids)) if weights is None else weights) >= min_samples
    )
    roots = components(
        (ids[a], ids[b]) for a, b in np.argwhere(adjacency & is_core & is_core[:, None])
    )
    sorted_roots = sorted(set(roots.values()))
    roots_per_point = (
        sorted({roots[ids[neighbor]] for neighbor in np.flatnonzero(row & is_core)})
        for row in adjacency
    )
    return {
        id: (
            bool(core),
            near_roots,
            sorted_roots.index(near_roots[0]) if near_roots else -1,
        )
        for id, core, near_roots in zip(ids, is_core, roots_per_point)
    }


def min_total_distance(points: np.ndarray, weights: np.ndarray) -> float:
    """Return the minimum weighted distance sum to one point, by coarse-to-fine grid search from the best input point."""

    def total_distances(candidates: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(candidates, points)) @ weights

    best = points[total_distances(points).argmin()]
    width = np.ptp(points, axis=0).max()
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 11)] * 2), axis=-1).reshape(-1, 2)
    for _ in range(30):
        best = (best + grid * width)[total_distances(best + grid * width).argmin()]
        width = width * 0.6
    return float(total_distances(best[None])[0])


def assert_is_hull(
    vertices: Sequence[tuple[int, int]], points: Iterable[tuple[int, int]]
) -> None:
    """Assert that `vertices` form the strictly convex hull of `points`, counter-clockwise from the smallest point."""
    points = set(points)

    def cross_product(a, b, c) -> int:
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    assert len(set(vertices)) == len(vertices) and set(vertices) <= points
    assert vertices[0] == min(points) and max(points) in vertices
    for i in range(len(vertices)):
        assert all(
            cross_product(vertices[i - 1], vertices[i], point) >= 0 for point in points
        )
        assert (
            len(vertices) < 3
            or cross_product(vertices[i - 2], vertices[i - 1], vertices[i]) > 0
        )


def greedy_cover(
    points: Sequence[Sequence[int]], spacing: int, radius: int, min_gain: int
) -> list[tuple]:
    """Return `(node_y, node_x, gain, reach)` for each site in selection order, given `points` of `(y, x, weight)`."""
    coverage: dict[tuple[int, int], set[int]] = {}
    for index, (y, x, _) in enumerate(points):
        for node in product(
            *(
                range((coord - radius) // spacing, (coord + radius) // spacing + 1)
                for coord in (y, x)
            )
        ):
            if (y - node[0] * spacing) ** 2 + (x - node[1] * spacing) ** 2 <= radius**2:
                coverage.setdefault(node, set()).add(index)

    def sum_weights(indexes: set[int]) -> int:
        return sum(points[index][2] for index in indexes)

    selected, uncovered = [], dict(sorted(coverage.items()))
    while uncovered := {
        node: indexes
        for node, indexes in uncovered.items()
        if sum_weights(indexes) >= min_gain
    }:
        best = max(uncovered, key=lambda node: sum_weights(uncovered[node]))
        selected.append(
            (*best, sum_weights(uncovered[best]), sum_weights(coverage[best]))
        )
        uncovered = {
            node: indexes - coverage[best] for node, indexes in uncovered.items()
        }
    return selected


def disjoint_squares(squares) -> list[int]:
    """Return the indexes of the `(y, x, reach)` squares that do not overlap any previously selected square."""
    occupied, selected = set(), []
    for index, (y, x, reach) in enumerate(squares):
        offsets = range(-reach, reach + 1)
        if occupied.isdisjoint(
            cells := {(y + dy, x + dx) for dy in offsets for dx in offsets}
        ):
            occupied |= cells
            selected.append(index)
    return selected
