"""Test that the distributed greedy cover selects exactly the same sites as the sequential algorithm."""

from __future__ import annotations

import random

import pytest

from blotter.operators.components import NotConvergedError
from blotter.operators.cover import SiteGrid, greedy_cover
from blotter.schemas import create_local_df
from tests import brute_force

GRID = SiteGrid(spacing=10, radius=20)
# Each site on this line depends on its higher-weight neighbour, forming a dependency chain across several tiles.
INCREASING_WEIGHT_LINE = [(3, 7 * i - 1500, i + 1) for i in range(400)]


def cover(spark, points, grid=GRID, **options) -> list[tuple]:
    points_df = create_local_df(
        spark, dict.fromkeys(("y", "x", "weight"), "bigint"), points
    )
    return sorted(
        map(tuple, greedy_cover(points_df, grid, 5, **options).collect()),
        key=lambda site: (-site[2], *site),
    )


@pytest.mark.parametrize("radius", [20, 26])
def test_matches_sequential_cover_with_ties_across_tiles(spark, monkeypatch, radius):
    monkeypatch.setattr("blotter.operators.cover.TILE_CELLS", 12)
    monkeypatch.setattr("blotter.operators.cover.MARGIN_DISCS", 2)
    monkeypatch.setattr("blotter.operators.cover.PATCHES_PER_TILE", 300)
    rng = random.Random(radius)
    points = [
        (rng.randrange(-300, 300, 2), rng.randrange(-300, 300, 2), 1)
        for _ in range(3000)
    ]
    assert cover(spark, points, SiteGrid(10, radius)) == brute_force.greedy_cover(
        points, 10, radius, 5
    )


def test_resolves_long_dependency_chain(spark):
    assert cover(spark, INCREASING_WEIGHT_LINE) == brute_force.greedy_cover(
        INCREASING_WEIGHT_LINE, 10, 20, 5
    )


def test_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        cover(spark, INCREASING_WEIGHT_LINE, max_rounds=1)


def test_radius_is_inclusive_and_ties_break_south_then_west(spark):
    assert cover(spark, [(0, 0, 5), (1000, 1000, 4), (None, 0, 9)]) == [(-2, 0, 5, 5)]
