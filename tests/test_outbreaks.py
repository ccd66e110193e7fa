"""Tests for the space-time scan on synthetic outbreaks, and for square selection against a sequential reference."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import count

import pytest

from blotter.operators import disjoint
from blotter.plans.outbreaks import ScanSettings, space_time_scan
from blotter.schemas import create_local_df
from tests import brute_force
from tests.made_up import NOW, MICROSECOND, make_input_df, report

DAY = timedelta(days=1)


def chosen(spark, squares: list[tuple[int, int, int]]) -> list[int]:
    schema = dict.fromkeys(("place", "y", "x", "reach"), "int")
    squares_df = create_local_df(
        spark, schema, [(rank, *square) for rank, square in enumerate(squares)]
    )
    return sorted(
        row.place
        for row in disjoint.select_disjoint_squares(
            squares_df, ("y", "x"), 2, ["place"]
        ).collect()
    )


@pytest.mark.parametrize("tile_cells", [256, 7])
def test_tiled_selection_matches_sequential_selection(spark, monkeypatch, tile_cells):
    monkeypatch.setattr(disjoint, "TILE_CELLS", tile_cells)
    monkeypatch.setattr(disjoint, "RIM_RIVALS", 1)
    rng = random.Random(1)
    random_squares = rng.sample(
        [
            (y, x, radius)
            for y in range(-20, 20)
            for x in range(-20, 20)
            for radius in range(3)
        ],
        900,
    )
    # Each square at y=50 depends on the previous one, forming a dependency chain across many tiles.
    squares = [*((50, x, 1) for x in range(-25, 25)), *random_squares]
    assert chosen(spark, squares) == brute_force.disjoint_squares(squares)


def test_scan_detects_local_spike_but_not_high_baseline_or_global_increase(spark):
    ids = count()

    def make_reports(lat: float, lng: float, *ages: timedelta) -> list[dict]:
        return [report(next(ids), lat, lng, created_at=NOW - age) for age in ages]

    baseline_ages = [*(day * DAY for day in range(40, 85, 5)), 2 * DAY]
    baseline = [
        row
        for lat in range(20)
        for row in make_reports(lat, 5, *baseline_ages * (30 if lat == 0 else 1))
    ]
    outbreak = [
        row
        for lng in (-0.011, -0.001, 0)
        for row in make_reports(-30, lng, 3 * DAY - MICROSECOND, 2 * DAY)
    ]
    out_of_window = make_reports(-30, 0, -MICROSECOND, 90 * DAY)

    [actual] = space_time_scan(
        make_input_df(spark, "reports", baseline + outbreak + out_of_window), NOW
    ).collect()
    total, expected_count = 496, 6 * 55 / 496
    score = 6 * math.log(6 / expected_count) + (total - 6) * math.log(
        (total - 6) / (total - expected_count)
    )
    assert actual == (
        -3000,
        -1,
        1,
        3,
        6,
        pytest.approx(expected_count),
        pytest.approx(score),
    )


def test_scan_settings_reject_min_ratio_of_one():
    with pytest.raises(ValueError, match="twice"):
        ScanSettings(min_ratio=1)
