"""Hand-computed test cases for analyses that have no reference definition to compare against."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product

import pytest

from blotter.plans.feeds import reports_at
from blotter.plans.hotspot_variants import variable_density_hotspots
from blotter.plans.maps import significant_cells
from blotter.plans.quality import find_swapped_coordinates
from tests.made_up import NOW, change, make_input_df, incidents, report

DAY = timedelta(days=1)


def test_clusters_of_varying_density_each_form_one_hotspot(spark):
    clusters = [(0, 0, 0.0005), (0, 0.05, 0.0005), (30, 30, 0.2), (-40, 100, 0.2)]
    grid = list(product(range(10), repeat=2))
    points = [
        (lat + y * step, lng + x * step) for lat, lng, step in clusters for y, x in grid
    ]
    reports = [report(id, *point) for id, point in enumerate(points)]
    hotspots = sorted(variable_density_hotspots(incidents(spark, reports)).collect())
    assert [float(row.center_lng) for row in hotspots] == pytest.approx(
        [lng + 4.5 * step for _, lng, step in clusters]
    )
    assert [row.incident_count for row in hotspots] == [100] * 4
    assert hotspots[0].radius_degrees < 0.05 and hotspots[2].radius_degrees > 0.2


def test_cells_around_isolated_peak_are_significant(spark):
    peak = [report(id, 1.505, 2.505) for id in range(10)]
    below_threshold = [report(id, 7.505, 7.505) for id in range(10, 14)]
    actual = significant_cells(incidents(spark, peak + below_threshold)).collect()
    # Ten incidents in one of the region's 10,000 cells, scored over a 3x3 neighborhood.
    mean = 10 / 10_000
    variance = 100 / 10_000 - (10 / 10_000) ** 2
    z_score = (10 - 9 * mean) / math.sqrt(variance * 9 * 9_991 / 9_999)
    assert sorted(actual) == [
        (y, x, 10, pytest.approx(z_score))
        for y in (149, 150, 151)
        for x in (249, 250, 251)
    ]


def test_coordinates_are_flagged_only_when_swapped_region_has_far_more_reports(spark):
    points = (
        [(1.5, 36.5)] * 20
        + [(5.5, 50.5)] * 19
        + [(36.5, 1.5), (50.5, 5.5), (60, 70), (None, 1.5)]
    )
    swapped_df = find_swapped_coordinates(
        make_input_df(
            spark, "reports", (report(id, *point) for id, point in enumerate(points))
        )
    )
    assert swapped_df.select(
        "report_id", "region_reports", "swapped_region_reports"
    ).collect() == [(39, 1, 20)]


def test_point_in_time_snapshot_includes_all_existing_reports_and_flags_unknown_state(
    spark,
):
    reports = [
        *(report(id, updated_at=NOW - 8 * DAY) for id in (1, 2, 3)),
        report(4, updated_at=NOW - DAY),
        report(5, created_at=NOW - 2 * DAY, updated_at=NOW - DAY),
    ]
    changes = [
        change(1, 2, lat=7, changed_at=NOW + DAY),
        change(2, 3, change_type="delete", changed_at=NOW + DAY),
        change(3, 6, changed_at=NOW + DAY),
        change(4, 2, lat=8, changed_at=NOW + 3 * DAY),
    ]

    def get_snapshot(as_of):
        snapshot_df = reports_at(
            make_input_df(spark, "reports", reports),
            make_input_df(spark, "report_changes", changes),
            as_of,
        )
        return sorted(snapshot_df.select("id", "latitude", "is_known").collect())

    assert get_snapshot(NOW - 7 * DAY) == [
        (1, 1, True),
        (2, 1, True),
        (3, 1, True),
        (4, 1, False),
    ]
    assert get_snapshot(NOW + DAY) == [
        (1, 1, True),
        (2, 7, True),
        (4, 1, True),
        (5, 1, True),
        (6, 1, True),
    ]
