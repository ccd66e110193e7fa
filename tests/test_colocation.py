"""Tests for category co-location counts and their shuffle volume. All reports are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.plans.correlations import correlation_input
from blotter.plans.near_repeats import category_colocation
from blotter.workspace import materialize
from tests.brute_force import squared_distances
from tests.limits import settings
from tests.made_up import NOW, RECENT_TIME, MICROSECOND, analysis, incidents, report
from tests.workload import workload

REPORTS, CATEGORIES = 1_600, 20


def counts(incidents_df) -> dict:
    rows = category_colocation(incidents_df).collect()
    return {
        (row.category, row.near_category): (row.near_reports, row.category_reports)
        for row in rows
    }


@pytest.mark.parametrize("is_crowded", [False, True])
def test_counts_nearby_categories_without_shuffling_pairs(
    spark, monkeypatch, is_crowded
):
    monkeypatch.setattr("blotter.workspace.BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        "blotter.operators.boxes.BOX_CAPACITY", 6 if is_crowded else REPORTS
    )
    coords = np.random.default_rng(0).uniform(0, 0.1, (REPORTS, 2)).round(8)
    categories = np.arange(REPORTS) % CATEGORIES
    coords[: 10 * CATEGORIES : CATEGORIES] = (
        coords[: 10 * CATEGORIES : CATEGORIES] / 20
    ).round(8)
    reports = [report(id, *map(float, coord)) for id, coord in enumerate(coords)]
    incidents_df = materialize(
        incidents(
            spark,
            reports,
            [analysis(id, str(category)) for id, category in enumerate(categories)],
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), workload(
        spark
    ) as metrics:
        actual = counts(incidents_df)

    adjacency = (squared_distances(coords, coords) <= 0.01 * 0.01) & ~np.eye(
        REPORTS, dtype=bool
    )
    pair_counts = {
        (a, b): adjacency[categories == a][:, categories == b].any(axis=1).sum()
        for a, b in np.ndindex(CATEGORIES, CATEGORIES)
    }
    assert actual == {
        (str(a), str(b)): (count, REPORTS // CATEGORIES)
        for (a, b), count in pair_counts.items()
    }
    assert metrics.shuffled_rows < sum(pair_counts.values())


def test_handles_shared_locations_duplicate_ids_and_nulls(spark, at_any_size):
    isolated = [report(1, 1)] * 2
    colocated = [report(2, 2), report(3, 2)]
    with_nulls = [report(4, None), report(None, 2)]
    moved = [report(5, 5), report(5, 5.001)]
    redated = [report(6, 6), report(6, 6, created_at=RECENT_TIME + MICROSECOND)]
    categories_by_id = {
        1: "aab",
        2: "ab",
        3: ["a", None],
        4: "a",
        5: "c",
        6: "d",
        None: "a",
    }
    analyses = [
        analysis(id, category)
        for id, categories in categories_by_id.items()
        for category in categories
    ]
    incidents_df = correlation_input(
        incidents(spark, isolated + colocated + with_nulls + moved + redated, analyses),
        NOW,
    )
    expected = {"aa": (2, 3), "ab": (1, 3), "ba": (1, 2), "cc": (2, 2), "dd": (2, 2)}
    assert counts(incidents_df) == {
        tuple(pair): report_counts for pair, report_counts in expected.items()
    }
    assert counts(incidents_df.filter("report_id = 4")) == {}
