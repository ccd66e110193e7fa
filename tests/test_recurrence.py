"""Tests for the correlation cluster backtest, using a hand-computed case."""

from __future__ import annotations

from datetime import timedelta

from blotter.plans.recurrence import cluster_outcomes, compute_recurrence_rates
from tests.made_up import NOW, RECENT_TIME, MICROSECOND, analysis, incidents, report


def test_later_incidents_count_toward_all_clusters_in_range_without_affecting_clustering(
    spark, at_any_size
):
    next_week = RECENT_TIME + timedelta(weeks=1)
    # (longitude, created_at, category, severity, analysis row count). Neighbors are at most 0.071 degrees apart.
    cases = [
        (0.0, RECENT_TIME, "theft", 5, 4),
        (0.1, RECENT_TIME, "theft", 1, 3),
        (5.0, RECENT_TIME, "theft", 1, 3),
        (0.05, next_week + MICROSECOND, "theft", 1, 2),
        (-0.05, next_week, "theft", 1, 1),
        (5.0, next_week, "fraud", 1, 1),
        (5.0, next_week + timedelta(hours=6), "theft", 1, 1),
        (5.0, next_week + timedelta(weeks=1), "theft", 1, 1),
    ]
    reports = [
        report(id, 1, lng, created_at=time) for id, (lng, time, *_) in enumerate(cases)
    ]
    analyses = [
        analysis(id, *labels)
        for id, (_, _, *labels, num_rows) in enumerate(cases)
        for _ in range(num_rows)
    ]

    outcomes_df, rates = compute_recurrence_rates(
        cluster_outcomes(incidents(spark, reports, analyses), NOW)
    )
    assert sorted(map(tuple, outcomes_df.drop("confidence_score").collect())) == [
        ("theft_0", 4, True, 3, next_week, 1.0),
        ("theft_1", 3, False, 2, next_week + MICROSECOND, 0.5),
        ("theft_2", 3, False, 0, None, 0.5),
    ]
    assert (rates["confidence [0.4, 0.6)"], rates["confidence [0.6, 0.8)"]) == (
        0.5,
        1.0,
    )
    assert rates["confidence [0.8, inf)"] is None
