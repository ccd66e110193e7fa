"""Tests for the business rules of the analyses, with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.plans import (
    correlations,
    hotspot_history,
    hotspot_variants,
    hotspots,
    quality,
    temporal,
    temporal_views,
)
from blotter.plans.incidents import enrich_reports
from blotter.schemas import SchemaError
from tests.made_up import (
    NOW,
    RECENT_TIME,
    MICROSECOND,
    analysis,
    make_input_df,
    incidents,
    make_single_cluster_tables,
    report,
)


def correlation_rows(spark, categories):
    ids = range(len(categories))
    incidents_df = incidents(spark, map(report, ids), map(analysis, ids, categories))
    sites_df = correlations.with_spacetime_features(
        correlations.aggregate_correlation_sites(incidents_df)
    )
    return sorted(
        correlations.correlation_table(sites_df, NOW)
        .select("id", "cluster_id", "incident_count")
        .collect()
    )


def test_each_job_applies_its_input_filter(spark):
    cutoff = NOW - timedelta(days=30)
    reports = [
        report(1, created_at=cutoff),
        report(2, created_at=cutoff + MICROSECOND, report_status="completed"),
        report(3, created_at=NOW + timedelta(days=99)),
        report(4, created_at=None),
        report(5, report_status="Complete"),
        report(6, report_status=None),
        report(7, lng=None),
        report(8, created_at=NOW - timedelta(days=61)),
        report(9),
        report(10),
    ]
    incidents_df = incidents(
        spark,
        reports,
        [*map(analysis, range(1, 9)), analysis(9, None, 4), analysis(2), analysis(99)],
    )

    def get_report_ids(input_filter):
        return sorted(
            row.report_id for row in input_filter(incidents_df, NOW).collect()
        )

    assert get_report_ids(hotspots.hotspot_input) == [2, 2, 3, 9, 10]
    assert get_report_ids(temporal.temporal_input) == [1, 2, 2, 3, 7, 8]
    assert get_report_ids(correlations.correlation_input) == [1, 2, 2, 3]
    defaults_df = incidents_df.filter("report_id > 8").select(
        "category", "categorized", "max_severity"
    )
    assert sorted(defaults_df.collect()) == [("other", False, 1), ("other", False, 4)]


def test_skewed_analyses_are_aggregated_before_join(spark, as_if_large):
    analyses = (
        [analysis(1, severity=2)] * 300
        + [analysis(1, severity=None)] * 50
        + [analysis(2)]
    )
    result_df = incidents(spark, [report(1), report(2)], analyses).select(
        "report_id", "incident_count", "severity_sum"
    )
    assert sorted(result_df.collect()) == [(1, 50, 50), (1, 300, 600), (2, 1, 3)]


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    reports_df = make_input_df(spark, "reports", [])
    analyses_df = make_input_df(spark, "report_analysis", [])
    with pytest.raises(
        SchemaError,
        match="reports: latitude is missing; created_at has the unusable type string",
    ):
        enrich_reports(
            reports_df.drop("latitude").withColumn("created_at", F.lit("today")),
            analyses_df,
        )
    with pytest.raises(
        SchemaError, match="report_analysis: severity has the unusable type double"
    ):
        enrich_reports(reports_df, analyses_df.withColumn("severity", F.lit(1.5)))


def test_accepts_string_ids_double_coordinates_and_tz_aware_timestamps(spark):
    tables = make_single_cluster_tables()
    reports_df = make_input_df(spark, "reports", tables["reports"]).selectExpr(
        "'r' || id AS id",
        "double(latitude)",
        "double(longitude)",
        "timestamp(created_at)",
        "report_status",
    )
    analyses_df = make_input_df(spark, "report_analysis", tables["report_analysis"])
    analyses_df = analyses_df.withColumn("report_id", F.expr("'r' || report_id"))
    (hotspot,) = hotspots.hotspot_table(
        hotspots.aggregate_hotspot_sites(enrich_reports(reports_df, analyses_df)), NOW
    ).collect()
    assert hotspot == (1, 0, 1, 2, 12, 3, 3, "theft", 1, NOW)


def test_hotspot_summary_breaks_ties_by_code_point_and_rounds_half_away_from_zero(
    spark,
):
    reports = [report(id, -1e-8 * (id % 2), 1e-8 * (id % 2)) for id in range(8)]
    analyses = map(
        analysis, range(8), ["b", "b", "a", "a", "Z", "Z", "é", "é"], [1] * 7 + [2]
    )
    (hotspot,) = hotspots.hotspot_table(
        hotspots.aggregate_hotspot_sites(incidents(spark, reports, analyses)), NOW
    ).collect()
    assert hotspot[2:8] == (
        Decimal("-1e-8"),
        Decimal("1e-8"),
        8,
        Decimal("1.13"),
        2,
        "Z",
    )


@pytest.mark.parametrize(
    ("categories", "wanted"),
    [
        ("a" * 9, []),
        ("a" * 6 + "b" * 4, [(1, "a_0", 6)]),
        ("b" * 5 + "a" * 5, [(1, "a_0", 5), (2, "b_0", 5)]),
    ],
)
def test_correlations_require_ten_incidents_and_five_per_category(
    spark, categories, wanted
):
    assert correlation_rows(spark, categories) == wanted


def test_geodesic_hotspots_span_antimeridian_and_pole(spark):
    coords = [(10, 179.999), (10, -179.999)] * 3 + [
        (89.999, lng) for lng in (-120, -60, 0, 60, 120, 180)
    ]
    incidents_df = incidents(
        spark, [report(id, *coord) for id, coord in enumerate(coords)]
    )
    antimeridian, polar = sorted(
        hotspot_variants.geodesic_hotspots(incidents_df).collect()
    )
    assert (antimeridian.incident_count, antimeridian.center_lng) == (
        6,
        pytest.approx(180),
    )
    assert (polar.incident_count, polar.center_lat) == (6, pytest.approx(90))


def test_risk_windows_wrap_around_the_week(spark):
    sunday = datetime(2024, 1, 21)
    category_hours = [("always", hour) for hour in range(168)] + [
        ("nights", hour) for hour in (0, 1, 50, 166, 167)
    ]
    reports = [
        report(id, created_at=sunday + timedelta(hours=hour))
        for id, (_, hour) in enumerate(category_hours)
    ]
    analyses = [
        analysis(id, category, 4 if hour == 0 else 3)
        for id, (category, hour) in enumerate(category_hours)
    ] * 3
    windows = temporal_views.high_risk_windows(
        incidents(spark, reports, analyses)
    ).collect()
    expected = [
        ("always", 0, 0, 168, 1),
        ("nights", 2, 2, 1, 0),
        ("nights", 6, 22, 4, 1),
    ]
    assert sorted(row[:5] for row in windows) == expected


def test_lifecycle_detects_every_change_kind(spark):
    previous_only = NOW - timedelta(days=33)
    both_windows = RECENT_TIME
    current_only = NOW
    times_by_kind = {
        "continued": [both_windows],
        "ended": [previous_only],
        "new": [current_only],
        "merged": [both_windows, current_only, both_windows],
        "split": [both_windows, previous_only, both_windows],
        "regrouped": [
            both_windows,
            previous_only,
            both_windows,
            current_only,
            both_windows,
        ],
    }
    points = [
        (lat, 0.008 * i, time)
        for lat, times in enumerate(times_by_kind.values())
        for i, time in enumerate(times)
    ]
    reports = [
        report(id, lat, lng, created_at=time)
        for id, (lat, lng, time) in enumerate(points * 5)
    ]
    changes_df = hotspot_history.compute_lifecycle(
        incidents(spark, reports), NOW - timedelta(days=7), NOW
    )
    counts_by_kind = dict(changes_df.groupBy("change_kind").count().collect())
    assert counts_by_kind == {
        "continued": 1,
        "ended": 1,
        "new": 1,
        "merged": 3,
        "split": 3,
        "regrouped": 1,
    }


def test_duplicate_reports_are_sessionized_with_ten_minute_gap(spark):
    max_gap = timedelta(minutes=10)
    offsets = {
        5: 0 * max_gap,
        6: 0 * max_gap,
        1: max_gap,
        2: 2 * max_gap,
        3: 3 * max_gap + MICROSECOND,
    }
    reports = [
        report(id, created_at=RECENT_TIME + offset, description="same")
        for id, offset in offsets.items()
    ]
    duplicates_df = quality.find_duplicate_reports(
        make_input_df(spark, "reports", [*reports, report(9, description="Same")])
    )
    assert sorted(duplicates_df.collect()) == [(1, 5, 600), (2, 5, 1200), (6, 5, 0)]
