"""Tests for the models, using synthetic reports with known patterns."""

from __future__ import annotations

from datetime import timedelta
from itertools import product

import pytest

from blotter.models import anomalies, forecasts, labels, zones
from blotter.sources.stores import FolderStore
from tests.made_up import NOW, RECENT_TIME, analysis, make_input_df, incidents, report

WEEK = timedelta(weeks=1)
LONG_AGO = RECENT_TIME - 8 * WEEK
LABELS_BY_DESCRIPTION = {"Phone snatched": ("theft", 1), "shed set alight": ("", 5)}


@pytest.mark.parametrize(
    "predict", [labels.predict_categories, labels.predict_severities]
)
def test_label_models_train_only_on_reports_before_cutoff(spark, tmp_path, predict):
    texts = [*LABELS_BY_DESCRIPTION] * 10
    reports = [
        report(id, description=text, created_at=LONG_AGO)
        for id, text in enumerate(texts)
    ]
    analyses = [
        analysis(id, *LABELS_BY_DESCRIPTION[text]) for id, text in enumerate(texts)
    ]
    reports += [
        report(100, description="PHONE SNATCHED", created_at=None),
        report(101, description="shed set alight"),
    ]
    reports += [report(id, description="phone snatched") for id in range(200, 260)]
    analyses += [analysis(id, "misleading", 5) for id in range(200, 260)]

    inputs = make_input_df(spark, "reports", reports), make_input_df(
        spark, "report_analysis", analyses
    )
    predictions = {
        row[0]: row[2]
        for row in predict(*inputs, NOW - 2 * WEEK, str(tmp_path)).rows.collect()
    }
    expected = (
        ["theft", ""]
        if predict is labels.predict_categories
        else pytest.approx([1, 5], abs=1)
    )
    assert len(predictions) == 62 and [predictions[100], predictions[101]] == expected
    assert len(list(tmp_path.glob("fitted-*"))) == 1 and any(
        tmp_path.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "predict", [labels.predict_categories, labels.predict_severities]
)
def test_label_models_handle_zero_or_one_training_row(spark, tmp_path, predict):
    reports_df = make_input_df(
        spark,
        "reports",
        [report(1, description="a", created_at=LONG_AGO), report(2, description="?")],
    )

    def get_predictions(*analyses):
        result = predict(
            reports_df,
            make_input_df(spark, "report_analysis", analyses),
            RECENT_TIME,
            str(tmp_path),
        )
        return [row[2] for row in result.rows.collect()]

    assert get_predictions() == [None, None]
    assert get_predictions(analysis(1)) in (["theft"], [3])


def test_category_model_supports_high_cardinality_labels(spark, tmp_path, at_any_size):
    categories = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    cases = list(enumerate(product(categories, (LONG_AGO, RECENT_TIME))))
    reports = [
        report(id, description=f"the {name}", created_at=time)
        for id, (name, time) in cases
    ]
    analyses = [analysis(id, name) for id, (name, _) in cases]
    inputs = make_input_df(spark, "reports", reports), make_input_df(
        spark, "report_analysis", analyses
    )
    predictions_df, metrics = labels.predict_categories(
        *inputs, NOW - 2 * WEEK, str(tmp_path)
    )
    assert metrics == {
        "accuracy": 1,
        "commonest_category_accuracy": pytest.approx(1 / len(categories)),
    }
    # A label's unique token makes it 1 + 9 * 343 times as likely as each of the other 342 labels.
    assert [row.confidence for row in predictions_df.collect()] == pytest.approx(
        [3088 / 3430] * len(categories)
    )


def test_slot_forecast_follows_trend_without_leaking_target_week(spark):
    counts = {weeks_ago: 40 - 2 * weeks_ago for weeks_ago in range(1, 13)} | {0: 500}
    reports = [
        report(weeks_ago, created_at=RECENT_TIME - weeks_ago * WEEK)
        for weeks_ago in counts
    ]
    incidents_df = incidents(
        spark,
        reports,
        [
            analysis(weeks_ago)
            for weeks_ago, count in counts.items()
            for _ in range(count)
        ],
    )
    nonzero_df = forecasts.forecast_slot_counts(
        incidents_df, RECENT_TIME.replace(hour=0)
    ).rows.filter("forecast > 0")
    assert nonzero_df.collect() == [("theft", RECENT_TIME, 500, pytest.approx(40))]


def test_cell_risk_is_a_probability_without_training_data(spark, tmp_path):
    reports_df = make_input_df(
        spark, "reports", [report(1), report(2, created_at=NOW - timedelta(days=1))]
    )
    (cell,) = forecasts.forecast_cell_risk(
        reports_df, NOW - WEEK, str(tmp_path)
    ).rows.collect()
    assert cell == (100, 200, 1, True, pytest.approx(1 / 12))


def test_each_location_gets_its_own_zone_when_locations_are_few(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    reports = [report(1, 5, 5), report(2, 5, 5), report(3), report(4, 91, 0)]
    zones_df = zones.build_response_zones(
        make_input_df(spark, "reports", reports), NOW, store
    )
    assert sorted(zones_df.collect()) == [(1, 1, 5, 5), (2, 1, 5, 5), (3, 0, 1, 2)]
    assert sorted(store.read("zone_centers").collect()) == [(0, 1, 2), (1, 5, 5)]


def test_no_zone_is_empty_with_skewed_location_weights(spark):
    rows = [(0.0, i * 1e-3, 10**9 if i == 0 else 1) for i in range(18)]
    centers = zones.fit_centers(
        spark.createDataFrame(rows, "latitude double, longitude double, weight bigint"),
        16,
    )
    assert (
        len(
            {
                min(centers, key=lambda center: abs(center[1] - lng))
                for _, lng, _ in rows
            }
        )
        == 16
    )


def test_incident_is_anomalous_only_where_its_category_is_rare(spark):
    category_by_lat = {10: "theft", 20: "arson"}
    history = [
        (lat, category, LONG_AGO) for lat, category in category_by_lat.items()
    ] * 100
    recent = [
        (10, "theft", RECENT_TIME),
        (20, "arson", RECENT_TIME),
        (10, "arson", RECENT_TIME),
        (10, "fraud", RECENT_TIME),
    ]
    reports = [
        report(id, lat, created_at=time)
        for id, (lat, _, time) in enumerate(recent + history)
    ]
    analyses = [
        analysis(id, category) for id, (_, category, _) in enumerate(recent + history)
    ]
    scored_df = anomalies.score_recent_incidents(
        incidents(spark, reports, analyses), NOW
    )
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores[0] == scores[1] < 1 < scores[2] < scores[3]


def test_anomaly_score_uses_full_history_and_allows_null_category(spark):
    history = [report(id, created_at=RECENT_TIME - 150 * WEEK) for id in range(10, 110)]
    recent = [report(1), report(2, created_at=RECENT_TIME.replace(hour=3))]
    typical_row, night_row = sorted(
        anomalies.score_recent_incidents(
            incidents(spark, history + recent), NOW
        ).collect()
    )
    assert (typical_row.category, typical_row.category_surprise) == (None, None)
    assert typical_row.score < 0.1 and night_row.score > 8
