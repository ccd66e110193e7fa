"""Property checks for queries that cannot be expressed in SQL. Each check is named after its query."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from blotter.queries.common_sql import (
    CELL_COLUMNS,
    COMPLETED,
    HOTSPOT_INCIDENTS,
    HOTSPOT_LABELS,
    LOCATED,
    dbscan,
    incidents,
    lookback_condition,
    units,
    seconds_between,
    within_radius,
)
from blotter.queries.maps_sql import OUTBREAK_CANDIDATES
from blotter.queries.quality_sql import LATEST_ANALYSIS
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql, run_sql_to_pandas

_RECENT_REPORTS = f"""
SELECT id AS report_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng,
       floor(latitude * 10)::INT AS area_y, floor(longitude * 10)::INT AS area_x
FROM reports WHERE {COMPLETED} AND {LOCATED} AND {lookback_condition(30)}"""

_LABELLED_REPORTS = f"""
SELECT id AS report_id, description, category, if(severity BETWEEN 1 AND 5, severity, NULL)::DOUBLE AS severity,
       ifnull(created_at < '2024-01-17', false) AS is_early
FROM reports LEFT JOIN ({LATEST_ANALYSIS}) ON report_id = id"""

_HISTORY = "created_at >= '2023-11-01' AND created_at < '2024-01-24'"
_HOURLY = f"SELECT category, date_trunc('hour', created_at), count(*) FROM ({incidents('categorized')}) GROUP BY ALL"


def patrol_coverage(result: pa.Table, source: str) -> None:
    coord_columns = ", ".join(
        f"{units(axis)}::BIGINT" for axis in ("latitude", "longitude")
    )
    points = run_sql_to_pandas(
        f"SELECT {coord_columns}, 1 FROM ({HOTSPOT_INCIDENTS})", source
    ).values.tolist()
    actual = result.to_pandas().sort_values("site_no")
    sites = actual[
        ["node_y", "node_x", "new_incidents", "reach_incidents"]
    ].values.tolist()
    assert list(map(tuple, sites)) == brute_force.greedy_cover(
        points, 500_000, 1_000_000, 5
    )
    assert list(actual.site_no) == list(range(1, len(actual) + 1))
    assert list(actual.covered_share) == list(
        actual.new_incidents.cumsum() / len(points)
    )


def harmonize_categories(result: pa.Table, source: str) -> None:
    def normalize(spelling: str | None) -> str:
        return re.sub(
            "[_ \t-\r]+", " ", unicodedata.normalize("NFKC", spelling or "").lower()
        ).strip(" ")

    analyses = run_sql(
        "SELECT report_id, category, severity, analyzed_at FROM report_analysis", source
    )
    counts = Counter(analyses["category"].drop_null().to_pylist())
    canonical = {"": None}
    for spelling in sorted(counts, key=lambda spelling: (-counts[spelling], spelling)):
        canonical.setdefault(normalize(spelling), spelling)
    expected = (
        (id, raw, canonical[normalize(raw)], *rest)
        for id, raw, *rest in map(dict.values, analyses.to_pylist())
    )
    assert result.column_names == [
        "report_id",
        "raw_category",
        "category",
        "severity",
        "analyzed_at",
    ]
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == Counter(
        expected
    )


def approx_hotspots(result: pa.Table, source: str) -> None:
    actual = _index_by_report_id(result.to_pandas())
    exact, relaxed = (
        _index_by_report_id(
            run_sql_to_pandas(
                f"SELECT DISTINCT report_id, lat, lng, is_core, root_id FROM ({labels_sql})",
                source,
            )
        )
        for labels_sql in (
            HOTSPOT_LABELS,
            dbscan(HOTSPOT_INCIDENTS, within_radius("0.011")),
        )
    )
    assert actual.index.equals(exact.index)
    for finer, coarser in ((exact, actual), (actual, relaxed)):
        assert coarser.is_core[finer.is_core].all()
        assert coarser.root_id[finer.root_id.notna()].notna().all()
        assert (
            coarser.root_id[finer.is_core].groupby(finer.root_id).nunique().max() == 1
        )
    for root_id, members in actual.join(exact[["lat", "lng"]]).groupby("root_id"):
        coords = members[["lat", "lng"]]
        is_core = members.is_core
        assert root_id == members.index[is_core].min()
        assert (
            brute_force.squared_distances(coords.values, coords[is_core].values)
            .min(axis=1)
            .max()
            <= 0.011**2
        )


def variable_density_hotspots(result: pa.Table, source: str) -> None:
    actual = result.to_pandas()
    assert sorted(actual.hotspot_id) == list(range(len(actual)))
    assert (actual.incident_count >= 5).all() and (actual.stability > 0).all()
    assert actual.incident_count.sum() <= len(
        run_sql_to_pandas(HOTSPOT_INCIDENTS, source)
    )
    assert actual.radius_degrees.nunique() > 1


def space_time_scan(result: pa.Table, source: str) -> None:
    candidates = run_sql(OUTBREAK_CANDIDATES, source)
    selected_indices = brute_force.disjoint_squares(
        zip(*(candidates[name].to_pylist() for name in ("cell_y", "cell_x", "reach")))
    )
    assert_same_rows(result, candidates.take(pa.array(selected_indices, pa.int64())))


def hotspot_median_centers(result: pa.Table, source: str) -> None:
    actual = result.to_pandas().set_index("hotspot_id", verify_integrity=True)
    sql = f"SELECT cluster, lat, lng, count(*) AS weight FROM ({HOTSPOT_LABELS}) WHERE cluster >= 0 GROUP BY ALL"
    hotspots = run_sql_to_pandas(sql, source).groupby("cluster")
    assert len(actual) == len(hotspots)
    for hotspot_id, members in hotspots:
        median = actual.loc[hotspot_id]
        weights = members.weight.values
        total_distance = (
            np.hypot(members.lat - median.median_lat, members.lng - median.median_lng)
            @ weights
        )
        optimal_distance = brute_force.min_total_distance(
            members[["lat", "lng"]].values, weights
        )
        assert median.incident_count == weights.sum()
        assert median.total_distance == pytest.approx(total_distance)
        assert total_distance <= optimal_distance * 1.001 + 1e-9 * weights.sum()


def hotspot_outline(result: pa.Table, source: str) -> None:
    xy_columns = f"{units('longitude')}::BIGINT AS x, {units('latitude')}::BIGINT AS y"
    actual = run_sql_to_pandas(
        f"SELECT hotspot_id, vertex_no, {xy_columns} FROM result ORDER BY ALL",
        source,
        result=result,
    )
    members = run_sql_to_pandas(
        f"SELECT cluster, {xy_columns} FROM ({HOTSPOT_LABELS}) WHERE cluster >= 0",
        source,
    )
    assert set(actual.hotspot_id) == set(members.cluster)
    for hotspot_id, vertices in actual.groupby("hotspot_id"):
        points = members[members.cluster == hotspot_id]
        assert list(vertices.vertex_no) == list(range(1, len(vertices) + 1))
        brute_force.assert_is_hull(
            list(zip(vertices.x, vertices.y)), zip(points.x, points.y)
        )


def map_sample(result: pa.Table, source: str) -> None:
    sample = _index_by_report_id(result.to_pandas())
    reports = _index_by_report_id(run_sql_to_pandas(_RECENT_REPORTS, source))
    areas = reports.groupby(["area_y", "area_x"])
    reports = reports.assign(
        position=areas.cumcount() + 0.5, reports=areas.lat.transform("size")
    )
    weights_by_area = sample.groupby(["area_y", "area_x"]).weight
    assert weights_by_area.size().equals(areas.size().clip(upper=20))
    assert weights_by_area.sum().values == pytest.approx(areas.size().values)
    assert sample.latitude.astype(float).equals(reports.lat[sample.index])
    downsampled = reports.loc[sample.index].query("reports > 20")
    assert (
        abs((downsampled.position / downsampled.reports).mean() - 0.5)
        <= 1.5 / len(downsampled) ** 0.5
    )


def approx_distinct_locations(result: pa.Table, source: str) -> None:
    exact_sql = " UNION ALL ".join(
        f"""SELECT {days} AS lookback_days, category, count(*) AS incidents, count(DISTINCT (lat, lng)) AS places
            FROM ({incidents(f"categorized AND {LOCATED} AND {lookback_condition(days)}")}) GROUP BY ALL"""
        for days in (30, 60, 90)
    )
    joined = result.to_pandas().merge(
        run_sql_to_pandas(exact_sql, source), how="outer", validate="one_to_one"
    )
    assert (joined.incident_count == joined.incidents).all() and (
        joined.location_estimate >= 1
    ).all()
    assert (
        abs(joined.location_estimate - joined.places)
        <= np.maximum(0.05 * joined.places, 2)
    ).all()


def approx_analysis_delay(result: pa.Table, source: str) -> None:
    sql = f"""
    SELECT category, {seconds_between("created_at", "analyzed_at")} AS delay
    FROM report_analysis JOIN reports ON id = report_id WHERE category IS NOT NULL AND delay >= 0 ORDER BY delay"""
    actual = result.to_pandas().set_index("category")
    delays_by_category = run_sql_to_pandas(sql, source).groupby("category").delay
    assert len(actual) == len(delays_by_category)
    for category, delays in delays_by_category:
        assert actual.delay_count[category] == len(delays)
        for percentile in (50, 90, 99):
            ranks = (
                np.flatnonzero(delays == actual[f"p{percentile}_seconds"][category]) + 1
            )
            assert (
                abs(ranks - percentile / 100 * len(delays)).min()
                <= 0.005 * len(delays) + 1
            )


def predict_category(result: pa.Table, source: str) -> None:
    actual, (train_df, test_df) = _index_by_report_id(
        result.to_pandas()
    ), _train_test_split(source, "category")
    assert actual.actual_category.equals(test_df.category)
    assert (
        set(actual.predicted_category) <= set(train_df.category)
        and actual.confidence.between(0, 1).all()
    )
    assert (
        actual.predicted_category.groupby(test_df.description.str.lower())
        .nunique()
        .max()
        == 1
    )


def predict_severity(result: pa.Table, source: str) -> None:
    actual, (_, test_df) = _index_by_report_id(result.to_pandas()), _train_test_split(
        source, "severity"
    )
    assert actual.actual_severity.astype(float).equals(test_df.severity)
    assert actual.predicted_severity.between(1, 5).all()


def forecast_slot_counts(result: pa.Table, source: str) -> None:
    actual = result.to_pandas().set_index(
        ["category", "slot_start"], verify_integrity=True
    )
    categories = set(
        run_sql_to_pandas(incidents(f"categorized AND {_HISTORY}"), source).category
    )
    hours = pd.date_range("2024-01-24", periods=168, freq="h")
    assert set(actual.index) == {
        (category, hour) for category in categories for hour in hours
    }
    assert list(actual.actual_count) == _hourly_counts(source, actual.index)
    assert np.isfinite(actual.forecast).all() and (actual.forecast >= 0).all()


def forecast_cell_risk(result: pa.Table, source: str) -> None:
    sql = f"""
    SELECT {CELL_COLUMNS}, count(*) FILTER ({_HISTORY}) AS past_reports,
           bool_or(created_at >= '2024-01-24' AND created_at < '2024-01-31') AS had_report
    FROM reports WHERE {COMPLETED} AND {LOCATED} GROUP BY ALL HAVING past_reports > 0 ORDER BY ALL"""
    actual = result.to_pandas().sort_values(["cell_y", "cell_x"], ignore_index=True)
    assert actual.drop(columns="probability").equals(run_sql_to_pandas(sql, source))
    assert actual.probability.between(0, 1).all()


def response_zones(result: pa.Table, source: str) -> None:
    actual = _index_by_report_id(result.to_pandas())
    coords = _index_by_report_id(run_sql_to_pandas(_RECENT_REPORTS, source)).query(
        "abs(lat) <= 90 and abs(lng) <= 180"
    )[["lat", "lng"]]
    centers = actual.drop_duplicates().set_index("zone_id").sort_index()
    assert actual.index.equals(coords.index) and list(centers.index) == list(range(16))
    sq_dists = brute_force.squared_distances(coords.values, centers.values)
    assigned_sq_dists = sq_dists[np.arange(len(actual)), actual.zone_id]
    assert (np.sqrt(assigned_sq_dists) <= np.sqrt(sq_dists.min(axis=1)) + 1e-9).all()
    assert (
        (coords - coords.groupby(actual.zone_id).transform("mean")) ** 2
    ).values.sum() >= 0.99 * assigned_sq_dists.sum()


def unusual_incidents(result: pa.Table, source: str) -> None:
    actual = result.to_pandas()
    recent = run_sql_to_pandas(
        incidents(f"{LOCATED} AND {lookback_condition(30)}"), source
    )
    expected_keys = {
        (row.report_id, row.category if row.categorized else None)
        for row in recent.itertuples()
    }
    assert (
        len(actual) == len(expected_keys)
        and set(zip(actual.report_id, result["category"].to_pylist())) == expected_keys
    )
    assert actual.category_surprise.isna().equals(actual.category.isna())
    component_scores = actual.filter(like="_surprise").fillna({"category_surprise": 0})
    assert (component_scores.values >= 0).all() and np.isfinite(actual.score).all()
    assert actual.score.values == pytest.approx(component_scores.sum(axis=1).values)


def _assert_beats_majority_baseline(found: pd.DataFrame, source: str) -> None:
    labelled = found.dropna()
    majority_class = _train_test_split(source, "category")[0].category.mode()[0]
    accuracy = (labelled.actual_category == labelled.predicted_category).mean()
    assert accuracy >= (labelled.actual_category == majority_class).mean() + 0.25


def _assert_beats_mean_baseline(found: pd.DataFrame, source: str) -> None:
    train_mean = _train_test_split(source, "severity")[0].severity.mean()
    model_mse, baseline_mse = (
        ((found.actual_severity - prediction) ** 2).mean()
        for prediction in (found.predicted_severity, train_mean)
    )
    assert model_mse <= 0.9 * baseline_mse


def _assert_beats_previous_week_baseline(found: pd.DataFrame, source: str) -> None:
    prev_week_counts = _hourly_counts(
        source, zip(found.category, found.slot_start - pd.Timedelta(weeks=1))
    )
    model_sse, baseline_sse = (
        ((found.actual_count - prediction) ** 2).sum()
        for prediction in (found.forecast, prev_week_counts)
    )
    assert model_sse <= baseline_sse
    assert found.forecast.sum() == pytest.approx(found.actual_count.sum(), rel=0.4)


def _assert_ranks_cells_and_is_calibrated(found: pd.DataFrame, source: str) -> None:
    num_positives = found.had_report.sum()
    num_negatives = (~found.had_report).sum()
    roc_auc = (
        found.probability.rank()[found.had_report].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.65
    assert found.probability.mean() == pytest.approx(found.had_report.mean(), abs=0.07)


# These checks need data with learnable patterns, so they do not apply to random tables.
HELD_OUT_QUALITY = {
    "predict_category": _assert_beats_majority_baseline,
    "predict_severity": _assert_beats_mean_baseline,
    "forecast_slot_counts": _assert_beats_previous_week_baseline,
    "forecast_cell_risk": _assert_ranks_cells_and_is_calibrated,
}


def _index_by_report_id(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.set_index("report_id", verify_integrity=True).sort_index()


def _train_test_split(source: str, label: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    reports = _index_by_report_id(run_sql_to_pandas(_LABELLED_REPORTS, source))
    if label == "category":
        reports = reports[reports.description.fillna("") != ""]
    is_train = reports.is_early & reports[label].notna()
    return reports[is_train], reports[~is_train]


def _hourly_counts(source: str, slots) -> list[int]:
    counts = {
        (category, hour): count
        for category, hour, count in run_sql_to_pandas(_HOURLY, source).values
    }
    return [counts.get(slot, 0) for slot in slots]
