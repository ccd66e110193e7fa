"""DuckDB SQL reference implementations of the `correlations` queries."""

from blotter.queries.common_sql import (
    CORRELATION_INCIDENTS,
    CORRELATION_LABELS,
    HOTSPOT_LABELS,
    IS_ORGANIZED,
    LOCATED,
    NEAR_IN_SPACETIME,
    RISK_LEVEL,
    SPAN_DAYS,
    SQUARED_DISTANCE,
    TEMPORAL_INCIDENTS,
    correlation_summaries,
    dbscan,
    incidents,
    great_circle_km,
    lookback_condition,
    nearby_pairs_join,
    with_spacetime_features,
    spacetime_labels,
    seconds_between,
    with_eligibility,
    within_radius,
)

_CLUSTER_ID = (
    "if(eligible AND cluster >= 0, category || '_' || cluster, NULL) AS cluster_id"
)

SPACETIME_NEIGHBORS = f"""
SELECT DISTINCT report_id, category, f_lat, f_lng, f_day, f_hour, neighbor_count, is_core FROM ({CORRELATION_LABELS})"""

CORRELATION_MEMBERS = f"""
SELECT report_id, category, count(*) AS own_incidents, {_CLUSTER_ID}, if(eligible, role, 'skipped') AS role
FROM ({CORRELATION_LABELS}) GROUP BY ALL"""

_KNOWN, _LATER = (
    incidents(
        f"categorized AND {LOCATED} AND {lookback_condition(days, end_date, past_run=True)}"
    )
    for days, end_date in ((60, "2024-01-24"), (7, "2024-01-31"))
)

CORRELATION_BACKTEST = f"""
WITH known AS MATERIALIZED ({spacetime_labels(with_eligibility(_KNOWN))}),
later AS MATERIALIZED (SELECT *, row_number() OVER () AS incident FROM ({with_spacetime_features(_LATER)})),
hits AS (
    SELECT DISTINCT a.incident, a.created_at, b.category || '_' || b.cluster AS cluster_id
    FROM {nearby_pairs_join("later", "known")} AND a.category = b.category WHERE b.is_core AND {NEAR_IN_SPACETIME})
SELECT *, avg((next_incidents > 0)::INT) OVER (PARTITION BY is_likely_organized) AS flag_recurrence FROM (
    SELECT cluster_id, incident_count, is_likely_organized, confidence_score, count(incident) AS next_incidents,
           min(created_at) AS first_next_at
    FROM ({correlation_summaries("FROM known")}) LEFT JOIN hits USING (cluster_id) GROUP BY ALL)"""

_CYCLIC_TERMS = (
    "(a.lat - b.lat) * 0.7::DOUBLE",
    "(a.lng - b.lng) * 0.7::DOUBLE",
    "least(abs(a.day_of_week - b.day_of_week), 7 - abs(a.day_of_week - b.day_of_week)) / 7 * 0.3::DOUBLE",
    "least(abs(a.hour_of_day - b.hour_of_day), 24 - abs(a.hour_of_day - b.hour_of_day)) / 24 * 0.3::DOUBLE",
)
_CYCLIC_LABELS = dbscan(
    with_eligibility(CORRELATION_INCIDENTS),
    " + ".join(f"({term}) * ({term})" for term in _CYCLIC_TERMS)
    + " <= 0.05::DOUBLE * 0.05::DOUBLE",
    min_samples="3",
    group="category",
    position="lat, lng, day_of_week, hour_of_day",
)

CYCLIC_CORRELATIONS = f"""
SELECT category, cluster AS cluster_no, count(*) AS incident_count, avg(severity) AS avg_severity,
       {SPAN_DAYS} AS time_span_days, {IS_ORGANIZED} AS is_likely_organized
FROM ({_CYCLIC_LABELS}) WHERE eligible AND cluster >= 0 GROUP BY category, cluster"""

_CLUSTERED_REPORTS = f"""
WITH labelled AS MATERIALIZED ({CORRELATION_LABELS})
SELECT members.*, is_likely_organized, confidence_score
FROM (SELECT report_id, category, lat, lng, created_at, max(severity) AS severity, {_CLUSTER_ID}
      FROM labelled GROUP BY ALL) members
JOIN ({correlation_summaries("FROM labelled")}) USING (cluster_id)"""

ORGANIZED_CLUSTER_TIMELINE = f"""
SELECT cluster_id, report_id, row_number() OVER timeline::INT AS sequence_no, created_at, severity,
       {seconds_between("lag(created_at) OVER timeline", "created_at")} AS gap_seconds,
       {great_circle_km("lag(lat) OVER timeline", "lag(lng) OVER timeline", "lat", "lng")} AS step_km
FROM ({_CLUSTERED_REPORTS}) WHERE is_likely_organized
WINDOW timeline AS (PARTITION BY cluster_id ORDER BY created_at, report_id)"""

ORGANIZED_HOTSPOT_OVERLAP = f"""
WITH organized AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_reports
    FROM ({_CLUSTERED_REPORTS}) WHERE is_likely_organized),
in_hotspots AS (
    SELECT *, count(*) OVER (PARTITION BY hotspot_id) AS hotspot_reports
    FROM (SELECT DISTINCT report_id, cluster AS hotspot_id FROM ({HOTSPOT_LABELS}) WHERE cluster >= 0))
SELECT cluster_id, hotspot_id, category, count(*) AS shared_reports, count(*) / max(cluster_reports) AS cluster_share,
       count(*) / max(hotspot_reports) AS hotspot_share, confidence_score
FROM organized JOIN in_hotspots USING (report_id) GROUP BY ALL"""

REPORT_RISK_CONTEXT = f"""
SELECT report_id, category, hotspot_id, risk_level, cluster_id, is_likely_organized, confidence_score
FROM (SELECT DISTINCT report_id, category, day_of_week, hour_of_day, cluster AS hotspot_id FROM ({HOTSPOT_LABELS}))
LEFT JOIN (SELECT day_of_week, hour_of_day, category, {RISK_LEVEL} AS risk_level
           FROM ({TEMPORAL_INCIDENTS}) GROUP BY ALL) USING (day_of_week, hour_of_day, category)
LEFT JOIN ({_CLUSTERED_REPORTS}) USING (report_id, category)"""

_INCIDENT_POINTS = f"SELECT DISTINCT report_id, category, lat, lng, created_at FROM ({CORRELATION_INCIDENTS})"
_NEAR_REPEAT_CONDITION = f"{within_radius()} AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 48 * 3600000000"

NEAR_REPEAT_CHAINS = f"""
SELECT category, root_id, count(*) AS report_count, min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT (lat, lng)) AS location_count
FROM ({dbscan(_INCIDENT_POINTS, _NEAR_REPEAT_CONDITION, "1", "category", position="lat, lng, created_at")})
GROUP BY ALL HAVING count(*) >= 3"""

NEAR_REPEAT_COUNTS = f"""
WITH points AS MATERIALIZED ({_INCIDENT_POINTS})
SELECT category, distance_band,
       CASE WHEN days = 0 THEN '0' WHEN days <= 7 THEN '1-7' WHEN days <= 14 THEN '8-14' ELSE '15+' END AS gap_band,
       count(*) AS pair_count
FROM (
    SELECT a.category, abs(a.created_at::DATE - b.created_at::DATE) AS days,
           CASE WHEN {SQUARED_DISTANCE} = 0 THEN 'same' WHEN {within_radius("0.005")} THEN 'close' ELSE 'near' END
               AS distance_band
    FROM {nearby_pairs_join("points", "points")} AND a.category = b.category
    WHERE a.report_id < b.report_id AND {within_radius()}
) GROUP BY ALL"""

CATEGORY_COLOCATION = f"""
WITH points AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY category) AS category_reports FROM ({_INCIDENT_POINTS}))
SELECT a.category, b.category AS near_category, count(DISTINCT a.report_id) AS near_reports, a.category_reports,
       near_reports / a.category_reports AS share
FROM {nearby_pairs_join("points", "points")} WHERE a.report_id != b.report_id AND {within_radius()}
GROUP BY a.category, b.category, a.category_reports"""
