"""DuckDB SQL reference implementations of the `clustering` queries."""

from blotter.queries.common_sql import (
    HOTSPOT_INCIDENTS,
    HOTSPOT_LABELS,
    LOCATED,
    SQUARED_DISTANCE,
    dbscan,
    exact_mean,
    hotspot_summaries,
    incidents,
    great_circle_km,
    lookback_condition,
    nearby_pairs_join,
    within_radius,
)
from blotter.queries.quality_sql import (
    DUPLICATE_REPORTS,
    LATEST_ANALYSIS,
    VALIDATE_REPORTS,
)

_LOCATIONS = f"SELECT lat, lng, min(report_id) AS id, count(*) AS incidents FROM ({HOTSPOT_INCIDENTS}) GROUP BY ALL"

NEIGHBOR_PAIRS = f"""
WITH locations AS ({_LOCATIONS})
SELECT a.id AS src_id, b.id AS dst_id, b.incidents AS dst_incidents, sqrt({SQUARED_DISTANCE}) AS distance
FROM {nearby_pairs_join("locations", "locations")} WHERE {within_radius()}"""

CORE_POINTS = f"""
SELECT report_id, count(*) AS own_incidents, neighbor_count, is_core FROM ({HOTSPOT_LABELS}) GROUP BY ALL"""

CORE_COMPONENTS = f"""
SELECT *, count(*) OVER (PARTITION BY root_id) AS component_reports
FROM (SELECT DISTINCT report_id, root_id FROM ({HOTSPOT_LABELS}) WHERE is_core)"""

HOTSPOT_MEMBERS = f"""
SELECT report_id, count(*) AS own_incidents, cluster AS hotspot_id, role, contested
FROM ({HOTSPOT_LABELS}) GROUP BY ALL"""

K_DISTANCE = f"""
WITH recent AS MATERIALIZED ({HOTSPOT_INCIDENTS})
SELECT report_id, (SELECT sqrt(min({SQUARED_DISTANCE}, 5)[5]) FROM recent b) AS k_distance
FROM (SELECT DISTINCT report_id, lat, lng FROM recent) a"""

HOTSPOT_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""SELECT {radius} AS eps_millidegrees, {min_samples} AS min_samples, count(DISTINCT root_id) AS hotspots,
               count(*) FILTER (role = 'core') AS core_incidents,
               count(*) FILTER (role = 'border') AS border_incidents,
               count(*) FILTER (role = 'noise') AS noise_incidents, ifnull(max(members), 0) AS largest_hotspot
        FROM (SELECT *, count(root_id) OVER (PARTITION BY root_id) AS members
              FROM ({dbscan(HOTSPOT_INCIDENTS, within_radius(str(radius / 1000)), str(min_samples))}))"""
    for radius in (5, 10, 20)
    for min_samples in (3, 5, 10)
)

CATEGORY_HOTSPOTS = f"""
SELECT grp AS category, * EXCLUDE (grp, primary_category)
FROM ({hotspot_summaries(dbscan(HOTSPOT_INCIDENTS, group="category"))})"""

_CLEAN_REPORTS = f"""(
SELECT * FROM reports
WHERE id NOT IN (SELECT report_id FROM ({VALIDATE_REPORTS}) UNION SELECT report_id FROM ({DUPLICATE_REPORTS})))"""
_CLEAN_INCIDENTS = incidents(
    f"{LOCATED} AND {lookback_condition(30)}", _CLEAN_REPORTS, f"({LATEST_ANALYSIS})"
)

CLEANED_HOTSPOTS = (
    f"SELECT * EXCLUDE (grp) FROM ({hotspot_summaries(dbscan(_CLEAN_INCIDENTS))})"
)

_VALID_COORDINATE_INCIDENTS = (
    f"SELECT * FROM ({HOTSPOT_INCIDENTS}) WHERE abs(lat) <= 90 AND abs(lng) <= 180"
)

GEODESIC_HOTSPOTS = f"""
SELECT hotspot_id, root_id, incident_count, degrees(atan2(z, sqrt(x * x + y * y))) AS center_lat,
       if(degrees(atan2(y, x)) = -180, 180, degrees(atan2(y, x))) AS center_lng, avg_severity
FROM (
    SELECT cluster AS hotspot_id, root_id, count(*) AS incident_count, avg(severity) AS avg_severity,
           sum(cos(radians(lat)) * cos(radians(lng))) AS x, sum(cos(radians(lat)) * sin(radians(lng))) AS y,
           sum(sin(radians(lat))) AS z
    FROM ({dbscan(_VALID_COORDINATE_INCIDENTS, great_circle_km("a.lat", "a.lng", "b.lat", "b.lng") + " <= 1")})
    WHERE cluster >= 0 GROUP BY ALL)"""

SEVERITY_WEIGHTED_HOTSPOTS = f"""
SELECT cluster AS hotspot_id, count(*) AS incident_count, sum(weight)::BIGINT AS total_weight,
       {exact_mean("latitude", "DECIMAL(10, 8)", 8, "weight")} AS center_lat,
       {exact_mean("longitude", "DECIMAL(11, 8)", 8, "weight")} AS center_lng
FROM ({dbscan(HOTSPOT_INCIDENTS, min_samples="15", weight="least(greatest(severity, 1), 5)")})
WHERE cluster >= 0 GROUP BY cluster"""

HOTSPOT_SUBCLUSTERS = f"""
WITH tight AS MATERIALIZED ({dbscan(HOTSPOT_INCIDENTS, within_radius("0.005"))}),
parents AS (
    SELECT DISTINCT tight.cluster AS subcluster_id, wide.cluster AS hotspot_id
    FROM tight JOIN (SELECT DISTINCT report_id, cluster FROM ({HOTSPOT_LABELS})) wide USING (report_id)
    WHERE tight.is_core)
SELECT parents.*, summary.* EXCLUDE (grp, hotspot_id)
FROM ({hotspot_summaries("FROM tight")}) summary JOIN parents ON summary.hotspot_id = subcluster_id"""
