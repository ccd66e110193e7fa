"""DuckDB SQL reference implementations of the `hotspots` queries."""

from blotter.queries.common_sql import (
    CENTER_COLUMNS,
    HOTSPOT_LABELS,
    LOCATED,
    RISK_LEVEL,
    dbscan,
    hotspot_summaries,
    incidents,
    great_circle_km,
    lookback_condition,
    nearby_pairs_join,
    units,
    within_radius,
)

_CENTERS = f"SELECT cluster, {CENTER_COLUMNS} FROM labelled WHERE cluster >= 0 GROUP BY cluster"

HOTSPOT_EXTENT = f"""
WITH labelled AS MATERIALIZED ({HOTSPOT_LABELS}),
measured AS (
    SELECT *, {great_circle_km("center_lat::DOUBLE", "center_lng::DOUBLE", "lat", "lng")} AS km
    FROM labelled JOIN ({_CENTERS}) USING (cluster))
SELECT cluster AS hotspot_id, count(*) AS incident_count, count(DISTINCT (lat, lng)) AS location_count,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng, max(longitude) AS max_lng,
       max(km) AS max_km, list(km ORDER BY km)[(9 * count(*) + 9) // 10] AS p90_km,
       count(*) FILTER (km <= 1) AS within_1km
FROM measured GROUP BY cluster"""

HOTSPOT_CATEGORY_MIX = f"""
SELECT cluster AS hotspot_id, category, count(*) AS incident_count, avg(severity) AS avg_severity,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share,
       share / (sum(count(*)) OVER (PARTITION BY category) / sum(count(*)) OVER ()) AS lift,
       row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, category)::INT AS category_rank
FROM ({HOTSPOT_LABELS}) GROUP BY cluster, category QUALIFY cluster >= 0"""

HOTSPOT_WEEKLY_RISK = f"""
SELECT cluster AS hotspot_id, day_of_week, hour_of_day, count(*) AS incident_count, avg(severity) AS avg_severity,
       {RISK_LEVEL} AS risk_level,
       row_number() OVER (PARTITION BY cluster ORDER BY sum(severity) DESC, day_of_week, hour_of_day)::INT AS slot_rank
FROM ({HOTSPOT_LABELS}) WHERE cluster >= 0 GROUP BY cluster, day_of_week, hour_of_day"""

TOP_HOTSPOTS = f"""
WITH labelled AS MATERIALIZED ({HOTSPOT_LABELS})
SELECT primary_category,
       row_number() OVER (PARTITION BY primary_category ORDER BY total_severity DESC, hotspot_id)::INT AS priority,
       hotspot_id, center_lat, center_lng, incident_count, total_severity
FROM ({hotspot_summaries("FROM labelled")})
JOIN (SELECT cluster AS hotspot_id, sum(severity)::BIGINT AS total_severity FROM labelled GROUP BY ALL)
    USING (hotspot_id)
QUALIFY priority <= 10"""

NEAREST_HOTSPOT = f"""
WITH labelled AS MATERIALIZED ({HOTSPOT_LABELS}),
centers AS MATERIALIZED (
    SELECT cluster, {units("center_lat")} AS y, {units("center_lng")} AS x FROM ({_CENTERS})),
strays AS (
    SELECT DISTINCT report_id, {units("latitude")} AS y, {units("longitude")} AS x
    FROM labelled WHERE cluster < 0)
SELECT report_id, closest.cluster AS hotspot_id, sqrt(closest.squared) / 1e8 AS distance
FROM (
    SELECT report_id, (
        SELECT min({{squared: (a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x), cluster: cluster}}) FROM centers b
    ) AS closest FROM strays a)"""


def _weekly_labels_sql(first_run: str) -> str:
    run_times_sql = f"unnest(generate_series(TIMESTAMP '{first_run}', TIMESTAMP '2024-01-31', INTERVAL 7 DAY))"
    incidents_per_run_sql = f"""
    SELECT * FROM (SELECT *, {run_times_sql} AS run_time FROM ({incidents(LOCATED)}))
    WHERE created_at > run_time - INTERVAL 30 DAY AND created_at <= run_time"""
    return dbscan(incidents_per_run_sql, group="run_time")


def _sizes_and_links_ctes(first_run: str) -> str:
    return f"""
    members AS MATERIALIZED (
        SELECT run_time, cluster, report_id, count(*) AS incidents FROM ({_weekly_labels_sql(first_run)})
        WHERE cluster >= 0 GROUP BY ALL),
    sizes AS MATERIALIZED (SELECT run_time, cluster, sum(incidents)::BIGINT AS size FROM members GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT b.run_time, a.cluster AS earlier_id, b.cluster AS later_id, count(*) AS shared_reports
        FROM members a JOIN members b ON a.report_id = b.report_id AND b.run_time = a.run_time + INTERVAL 7 DAY
        GROUP BY ALL)"""


HOTSPOT_BACKFILL = f"SELECT grp AS run_time, * EXCLUDE (grp) FROM ({hotspot_summaries(_weekly_labels_sql('2024-01-03'))})"

HOTSPOT_LIFECYCLE = f"""
WITH {_sizes_and_links_ctes("2024-01-24")},
earlier AS (SELECT cluster AS earlier_id, size AS earlier_count FROM sizes WHERE run_time = '2024-01-24'),
later AS (SELECT cluster AS later_id, size AS later_count FROM sizes WHERE run_time = '2024-01-31')
SELECT earlier_id, later_id, earlier_count, later_count, shared_reports,
       CASE (count(*) OVER (PARTITION BY earlier_id) > 1, count(*) OVER (PARTITION BY later_id) > 1)
            WHEN (false, false) THEN 'continued' WHEN (false, true) THEN 'merged'
            WHEN (true, false) THEN 'split' ELSE 'regrouped' END AS change_kind
FROM links JOIN earlier USING (earlier_id) JOIN later USING (later_id)
UNION ALL SELECT earlier_id, -1, earlier_count, 0, 0, 'ended' FROM earlier ANTI JOIN links USING (earlier_id)
UNION ALL SELECT -1, later_id, 0, later_count, 0, 'new' FROM later ANTI JOIN links USING (later_id)"""

HOTSPOT_TRACKS = f"""
WITH RECURSIVE {_sizes_and_links_ctes("2024-01-03")},
mutual AS MATERIALIZED (
    SELECT * FROM links
    QUALIFY row_number() OVER (PARTITION BY run_time, earlier_id ORDER BY shared_reports DESC, later_id) = 1
        AND row_number() OVER (PARTITION BY run_time, later_id ORDER BY shared_reports DESC, earlier_id) = 1),
tracks AS (
    SELECT run_time, cluster AS hotspot_id, size AS incident_count, run_time AS track_start,
           cluster AS track_hotspot_id, 1 AS age_runs, NULL::BIGINT AS count_change
    FROM sizes ANTI JOIN mutual ON mutual.run_time = sizes.run_time AND later_id = cluster
    UNION ALL
    SELECT sizes.run_time, cluster, size, track_start, track_hotspot_id, age_runs + 1, size - incident_count
    FROM tracks JOIN mutual ON mutual.run_time = tracks.run_time + INTERVAL 7 DAY AND earlier_id = hotspot_id
    JOIN sizes ON sizes.run_time = mutual.run_time AND cluster = later_id)
SELECT * FROM tracks"""

HOTSPOT_HIT_RATE = f"""
WITH labelled AS MATERIALIZED ({dbscan(incidents(f"{LOCATED} AND {lookback_condition(30, '2024-01-24', past_run=True)}"))}),
cores AS (SELECT DISTINCT lat, lng FROM labelled WHERE is_core),
centers AS (SELECT center_lat::DOUBLE AS lat, center_lng::DOUBLE AS lng FROM ({_CENTERS})),
tests AS MATERIALIZED ({incidents(f"{LOCATED} AND {lookback_condition(7, past_run=True)}")}),
near_cores AS (SELECT report_id FROM {nearby_pairs_join("tests", "cores")} WHERE {within_radius()}),
in_circles AS (
    SELECT report_id FROM {nearby_pairs_join("tests", "centers")} WHERE {great_circle_km("a.lat", "a.lng", "b.lat", "b.lng")} <= 1)
SELECT category, count(*) AS test_incidents, count(*) FILTER (report_id IN (FROM near_cores)) AS hits,
       count(*) FILTER (report_id IN (FROM in_circles)) AS circle_hits, hits / test_incidents AS hit_rate
FROM tests GROUP BY category"""
