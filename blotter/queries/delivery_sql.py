"""DuckDB SQL reference implementations of the `delivery` queries."""

from blotter.queries.common_sql import COMPLETED, LOCATED
from blotter.queries.quality_sql import LATEST_ANALYSIS
from blotter.queries.refresh_sql import result_tables_sql

_HOTSPOTS, _SLOTS, _CLUSTERS = (
    f"SELECT * FROM (FROM ({previous_sql}) UNION ALL FROM ({current_sql})) QUALIFY last_updated = max(last_updated) OVER ()"
    for previous_sql, current_sql in zip(
        result_tables_sql("2024-01-30 18:00:00"), result_tables_sql("2024-01-31")
    )
)

EXPORT_RESULTS = f"""
SELECT unnest(['parquet', 'json']) AS file_format, * FROM (
    SELECT 'hotspot_analysis' AS result_table, hotspot_id::VARCHAR AS row_key, incident_count, avg_severity,
           primary_category AS verdict, center_lat, center_lng, NULL::DECIMAL(3, 2) AS confidence_score, last_updated
    FROM ({_HOTSPOTS})
    UNION ALL
    SELECT 'temporal_patterns', day_of_week || ':' || hour_of_day || ':' || category, incident_count, avg_severity,
           risk_level, NULL, NULL, NULL, last_updated FROM ({_SLOTS})
    UNION ALL
    SELECT 'crime_correlations', cluster_id, incident_count, avg_severity, is_likely_organized::VARCHAR,
           center_lat, center_lng, confidence_score, last_updated FROM ({_CLUSTERS}))"""


def _generalization_level_sql(
    level: int, relation: str, cells_per_degree: int, period_start: str
) -> str:
    """Build SQL that adds the group key and group size at one generalization level to each row of `relation`."""
    cell_size = f"{1 / cells_per_degree:.2f}"
    return f"""
    SELECT *, count(*) OVER (PARTITION BY cell_lat, cell_lng, period_start, category) AS report_count FROM (
        SELECT latitude, longitude, day, {level} AS detail_level,
               (floor(latitude * {cells_per_degree}) * {cell_size})::DECIMAL(6, 2) AS cell_lat,
               (floor(longitude * {cells_per_degree}) * {cell_size})::DECIMAL(6, 2) AS cell_lng,
               ({period_start})::DATE AS period_start, category
        FROM {relation})"""


PUBLIC_RELEASE = f"""
WITH taken AS (
    SELECT latitude, longitude, created_at::DATE AS day, ifnull(category, 'other') AS category
    FROM reports LEFT JOIN ({LATEST_ANALYSIS}) ON report_id = id
    WHERE {COMPLETED} AND {LOCATED} AND created_at IS NOT NULL),
level_1 AS ({_generalization_level_sql(1, "taken", 100, "day")}),
level_2 AS ({_generalization_level_sql(2, "level_1 WHERE report_count < 5", 100, "day - dayofweek(day)::INT")}),
level_3 AS ({_generalization_level_sql(3, "level_2 WHERE report_count < 5", 10, "day - dayofweek(day)::INT")}),
level_4 AS ({_generalization_level_sql(4, "level_3 WHERE report_count < 5", 1, "date_trunc('month', day)")})
SELECT DISTINCT * EXCLUDE (latitude, longitude, day)
FROM (FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3 UNION ALL FROM level_4) WHERE report_count >= 5"""
