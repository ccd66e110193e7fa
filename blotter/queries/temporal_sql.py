"""DuckDB reference SQL for the queries in `temporal`."""

from blotter.queries.common_sql import (
    CELL_COLUMNS,
    COMPLETED,
    LOCATED,
    RATING_COLUMNS,
    TEMPORAL_INCIDENTS,
    incidents,
    lookback_condition,
)

_SLOT_COLUMNS = "day_of_week, hour_of_day, category"

TEMPORAL_BACKFILL = f"""
SELECT run_id, {_SLOT_COLUMNS}, {RATING_COLUMNS}
FROM ({incidents("categorized")})
JOIN refresh_runs ON created_at > started_at - INTERVAL 90 DAY AND created_at <= started_at
GROUP BY run_id, {_SLOT_COLUMNS}"""


def _rated_slots_sql(run_time: str) -> str:
    incidents_sql = incidents(
        f"categorized AND {lookback_condition(90, run_time, past_run=True)}"
    )
    return f"SELECT {_SLOT_COLUMNS}, {RATING_COLUMNS} FROM ({incidents_sql}) GROUP BY {_SLOT_COLUMNS}"


_RISK_RANK = "ifnull(list_position(['low', 'medium', 'high', 'critical'], {}), 0)"

TEMPORAL_SNAPSHOT_MERGE = f"""
WITH stored AS ({_rated_slots_sql("2024-01-24")}),
computed AS ({_rated_slots_sql("2024-01-31")}),
merged AS (FROM computed UNION ALL FROM stored WHERE NOT EXISTS (FROM computed))
SELECT {_SLOT_COLUMNS}, a.incident_count AS old_count, b.incident_count AS new_count,
       a.risk_level AS old_risk, b.risk_level AS new_risk,
       CASE WHEN old_count IS NULL THEN 'insert' WHEN new_count IS NULL THEN 'delete'
            WHEN old_count = new_count AND old_risk = new_risk AND a.avg_severity = b.avg_severity THEN 'none'
            ELSE 'update' END AS action,
       {_RISK_RANK.format("new_risk")} > {_RISK_RANK.format("old_risk")} AS escalated
FROM stored a FULL JOIN merged b USING ({_SLOT_COLUMNS})"""

TEMPORAL_ROLLUP = f"""
SELECT {_SLOT_COLUMNS}, count(*) AS incident_count, count(DISTINCT report_id) AS report_count,
       avg(severity) AS avg_severity, max(severity) AS max_severity
FROM ({TEMPORAL_INCIDENTS}) GROUP BY CUBE ({_SLOT_COLUMNS}) HAVING count(*) > 0"""

HIGH_RISK_WINDOWS = f"""
WITH RECURSIVE
risky AS MATERIALIZED (
    SELECT category, day_of_week * 24 + hour_of_day AS slot, count(*) AS incidents, sum(severity) AS harm
    FROM ({TEMPORAL_INCIDENTS}) GROUP BY ALL HAVING count(*) >= 3 AND avg(severity) >= 3),
runs AS (
    SELECT category, slot AS first_slot, slot FROM risky a
    WHERE NOT EXISTS (FROM risky b WHERE b.category = a.category AND (b.slot + 1) % 168 = a.slot)
       OR slot = 0 AND (SELECT count(*) FROM risky b WHERE b.category = a.category) = 168
    UNION
    SELECT category, first_slot, risky.slot FROM runs JOIN risky USING (category)
    WHERE risky.slot = (runs.slot + 1) % 168)
SELECT category, first_slot // 24 AS start_day, first_slot % 24 AS start_hour, count(*)::INT AS hours,
       (count(*) FILTER (harm >= 4 * incidents))::INT AS critical_hours, sum(incidents)::BIGINT AS incident_count,
       sum(harm) / sum(incidents) AS avg_severity
FROM runs JOIN risky USING (category, slot) GROUP BY category, first_slot"""

REGIONAL_TEMPORAL_PATTERNS = f"""
SELECT floor(latitude)::INT AS region_lat, floor(longitude)::INT AS region_lng, {_SLOT_COLUMNS}, {RATING_COLUMNS}
FROM ({TEMPORAL_INCIDENTS}) WHERE {LOCATED} GROUP BY region_lat, region_lng, {_SLOT_COLUMNS}"""

DAILY_CATEGORY_TREND = f"""
WITH dated AS (SELECT category, severity, created_at::DATE AS day FROM ({incidents("categorized")})),
calendar AS (
    SELECT category, DATE '2023-11-02' + unnest(range(90))::INT AS incident_date
    FROM (SELECT DISTINCT category FROM dated WHERE day BETWEEN '2023-11-02' AND '2024-01-30'))
SELECT category, incident_date, count(*) FILTER (day = incident_date) AS incident_count,
       avg(severity) FILTER (day = incident_date) AS avg_severity,
       count(*) FILTER (incident_date - day BETWEEN 0 AND 6) AS week_count,
       count(*) FILTER (incident_date - day BETWEEN 7 AND 13) AS previous_week_count,
       week_count / nullif(previous_week_count, 0) AS week_ratio
FROM calendar JOIN dated USING (category) GROUP BY category, incident_date"""

CELL_SPIKES = f"""
WITH daily AS (
    SELECT {CELL_COLUMNS}, created_at::DATE AS day, count(*) AS reports FROM reports
    WHERE {COMPLETED} AND {LOCATED} GROUP BY ALL),
compared AS (
    SELECT a.cell_y, a.cell_x, a.day AS spike_date, a.reports AS report_count, ifnull(sum(b.reports), 0) AS total,
           28 * ifnull(sum(b.reports * b.reports), 0) - total * total AS spread
    FROM daily a
    LEFT JOIN daily b ON a.cell_y = b.cell_y AND a.cell_x = b.cell_x AND b.day BETWEEN a.day - 28 AND a.day - 1
    WHERE a.day BETWEEN '2023-11-02' AND '2024-01-30' AND a.reports >= 3 GROUP BY 1, 2, 3, 4)
SELECT cell_y, cell_x, spike_date, report_count, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM compared
WHERE 28 * report_count > total AND (28 * report_count - total) * (28 * report_count - total) > 9 * spread"""
