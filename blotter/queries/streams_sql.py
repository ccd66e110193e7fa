"""DuckDB reference SQL for the results of the queries in `streams` once all input is processed."""

from blotter.queries.common_sql import (
    CELL_COLUMNS,
    COMPLETED,
    HOTSPOT_LABELS,
    LOCATED,
    dbscan,
    hotspot_summaries,
    incidents,
    lookback_condition,
    nearby_pairs_join,
    seconds_between,
    within_radius,
)
from blotter.queries.ingest_sql import (
    LATEST_CHANGES,
    MERGE_REPORT_CHANGES,
    PARSED_MESSAGES,
)
from blotter.queries.refresh_sql import (
    DATABASE_REFRESH,
    TEMPORAL_PATTERNS,
    inputs_after_feeds_sql,
    result_tables_sql,
    verdicts,
)

REFRESH_FROM_STREAM = DATABASE_REFRESH

_TRIGGER_TIMES = ["2024-02-03 00:00:00", "2024-02-07 00:00:00", "2024-02-07 06:00:00"]
_RESULTS_BY_TRIGGER = " UNION ALL ".join(
    f"""SELECT *, TIMESTAMP '{trigger_time}' AS last_updated
        FROM ({verdicts(*result_tables_sql(trigger_time, *inputs_after_feeds_sql(f"received_at <= TIMESTAMP '{trigger_time}'")))})"""
    for trigger_time in _TRIGGER_TIMES
)

LIVE_REFRESH = f"""
SELECT * FROM (SELECT unnest({_TRIGGER_TIMES})::TIMESTAMP AS run_time) JOIN ({_RESULTS_BY_TRIGGER}) ON last_updated <= run_time
QUALIFY last_updated = max(last_updated) OVER (PARTITION BY run_time, result_table)"""

STREAM_CORRELATION_UPKEEP = f"""
SELECT * EXCLUDE (id, last_updated) FROM ({result_tables_sql("2024-02-07", *inputs_after_feeds_sql())[2]})"""

STREAM_ANALYSIS_INGEST = PARSED_MESSAGES

STREAM_REPORT_UPSERT = f"""
SELECT report_id, change_id AS last_change_id, change_type = 'delete' AS is_deleted,
       if(is_deleted, NULL, latitude) AS latitude, if(is_deleted, NULL, longitude) AS longitude,
       if(is_deleted, NULL, created_at) AS created_at, if(is_deleted, NULL, report_status) AS report_status,
       changed_at AS updated_at
FROM ({LATEST_CHANGES})"""

STREAM_REPORT_ANALYSIS_JOIN = f"""
SELECT DISTINCT change_id, message_id, c.report_id, {seconds_between("changed_at", "m.received_at")} AS wait_seconds
FROM report_changes c
LEFT JOIN analysis_messages m
    ON m.report_id = c.report_id
   AND m.received_at BETWEEN changed_at - INTERVAL 1 MINUTE AND changed_at + INTERVAL 6 HOUR
WHERE change_type = 'insert'"""

STREAM_TEMPORAL_PATTERNS = (
    f"SELECT * EXCLUDE (id, last_updated) FROM ({TEMPORAL_PATTERNS})"
)

_CHANGED_INCIDENTS = incidents(
    f"{LOCATED} AND {lookback_condition(30, '2024-02-07')}", f"({MERGE_REPORT_CHANGES})"
)

STREAM_HOTSPOT_UPKEEP = (
    f"SELECT * EXCLUDE (grp) FROM ({hotspot_summaries(dbscan(_CHANGED_INCIDENTS))})"
)

STREAM_HOTSPOT_ALERTS = f"""
WITH labelled AS MATERIALIZED ({HOTSPOT_LABELS}),
cores AS (SELECT DISTINCT lat, lng, cluster FROM labelled WHERE is_core),
placed AS (
    SELECT *, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng FROM report_changes
    WHERE change_type != 'delete' AND {COMPLETED} AND {LOCATED})
SELECT alerts.*, primary_category
FROM (SELECT change_id, report_id, changed_at, min(cluster) AS hotspot_id
      FROM {nearby_pairs_join("placed", "cores")} WHERE {within_radius()} GROUP BY ALL) alerts
JOIN ({hotspot_summaries("FROM labelled")}) USING (hotspot_id)"""

_REPORTS_WITH_CELLS = f"SELECT {CELL_COLUMNS}, created_at FROM reports WHERE {COMPLETED} AND {LOCATED} AND created_at IS NOT NULL"

STREAM_CELL_WINDOWS = f"""
SELECT window_start, cell_y, cell_x, count(*) AS report_count, max(created_at) AS last_at
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM ({_REPORTS_WITH_CELLS}))
GROUP BY ALL HAVING count(*) >= 5"""

STREAM_CELL_BURSTS = f"""
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY cell_y, cell_x ORDER BY created_at) + INTERVAL 1 HOUR
              AS starts_burst
    FROM ({_REPORTS_WITH_CELLS})),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY cell_y, cell_x ORDER BY created_at) AS burst
    FROM marked)
SELECT cell_y, cell_x, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS report_count
FROM numbered GROUP BY cell_y, cell_x, burst HAVING count(*) >= 3"""
