"""DuckDB reference SQL for the queries in `quality`."""

from blotter.queries.common_sql import (
    COMPLETED,
    LOCATED,
    incidents,
    lookback_condition,
    seconds_between,
    with_eligibility,
)

VALIDATE_REPORTS = f"""
SELECT report_id, rule FROM (
    UNPIVOT (
        SELECT id AS report_id,
               latitude IS NULL AND longitude IS NULL AS no_location,
               (latitude IS NULL) != (longitude IS NULL) AS half_location,
               abs(latitude) > 90 OR abs(longitude) > 180 AS out_of_range,
               latitude = 0 AND longitude = 0 AS zero_location,
               created_at IS NULL AS no_time,
               created_at > TIMESTAMP '2024-01-31' AS future_time,
               ifnull(report_status, '') = '' AS no_status,
               NOT {COMPLETED} AND regexp_full_match(report_status, '(?i) *completed? *') AS status_spelling
        FROM reports
    ) ON COLUMNS(* EXCLUDE (report_id)) INTO NAME rule VALUE broken
) WHERE broken"""

VALIDATE_ANALYSES = f"""
SELECT * FROM (
    SELECT report_id, count(*) AS analysis_rows,
           count(*) - count(DISTINCT (category, severity, analyzed_at)) AS repeated_rows,
           count(DISTINCT category) AS distinct_categories, count(*) - count(category) AS null_category_rows,
           count(*) FILTER (severity IS NULL OR severity NOT BETWEEN 1 AND 5) AS bad_severity_rows,
           report_id NOT IN (SELECT id FROM reports) AS is_orphan
    FROM report_analysis GROUP BY report_id
    UNION ALL
    SELECT id, 0, 0, 0, 0, 0, false FROM reports WHERE {COMPLETED} AND id NOT IN (SELECT report_id FROM report_analysis)
) WHERE analysis_rows != 1 OR null_category_rows + bad_severity_rows > 0 OR is_orphan"""

LATEST_ANALYSIS = """
SELECT *, count(*) OVER (PARTITION BY report_id) - 1 AS superseded_rows FROM report_analysis
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY analyzed_at DESC NULLS LAST, severity DESC NULLS LAST, category NULLS LAST) = 1"""

DUPLICATE_REPORTS = f"""
WITH marked AS (
    SELECT *, ifnull(created_at > lag(created_at) OVER copies + INTERVAL 10 MINUTE, true) AS starts_run
    FROM reports WHERE {LOCATED} AND created_at IS NOT NULL AND description != ''
    WINDOW copies AS (PARTITION BY latitude, longitude, description ORDER BY created_at, id)),
traced AS (
    SELECT *, last_value(if(starts_run, id, NULL) IGNORE NULLS) OVER copies AS original_id,
           last_value(if(starts_run, created_at, NULL) IGNORE NULLS) OVER copies AS original_at
    FROM marked WINDOW copies AS (PARTITION BY latitude, longitude, description ORDER BY created_at, id))
SELECT id AS report_id, original_id, {seconds_between("original_at", "created_at")} AS seconds_after
FROM traced WHERE NOT starts_run"""

SWAPPED_COORDINATES = """
SELECT * FROM (
    SELECT id AS report_id, latitude, longitude,
           count(*) OVER (PARTITION BY floor(latitude), floor(longitude)) AS region_reports, swapped_region_reports
    FROM reports
    JOIN (SELECT floor(latitude) AS y, floor(longitude) AS x, count(*) AS swapped_region_reports
          FROM reports GROUP BY ALL) ON y = floor(longitude) AND x = floor(latitude)
) WHERE swapped_region_reports >= 20 * region_reports"""

JOB_INPUT_FUNNEL = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, (SELECT count(*) FROM reports) AS all_reports,
               (SELECT count(*) FROM reports WHERE {COMPLETED}) AS completed,
               (SELECT count(*) FROM reports WHERE {COMPLETED} AND {lookback_condition(days)}) AS recent,
               count(DISTINCT report_id) AS located, count(*) AS joined, count(*) FILTER ({category_filter}) AS categorized,
               (SELECT count(*) FROM ({with_eligibility(incidents(f"{lookback_condition(days)} AND {location_filter} AND {category_filter}"))})
                WHERE {eligibility_filter}) AS usable
        FROM ({incidents(f"{lookback_condition(days)} AND {location_filter}")})"""
    for job, days, location_filter, category_filter, eligibility_filter in (
        ("hotspot_analysis", 30, LOCATED, "true", "true"),
        ("temporal_patterns", 90, "true", "categorized", "true"),
        ("crime_correlations", 60, LOCATED, "categorized", "eligible"),
    )
)

LATE_ARRIVAL_AUDIT = f"""
SELECT refresh_time, count(*) AS new_reports,
       count(*) FILTER (created_at < refresh_time - INTERVAL 6 HOUR) AS late_reports,
       count(*) FILTER (created_at <= refresh_time - INTERVAL 30 DAY) AS past_30_days,
       count(*) FILTER (created_at <= refresh_time - INTERVAL 60 DAY) AS past_60_days,
       count(*) FILTER (created_at <= refresh_time - INTERVAL 90 DAY) AS past_90_days
FROM (
    SELECT created_at, time_bucket(INTERVAL 6 HOUR, received_at) + INTERVAL 6 HOUR AS refresh_time
    FROM report_changes
    WHERE change_type != 'delete' AND {COMPLETED} AND created_at IS NOT NULL
      AND report_id NOT IN (SELECT id FROM reports)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at, change_id) = 1
) GROUP BY refresh_time"""
