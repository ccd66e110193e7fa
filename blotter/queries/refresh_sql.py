"""DuckDB reference SQL for the queries in `refresh`."""

from collections.abc import Sequence

from blotter.queries.common_sql import (
    LOCATED,
    RATING_COLUMNS,
    correlation_summaries,
    dbscan,
    hotspot_summaries,
    incidents,
    lookback_condition,
    spacetime_labels,
    with_eligibility,
)
from blotter.queries.ingest_sql import PARSED_MESSAGES, merged_reports_sql

_RESULT_TABLES = ("hotspot_analysis", "temporal_patterns", "crime_correlations")


def _job_inputs_sql(run_time: str, *sources: str) -> tuple[str, str, str]:
    return (
        incidents(f"{LOCATED} AND {lookback_condition(30, run_time)}", *sources),
        incidents(f"categorized AND {lookback_condition(90, run_time)}", *sources),
        incidents(
            f"categorized AND {LOCATED} AND {lookback_condition(60, run_time)}",
            *sources,
        ),
    )


def result_tables_sql(run_time: str, *sources: str) -> tuple[str, str, str]:
    hotspot_input, temporal_input, correlation_input = _job_inputs_sql(
        run_time, *sources
    )
    last_updated_column = f"TIMESTAMP '{run_time}' AS last_updated"
    slot_columns = "day_of_week, hour_of_day, category"
    return (
        f"""SELECT hotspot_id + 1 AS id, * EXCLUDE (grp), 1::DECIMAL(5, 2) AS radius_km, {last_updated_column}
            FROM ({hotspot_summaries(dbscan(hotspot_input))})""",
        f"""SELECT row_number() OVER (ORDER BY {slot_columns})::INT AS id, {slot_columns}, {RATING_COLUMNS}, {last_updated_column}
            FROM ({temporal_input}) GROUP BY {slot_columns}""",
        f"SELECT *, {last_updated_column} FROM ({correlation_summaries(spacetime_labels(with_eligibility(correlation_input)))})",
    )


def inputs_after_feeds_sql(condition: str = "true") -> tuple[str, str]:
    """Return SQL for the reports and analyses after applying the rows of both feeds that match `condition`."""
    analyses = f"""
    SELECT report_id, category, severity FROM report_analysis
    UNION ALL
    SELECT report_id, category, severity FROM ({PARSED_MESSAGES}) WHERE outcome = 'accepted' AND {condition}"""
    return f"({merged_reports_sql(condition)})", f"({analyses})"


def verdicts(hotspots: str, slots: str, clusters: str) -> str:
    """Return SQL that unions the three queries from `result_tables_sql` under a common schema."""
    return f"""
    SELECT 'hotspot_analysis' AS result_table, hotspot_id::VARCHAR AS row_key, incident_count, avg_severity,
           primary_category AS verdict FROM ({hotspots})
    UNION ALL
    SELECT 'temporal_patterns', day_of_week || ':' || hour_of_day || ':' || category, incident_count, avg_severity,
           risk_level FROM ({slots})
    UNION ALL
    SELECT 'crime_correlations', cluster_id, incident_count, avg_severity, is_likely_organized::VARCHAR
    FROM ({clusters})"""


def _states_after_runs_sql(run_times: Sequence[str]) -> str:
    """Return SQL for each table's state after each run. A run with no output rows keeps the previous state."""
    run_stats = " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, '{table}' AS result_table, nullif(count(*), 0) AS saved,
                   sum(incident_count) AS total, max(last_updated) AS stamp FROM ({result_sql})"""
        for run_no, run_time in enumerate(run_times, start=1)
        for table, result_sql in zip(_RESULT_TABLES, result_tables_sql(run_time))
    )
    return f"""
    SELECT run_no, result_table, saved IS NOT NULL AS replaced,
           ifnull(last_value(saved IGNORE NULLS) OVER runs, 0) AS row_count,
           ifnull(last_value(total IGNORE NULLS) OVER runs, 0)::BIGINT AS incident_total,
           last_value(stamp IGNORE NULLS) OVER runs AS last_updated
    FROM ({run_stats}) WINDOW runs AS (PARTITION BY result_table ORDER BY run_no)"""


HOTSPOT_ANALYSIS, TEMPORAL_PATTERNS, CRIME_CORRELATIONS = result_tables_sql(
    "2024-01-31"
)

REFRESH_ALL = " UNION ALL ".join(
    f"""SELECT '{table}' AS result_table, {job_order} AS job_order, (SELECT count(*) FROM ({input_sql})) AS loaded,
               count(*) AS saved, ifnull(sum(incident_count), 0)::BIGINT AS incident_total, count(*) > 0 AS published
        FROM ({result_sql})"""
    for job_order, table, input_sql, result_sql in zip(
        (1, 2, 3),
        _RESULT_TABLES,
        _job_inputs_sql("2024-01-31"),
        result_tables_sql("2024-01-31"),
    )
)

SCHEDULED_REFRESH = _states_after_runs_sql(
    ["2024-01-31", "2024-01-31 06:00:00", "2024-06-20"]
)

REFRESH_RESTART_AFTER_FAILURE = f"""
SELECT phase, result_table, row_count, incident_total, last_updated
FROM (SELECT *, unnest(['failed', 'restarted']) AS phase FROM ({_states_after_runs_sql(["2024-01-30 18:00:00", "2024-01-31"])}))
WHERE run_no = if(phase = 'failed' AND result_table != 'hotspot_analysis', 1, 2)"""

DATABASE_REFRESH = verdicts(HOTSPOT_ANALYSIS, TEMPORAL_PATTERNS, CRIME_CORRELATIONS)

REFRESH_FROM_INCIDENT_STORE = REFRESH_FROM_BUCKETS = DATABASE_REFRESH

REFRESH_AFTER_CHANGES = verdicts(
    *result_tables_sql("2024-02-07", *inputs_after_feeds_sql())
)
