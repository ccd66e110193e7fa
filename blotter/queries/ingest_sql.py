"""DuckDB SQL reference implementations of the `ingest` queries."""

from blotter.queries.common_sql import incidents, lookback_condition

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_FIELD_NAMES = (
    "id",
    "latitude",
    "longitude",
    "created_at",
    "report_status",
    "updated_at",
)
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS {name}"""
    for name in _CSV_FIELD_NAMES
)
_INVALID_TIMESTAMP_CONDITION = " OR ".join(
    f"""NOT regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') OR {name} LIKE '0000%'
        OR {name} IS NOT NULL AND try_cast({name} AS TIMESTAMP) IS NULL"""
    for name in ("created_at", "updated_at")
)

LOAD_REPORT_EXPORT = rf"""
WITH split AS (
    SELECT *, regexp_full_match(line_text, '{",".join([_CSV_FIELD_PATTERN] * 6)}') AS well_formed,
           regexp_extract(line_text, '^{",".join([_CSV_FIELD_PATTERN] * 6)}$', {list(_CSV_FIELD_NAMES)}) AS raw
    FROM report_export_lines),
judged AS (
    SELECT *, CASE WHEN line_text = '{",".join(_CSV_FIELD_NAMES)}' THEN 'header'
                   WHEN NOT well_formed THEN 'bad_shape'
                   WHEN id IS NULL OR NOT regexp_full_match(id, '\d{{1,18}}') THEN 'bad_id'
                   WHEN NOT regexp_full_match(latitude, '-?\d{{1,2}}(\.\d{{1,8}})?')
                     OR NOT regexp_full_match(longitude, '-?\d{{1,3}}(\.\d{{1,8}})?') THEN 'bad_coordinate'
                   WHEN {_INVALID_TIMESTAMP_CONDITION} THEN 'bad_time'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT line_id, line_text, well_formed, {_UNQUOTED_FIELDS} FROM split)),
loaded AS MATERIALIZED (SELECT * EXCLUDE (outcome) FROM judged WHERE outcome = 'loaded')
SELECT line_id, outcome, id::BIGINT AS id, latitude::DECIMAL(10, 8) AS latitude,
       longitude::DECIMAL(11, 8) AS longitude, created_at::TIMESTAMP AS created_at, report_status,
       updated_at::TIMESTAMP AS updated_at
FROM (SELECT line_id, outcome FROM judged) LEFT JOIN loaded USING (line_id)"""

UPSERT_REPORT_EXPORT = f"""
WITH candidates AS (
    SELECT * FROM ({LOAD_REPORT_EXPORT}) WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1),
winners AS (
    SELECT c.id, c.latitude, c.longitude, c.created_at, c.report_status, c.updated_at, r.description,
           if(r.id IS NULL, 'inserted', 'updated') AS action
    FROM candidates c LEFT JOIN reports r ON r.id = c.id
    WHERE r.id IS NULL OR c.updated_at > ifnull(r.updated_at, '-infinity'))
SELECT * FROM winners UNION ALL SELECT *, 'kept' FROM reports WHERE id NOT IN (SELECT id FROM winners)"""

_LATEST_CHANGE_FILTER = (
    "QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY change_id DESC) = 1"
)

LATEST_CHANGES = f"SELECT * FROM report_changes {_LATEST_CHANGE_FILTER}"


def merged_reports_sql(condition: str = "true") -> str:
    """Build SQL that returns `reports` after applying the changes that match `condition`."""
    return f"""
    SELECT *, 'kept' AS action FROM reports WHERE id NOT IN (SELECT report_id FROM report_changes WHERE {condition})
    UNION ALL
    SELECT c.report_id, c.latitude, c.longitude, c.created_at, c.report_status, c.changed_at, r.description,
           if(r.id IS NULL, 'inserted', 'updated')
    FROM (SELECT * FROM report_changes WHERE {condition} {_LATEST_CHANGE_FILTER}) c LEFT JOIN reports r ON r.id = c.report_id
    WHERE change_type != 'delete'"""


MERGE_REPORT_CHANGES = merged_reports_sql()

REPORT_VERSION_HISTORY = """
WITH entries AS (
    SELECT id AS report_id, NULL AS change_id, 'stored' AS change_type, latitude, longitude, created_at,
           report_status, updated_at AS valid_from
    FROM reports
    UNION
    SELECT report_id, change_id, change_type, latitude, longitude, created_at, report_status, changed_at
    FROM report_changes),
ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY report_id ORDER BY change_id NULLS FIRST) AS valid_to FROM entries)
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY change_id NULLS FIRST)::INT AS version_no,
       latitude, longitude, created_at, report_status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended WHERE change_type != 'delete'"""

REPORTS_AS_OF = """
WITH latest AS (
    FROM report_changes WHERE changed_at <= '2024-02-03 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY change_id DESC) = 1)
SELECT id, latitude, longitude, created_at, report_status, updated_at,
       ifnull(updated_at <= '2024-02-03 12:00:00', true) AS is_known
FROM reports ANTI JOIN latest ON id = report_id
WHERE NOT ifnull(created_at > '2024-02-03 12:00:00' AND created_at <= updated_at, false)
UNION ALL
SELECT report_id, latitude, longitude, created_at, report_status, changed_at, true
FROM latest WHERE change_type != 'delete'"""

_INCIDENT_STORE_COLUMNS = """
report_id, created_at::DATE AS incident_date, created_at, day_of_week, hour_of_day, lat AS latitude,
lng AS longitude, category, categorized, severity"""


def _incident_store_sql(run_time: str, *sources: str) -> str:
    return f"SELECT {_INCIDENT_STORE_COLUMNS} FROM ({incidents(lookback_condition(90, run_time), *sources)})"


def _changes_by_date_sql(before_sql: str, after_sql: str) -> str:
    return f"""
    WITH earlier AS ({before_sql}), later AS ({after_sql}),
    tagged AS (
        SELECT *, 'before' AS tag FROM earlier
        UNION ALL SELECT *, 'after' FROM later
        UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
        UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later))
    SELECT incident_date, count(*) FILTER (tag = 'before') AS rows_before,
           count(*) FILTER (tag = 'after') AS rows_after,
           count(*) FILTER (tag = 'after' AND categorized) AS categorized_rows,
           ifnull(sum(severity) FILTER (tag = 'after'), 0)::BIGINT AS severity_total,
           count(*) FILTER (tag = 'added') AS rows_added, count(*) FILTER (tag = 'removed') AS rows_removed,
           CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'dropped'
                WHEN rows_added + rows_removed > 0 THEN 'rewritten' ELSE 'untouched' END AS action
    FROM tagged GROUP BY incident_date"""


def _incident_store_as_of_sql(as_of: str) -> str:
    timestamp_columns = (("reports", "updated_at"), ("report_analysis", "analyzed_at"))
    return _incident_store_sql(
        as_of,
        *(
            f"(FROM {table} WHERE {column} <= TIMESTAMP '{as_of}')"
            for table, column in timestamp_columns
        ),
    )


INCIDENT_STORE = _incident_store_sql("2024-01-31")

INCIDENT_STORE_UPKEEP = f"""
SELECT * EXCLUDE (categorized_rows, severity_total)
FROM ({_changes_by_date_sql(INCIDENT_STORE, _incident_store_sql("2024-02-07", f"({MERGE_REPORT_CHANGES})"))})"""

INCREMENTAL_INCIDENT_LOAD = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{load_time}' AS load_time, * EXCLUDE (rows_before) FROM ({_changes_by_date_sql(before_sql, after_sql)})"
    for load_time, before_sql, after_sql in (
        (
            "2024-01-29",
            f"{INCIDENT_STORE} WHERE false",
            _incident_store_as_of_sql("2024-01-29"),
        ),
        (
            "2024-01-30",
            _incident_store_as_of_sql("2024-01-29"),
            _incident_store_as_of_sql("2024-01-30"),
        ),
        ("2024-01-31", _incident_store_as_of_sql("2024-01-30"), INCIDENT_STORE),
    )
)

PARSED_MESSAGES = r"""
WITH documents AS MATERIALIZED (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS document FROM analysis_messages),
members AS (
    SELECT *, json_type(document, '$.category') AS category_type, document ->> '$.category' AS category_text,
           json_type(document, '$.severity') AS severity_type,
           try_cast(document ->> '$.severity' AS INT) AS severity_number
    FROM documents)
SELECT message_id, report_id, received_at,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN category_type NOT IN ('NULL', 'VARCHAR') THEN 'bad_category'
            WHEN severity_type != 'NULL' AND (severity_type NOT LIKE '%BIGINT' OR severity_number IS NULL)
                THEN 'bad_severity'
            ELSE 'accepted' END AS outcome,
       if(outcome = 'accepted', category_text, NULL) AS category,
       if(outcome = 'accepted', severity_number, NULL) AS severity
FROM members"""
