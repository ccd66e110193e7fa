"""Shared SQL fragments for the DuckDB reference queries.

They favor readability over performance: one row per incident, explicit neighbor pairs, and recursive CTEs for
reachability.
"""

COMPLETED = "report_status IN ('complete', 'completed')"
LOCATED = "latitude IS NOT NULL AND longitude IS NOT NULL"
CELL_COLUMNS = (
    "floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x"
)

RISK_LEVEL = """
    CASE WHEN count(*) >= 3 AND avg(severity) >= 4 THEN 'critical'
         WHEN count(*) >= 3 AND avg(severity) >= 3 THEN 'high'
         WHEN count(*) >= 5 OR avg(severity) >= 2 THEN 'medium'
         ELSE 'low' END"""


def lookback_condition(
    days: int, run_time: str = "2024-01-31", *, past_run: bool = False
) -> str:
    """Build the `created_at` predicate for a run's lookback window. `past_run` adds `run_time` as an upper bound."""
    upper_bound = f" AND created_at <= TIMESTAMP '{run_time}'" if past_run else ""
    return f"created_at > TIMESTAMP '{run_time}' - INTERVAL {days} DAY{upper_bound}"


def incidents(
    condition: str, reports: str = "reports", analysis: str = "report_analysis"
) -> str:
    """Build a query that returns one row per incident matching `condition`."""
    return f"""
    SELECT * FROM (
        SELECT id AS report_id, latitude, longitude, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng, created_at,
               dayofweek(created_at)::INT AS day_of_week, hour(created_at)::INT AS hour_of_day,
               ifnull(assessed.category, 'other') AS category, assessed.category IS NOT NULL AS categorized,
               ifnull(severity, 1) AS severity
        FROM {reports} LEFT JOIN {analysis} AS assessed ON report_id = id
        WHERE {COMPLETED}
    ) WHERE {condition}"""


def units(value: str, scale: int = 8) -> str:
    """Convert a decimal to its unscaled integer value, `value * 10**scale`."""
    return f"(({value})::DECIMAL(28, {scale}) * {10**scale})::HUGEINT"


def exact_mean(value: str, data_type: str, scale: int, weight: str = "1") -> str:
    """Build an aggregate expression for the mean, rounded half away from zero using integer arithmetic."""
    total = f"sum({units(value, scale)} * {weight})"
    count = f"sum({weight})"
    rounded = f"sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count}))"
    return f"(({rounded})::DECIMAL(20, 0) * {10**-scale:.{scale}f})::{data_type}"


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the seconds from `start` to `end`, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start}))::DECIMAL(20, 0) * 0.000001)::BIGINT"


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Build an expression for the haversine distance in kilometers."""
    return f"""2 * 6371 * asin(sqrt(abs(
        sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lng_b} - {lng_a}) / 2) ** 2)))"""


def nearby_pairs_join(left: str, right: str) -> str:
    """Build a FROM clause of candidate pairs `a`, `b`: a superset of those less than 0.1 degrees apart in latitude."""
    return f"""
    (SELECT *, floor(lat * 10) + unnest([-1, 0, 1]) AS band FROM {left}) a
    JOIN {right} b ON a.band = floor(b.lat * 10)"""


SQUARED_DISTANCE = (
    "((a.lat - b.lat) * (a.lat - b.lat) + (a.lng - b.lng) * (a.lng - b.lng))"
)


def within_radius(radius: str = "0.01") -> str:
    """Build a predicate that checks whether the Euclidean distance between `a` and `b` is at most `radius`."""
    return f"{SQUARED_DISTANCE} <= ({radius})::DOUBLE * ({radius})::DOUBLE"


def dbscan(
    rows: str,
    neighbor_condition: str = within_radius(),
    min_samples: str = "5",
    group: str = "0",
    weight: str = "1",
    position: str = "lat, lng",
) -> str:
    """Label `rows` with `neighbor_count`, `is_core`, `root_id`, `contested`, `role` and `cluster` (-1 for noise)."""
    return f"""
    WITH RECURSIVE
    grouped AS MATERIALIZED (SELECT *, {group} AS grp, {weight} AS weight FROM ({rows})),
    points AS MATERIALIZED (
        SELECT grp, {position}, min(report_id) AS point, sum(weight) AS mass FROM grouped GROUP BY ALL),
    pairs AS MATERIALIZED (
        SELECT a.grp, a.point, b.point AS other, b.mass FROM {nearby_pairs_join("points", "points")} AND a.grp = b.grp
        WHERE {neighbor_condition}),
    counts AS MATERIALIZED (
        SELECT grp, point, sum(mass)::BIGINT AS neighbor_count, sum(mass) >= {min_samples} AS is_core
        FROM pairs GROUP BY grp, point),
    to_cores AS MATERIALIZED (
        SELECT pairs.* FROM pairs JOIN counts ON pairs.grp = counts.grp AND other = counts.point WHERE is_core),
    edges AS MATERIALIZED (SELECT grp, point, other FROM to_cores JOIN counts USING (grp, point) WHERE is_core),
    reached AS (
        SELECT grp, point, point AS root FROM edges GROUP BY grp, point HAVING min(other) = point
        UNION SELECT grp, other, root FROM reached JOIN edges USING (grp, point)),
    roots AS (SELECT grp, point AS other, min(root) AS root FROM reached GROUP BY ALL),
    assigned AS MATERIALIZED (
        SELECT grp, point, min(root) AS root_id, min(root) < max(root) AS is_contested
        FROM to_cores JOIN roots USING (grp, other) GROUP BY ALL),
    numbers AS (
        SELECT grp, root_id, row_number() OVER (PARTITION BY grp ORDER BY root_id) - 1 AS number
        FROM (SELECT DISTINCT grp, root_id FROM assigned)),
    labels AS MATERIALIZED (
        SELECT * FROM points JOIN counts USING (grp, point)
        LEFT JOIN assigned USING (grp, point) LEFT JOIN numbers USING (grp, root_id))
    SELECT grouped.*, neighbor_count, is_core, root_id, ifnull(is_contested, false) AS contested,
           CASE WHEN is_core THEN 'core' WHEN root_id IS NULL THEN 'noise' ELSE 'border' END AS role,
           ifnull(number, -1)::INT AS cluster
    FROM grouped LEFT JOIN labels USING (grp, {position})"""


CENTER_COLUMNS = f"""
    {exact_mean("latitude", "DECIMAL(10, 8)", 8)} AS center_lat,
    {exact_mean("longitude", "DECIMAL(11, 8)", 8)} AS center_lng"""
AVG_SEVERITY = f"{exact_mean('severity', 'DECIMAL(5, 2)', 2)} AS avg_severity"
RATING_COLUMNS = (
    f"count(*)::INT AS incident_count, {AVG_SEVERITY}, {RISK_LEVEL} AS risk_level"
)
SPAN_DAYS = (
    "((epoch_us(max(created_at)) - epoch_us(min(created_at))) // 86400000000)::INT"
)
IS_ORGANIZED = f"count(*) >= 4 AND {SPAN_DAYS} <= 45 AND avg(severity) >= 2.5"

HOTSPOT_INCIDENTS = incidents(f"{LOCATED} AND {lookback_condition(30)}")
TEMPORAL_INCIDENTS = incidents(f"categorized AND {lookback_condition(90)}")
CORRELATION_INCIDENTS = incidents(
    f"categorized AND {LOCATED} AND {lookback_condition(60)}"
)
HOTSPOT_LABELS = dbscan(HOTSPOT_INCIDENTS)


def hotspot_summaries(labeled_rows: str) -> str:
    """Aggregate `dbscan` output to one row per `grp` and `hotspot_id`."""
    return f"""
    SELECT grp, cluster AS hotspot_id, {CENTER_COLUMNS}, count(*)::INT AS incident_count, {AVG_SEVERITY},
           max(severity) AS max_severity, first(category ORDER BY frequency DESC, category) AS primary_category
    FROM (SELECT *, count(*) OVER (PARTITION BY grp, cluster, category) AS frequency FROM ({labeled_rows}))
    WHERE cluster >= 0 GROUP BY grp, cluster"""


_FEATURES = ("f_lat", "f_lng", "f_day", "f_hour")
_SQUARED_FEATURE_DISTANCE = " + ".join(
    f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in _FEATURES
)
NEAR_IN_SPACETIME = f"{_SQUARED_FEATURE_DISTANCE} <= 0.05::DOUBLE * 0.05::DOUBLE"


def with_spacetime_features(rows: str) -> str:
    """Add weighted location and time-of-week features to `rows`."""
    return f"""
    SELECT *, lat * 0.7::DOUBLE AS f_lat, lng * 0.7::DOUBLE AS f_lng,
           day_of_week / 7 * 0.3::DOUBLE AS f_day, hour_of_day / 24 * 0.3::DOUBLE AS f_hour
    FROM ({rows})"""


def spacetime_labels(rows: str) -> str:
    """Apply `dbscan` per category to the features from `with_spacetime_features`."""
    return dbscan(
        with_spacetime_features(rows),
        NEAR_IN_SPACETIME,
        "3",
        "category",
        position=", ".join(("lat", *_FEATURES)),
    )


def with_eligibility(rows: str) -> str:
    """Add an `eligible` flag to `rows`: whether there are enough incidents to cluster, overall and in the category."""
    return f"""
    SELECT *, count(*) OVER () >= 10 AND count(*) OVER (PARTITION BY category) >= 5 AS eligible FROM ({rows})"""


def correlation_summaries(labeled_rows: str) -> str:
    """Aggregate the eligible rows of `spacetime_labels` to one row per cluster."""
    score = f"""count(*) / 10 * 0.4::DOUBLE + (1 - {SPAN_DAYS} / 60) * 0.3::DOUBLE
        + sum(severity)::DOUBLE / count(*) / 5 * 0.3::DOUBLE"""
    return f"""
    SELECT row_number() OVER (ORDER BY category, cluster)::INT AS id, category || '_' || cluster AS cluster_id,
           category, count(*)::INT AS incident_count, {CENTER_COLUMNS}, {AVG_SEVERITY}, {SPAN_DAYS} AS time_span_days,
           first(day_of_week ORDER BY on_day DESC, day_of_week) AS most_common_day,
           first(hour_of_day ORDER BY at_hour DESC, hour_of_day) AS most_common_hour,
           {IS_ORGANIZED} AS is_likely_organized, least({score}, 1)::VARCHAR::DECIMAL(3, 2) AS confidence_score
    FROM (SELECT *, count(*) OVER (PARTITION BY category, cluster, day_of_week) AS on_day,
                 count(*) OVER (PARTITION BY category, cluster, hour_of_day) AS at_hour FROM ({labeled_rows}))
    WHERE eligible AND cluster >= 0 GROUP BY category, cluster"""


CORRELATION_LABELS = spacetime_labels(with_eligibility(CORRELATION_INCIDENTS))
