"""DuckDB SQL reference implementations of the `maps` queries."""

from blotter.queries.common_sql import (
    CELL_COLUMNS,
    COMPLETED,
    HOTSPOT_INCIDENTS,
    LOCATED,
    lookback_condition,
    units,
)

HEATMAP_TILES = f"""
WITH tiled AS (
    SELECT *, ({units("longitude + 180")} * (1 << zoom) // 36000000000)::INT AS tile_x,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * (1 << zoom))::INT AS tile_y
    FROM (SELECT *, unnest([6, 10, 14]) AS zoom FROM ({HOTSPOT_INCIDENTS}))
    WHERE abs(latitude) <= 85 AND longitude >= -180 AND longitude < 180)
SELECT zoom, tile_x, tile_y, count(*) AS incident_count, avg(severity) AS avg_severity,
       first(category ORDER BY frequency DESC, category) AS primary_category
FROM (SELECT *, count(*) OVER (PARTITION BY zoom, tile_x, tile_y, category) AS frequency FROM tiled)
GROUP BY zoom, tile_x, tile_y"""

DENSITY_SURFACE = f"""
WITH in_rows AS (SELECT *, (floor(latitude * 200) + unnest(range(-2, 4)))::INT AS node_y FROM ({HOTSPOT_INCIDENTS})),
at_nodes AS (SELECT *, (floor(longitude * 200) + unnest(range(-2, 4)))::INT AS node_x FROM in_rows),
offsets AS (
    SELECT node_y, node_x, (latitude - node_y * 0.005)::DECIMAL(9, 8) AS north,
           (longitude - node_x * 0.005)::DECIMAL(9, 8) AS east, north * north + east * east AS squared
    FROM at_nodes)
SELECT node_y, node_x, count(*) AS incident_count, sum(((0.0001 - squared) / 0.0001) ** 2) AS density
FROM offsets WHERE squared < 0.0001 GROUP BY ALL"""

SIGNIFICANT_CELLS = f"""
WITH counts AS (
    SELECT floor(latitude)::INT AS y, floor(longitude)::INT AS x, {CELL_COLUMNS}, count(*) AS incidents
    FROM ({HOTSPOT_INCIDENTS}) GROUP BY ALL),
every_cell AS MATERIALIZED (
    SELECT y, x, cell_y, cell_x, ifnull(incidents, 0) AS incidents
    FROM (SELECT *, (x * 100 + unnest(range(100)))::INT AS cell_x
          FROM (SELECT *, (y * 100 + unnest(range(100)))::INT AS cell_y
                FROM (SELECT y, x FROM counts GROUP BY ALL HAVING sum(incidents) >= 5)))
    LEFT JOIN counts USING (y, x, cell_y, cell_x)),
regions AS (SELECT y, x, avg(incidents) AS mean, stddev_pop(incidents) AS spread FROM every_cell GROUP BY ALL),
blocks AS (
    SELECT y, x, cell_y, cell_x, sum(row_incidents) OVER along::BIGINT AS block_incidents,
           sum(row_cells) OVER along AS size
    FROM (SELECT *, sum(incidents) OVER across AS row_incidents, count(*) OVER across AS row_cells FROM every_cell
          WINDOW across AS (PARTITION BY x, cell_y ORDER BY cell_x ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
    WINDOW along AS (PARTITION BY y, cell_x ORDER BY cell_y ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
SELECT cell_y, cell_x, block_incidents,
       (block_incidents - size * mean) / nullif(spread * sqrt((10000 * size - size * size) / 9999), 0) AS z_score
FROM blocks JOIN regions USING (y, x) WHERE z_score >= 3 AND block_incidents >= 5"""

REPEAT_LOCATIONS = f"""
SELECT latitude, longitude, count(*) AS report_count, count(DISTINCT created_at::DATE)::INT AS active_days,
       min(created_at) AS first_at, max(created_at) AS last_at,
       count(*) FILTER (created_at <= previous_at + INTERVAL 168 HOUR) AS quick_repeats, count(*) / max(taken) AS share
FROM (
    SELECT *, count(*) OVER () AS taken,
           lag(created_at) OVER (PARTITION BY latitude, longitude ORDER BY created_at, id) AS previous_at
    FROM reports WHERE {COMPLETED} AND {LOCATED} AND {lookback_condition(90)}
) GROUP BY latitude, longitude HAVING count(*) >= 3"""

# All `space_time_scan` candidates in evaluation order. The selection step is sequential, so it is omitted here.
OUTBREAK_CANDIDATES = f"""
WITH placed AS MATERIALIZED (
    SELECT {CELL_COLUMNS}, created_at FROM reports WHERE {COMPLETED} AND {LOCATED} AND {lookback_condition(90, past_run=True)}),
cells AS MATERIALIZED (
    SELECT cell_y, cell_x, period_days, count(*) AS total,
           count(*) FILTER (created_at > TIMESTAMP '2024-01-31' - to_days(period_days)) AS recent
    FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS period_days FROM placed) GROUP BY ALL),
steps AS (
    SELECT reach, dy, unnest(range(-reach, reach + 1)) AS dx
    FROM (SELECT reach, unnest(range(-reach, reach + 1)) AS dy FROM (SELECT unnest([0, 1, 2, 4]) AS reach))),
squares AS (
    SELECT (cell_y + dy)::INT AS cell_y, (cell_x + dx)::INT AS cell_x, reach, period_days,
           sum(recent)::BIGINT AS observed, sum(total) AS in_square
    FROM cells, steps GROUP BY 1, 2, 3, 4 HAVING bool_or(dy = 0 AND dx = 0)),
periods AS (SELECT period_days, sum(recent) AS in_period, sum(total) AS n FROM cells GROUP BY ALL)
SELECT cell_y, cell_x, reach, period_days, observed, in_square * in_period / n AS expected,
       observed * ln(observed / expected) + (n - observed) * ln((n - observed) / (n - expected)) AS score
FROM squares JOIN periods USING (period_days) WHERE observed >= 5 AND observed * n >= 2 * in_square * in_period
ORDER BY score DESC, reach, period_days, cell_y, cell_x"""
