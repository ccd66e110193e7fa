"""Map layers: heatmap tiles, a density surface, statistically significant cells and a stratified point sample."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import (
    UNITS_PER_DEGREE,
    exact_degrees,
    mercator_tile,
    degrees_to_units,
)
from blotter.plans.hotspots import EPS, MIN_SAMPLES, hotspot_input
from blotter.plans.incidents import (
    AREA,
    AREAS_PER_DEGREE,
    CELL,
    CELLS_PER_DEGREE,
    LOCATION_COLUMNS,
    REGION,
    REGIONS_PER_DEGREE,
    most_frequent_value,
    completed_reports,
    mean_severity,
    aggregate_incidents,
    with_cell,
)
from blotter.schemas import REPORTS, Schema
from blotter.workspace import materialize

TILES_SCHEMA: Schema = {
    "zoom": "int",
    "tile_x": "int",
    "tile_y": "int",
    "incident_count": "bigint",
    "avg_severity": "double",
    "primary_category": "string",
}
MAX_MERCATOR_LATITUDE = 85


def heatmap_tiles(
    incidents: DataFrame, zooms: Sequence[int] = (6, 10, 14)
) -> DataFrame:
    """Aggregate incidents per Web Mercator tile at the highest zoom, then roll those tiles up to the lower zooms."""
    max_zoom = max(zooms)
    tile_keys = ("zoom", "tile_x", "tile_y")
    in_bounds = incidents.filter(
        f"abs(latitude) <= {MAX_MERCATOR_LATITUDE} AND longitude >= -180 AND longitude < 180"
    )
    x, y = mercator_tile(*LOCATION_COLUMNS, max_zoom)
    by_zoom = (
        aggregate_incidents(
            in_bounds.drop("report_id"),
            x.alias("tile_x"),
            y.alias("tile_y"),
            "category",
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumns(
            {
                name: F.expr(f"shiftright({name}, {max_zoom} - zoom)")
                for name in ("tile_x", "tile_y")
            }
        )
    )
    tiles = aggregate_incidents(
        aggregate_incidents(by_zoom, *tile_keys, "category"),
        *tile_keys,
        primary_category=most_frequent_value("category"),
    )
    return tiles.withColumn("avg_severity", mean_severity()).select(*TILES_SCHEMA)


def density_surface(
    incidents: DataFrame, bandwidth: float = EPS, spacing: float = EPS / 2
) -> DataFrame:
    """Compute a quartic kernel density on grid nodes `spacing` degrees apart, omitting nodes with zero density."""
    radius = round(bandwidth * UNITS_PER_DEGREE)
    step = round(spacing * UNITS_PER_DEGREE)
    nodes = incidents.select(
        "incident_count",
        degrees_to_units("latitude").alias("y"),
        degrees_to_units("longitude").alias("x"),
    )
    for axis in "yx":
        node_range = f"sequence(int(ceil(({axis} - {radius}) / {step})), int(floor(({axis} + {radius}) / {step})))"
        nodes = nodes.selectExpr("*", f"explode({node_range}) AS node_{axis}")
    dy, dx = (
        F.col(axis) - F.col(f"node_{axis}").cast("bigint") * step for axis in "yx"
    )
    kernel_base = (radius**2 - dy * dy - dx * dx) / radius**2
    return (
        nodes.filter(kernel_base > 0)
        .groupBy("node_y", "node_x")
        .agg(
            F.sum("incident_count").alias("incident_count"),
            F.sum(F.col("incident_count") * kernel_base * kernel_base).alias("density"),
        )
    )


def significant_cells(incidents: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Find grid cells whose 3x3 block has significantly more incidents than expected, using the Getis-Ord Gi* test.

    Each one-degree region is a separate study area, including its empty cells, so a town is compared with its
    surroundings rather than a distant city. `z_score` is the excess in standard deviations. Blocks with too few
    incidents for a reliable score are excluded.
    """
    cells_per_side = CELLS_PER_DEGREE
    num_cells = CELLS_PER_DEGREE**2
    gridded = with_cell(with_cell(incidents), REGION, REGIONS_PER_DEGREE)
    counts = materialize(
        gridded.groupBy(*REGION, *CELL).agg(F.sum("incident_count").alias("incidents"))
    )
    region_stats = counts.groupBy(*REGION).agg(
        F.expr(f"sum(incidents) / {num_cells} AS mean"),
        F.expr(f"sum(pow(incidents, 2)) / {num_cells} AS mean_square"),
    )

    def block_indices(cell_col: str, region_col: str) -> Column:
        start = F.col(region_col) * cells_per_side
        return F.sequence(
            F.greatest(F.col(cell_col) - 1, start),
            F.least(F.col(cell_col) + 1, start + cells_per_side - 1),
        )

    for cell_col, region_col in zip(CELL, REGION):
        counts = counts.withColumn(
            cell_col, F.explode(block_indices(cell_col, region_col))
        )
    height, width = (
        F.size(block_indices(cell_col, region_col))
        for cell_col, region_col in zip(CELL, REGION)
    )
    block_size = height * width
    variance = F.col("mean_square") - F.col("mean") * F.col("mean")
    stddev = F.sqrt(variance * block_size * (num_cells - block_size) / (num_cells - 1))
    return (
        counts.groupBy(*REGION, *CELL)
        .agg(F.sum("incidents").alias("block_incidents"))
        .join(region_stats, list(REGION))
        .withColumn(
            "z_score",
            F.try_divide(F.col("block_incidents") - block_size * F.col("mean"), stddev),
        )
        .filter(F.col("z_score") >= min_z_score)
        .filter(F.col("block_incidents") >= MIN_SAMPLES)
        .select(*CELL, "block_incidents", "z_score")
    )


def map_sample(
    reports: DataFrame, as_of: datetime, max_per_area: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `max_per_area` recent reports from each area, weighted to preserve the area's total.

    Rows are ranked by a hash of the report id, so the sample is deterministic. Each task keeps only its top
    `max_per_area` rows per area before the shuffle.
    """
    recent = with_cell(
        hotspot_input(completed_reports(reports), as_of), AREA, AREAS_PER_DEGREE
    )
    sample_window = Window.partitionBy(*AREA).orderBy(
        F.xxhash64("report_id", F.lit(seed)), "report_id"
    )
    sampled = recent.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= max_per_area
    )
    return sampled.join(recent.groupBy(*AREA).count(), list(AREA)).select(
        "report_id",
        *(
            exact_degrees(axis).cast(REPORTS[axis]).alias(axis)
            for axis in LOCATION_COLUMNS
        ),
        *AREA,
        (F.col("count") / F.least("count", F.lit(max_per_area))).alias("weight"),
    )
