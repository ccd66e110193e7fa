"""Choose patrol sites by greedy maximum coverage and report their cumulative share of incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import UNITS_PER_DEGREE, degrees_to_units
from blotter.operators.cover import NODE, SiteGrid, greedy_cover
from blotter.operators.ordering import sort_rows
from blotter.plans.hotspots import EPS, MIN_SAMPLES
from blotter.workspace import materialize_with_metrics


def patrol_coverage(
    incidents: DataFrame,
    radius: float = EPS,
    spacing: float = EPS / 2,
    min_incidents: int = MIN_SAMPLES,
) -> DataFrame:
    """Greedily rank grid sites by newly covered incidents, stopping when the gain falls below `min_incidents`.

    A site is located at `(node_y, node_x)` times `spacing` degrees and covers a planar `radius`, boundary included.
    `reach_incidents` counts all incidents in that radius, and `new_incidents` those not covered by an earlier site.
    `covered_share` is the cumulative fraction of `incidents` covered by this site and all earlier ones.
    """
    points = incidents.select(
        degrees_to_units("latitude").alias("y"),
        degrees_to_units("longitude").alias("x"),
        F.col("incident_count").alias("weight"),
    )
    points, metrics = materialize_with_metrics(points, total=F.sum("weight"))
    grid = SiteGrid(round(spacing * UNITS_PER_DEGREE), round(radius * UNITS_PER_DEGREE))
    sorted_sites = sort_rows(
        greedy_cover(points, grid, min_incidents), [F.desc("gain"), *NODE]
    )
    ranked_sites = sorted_sites.with_position("site_no", start=1).with_running_total(
        "covered", F.col("gain")
    )
    return ranked_sites.to_frame().select(
        F.col("site_no").cast("int"),
        *NODE,
        F.col("gain").alias("new_incidents"),
        F.col("reach").alias("reach_incidents"),
        (F.col("covered") / F.lit(metrics["total"])).alias("covered_share"),
    )
