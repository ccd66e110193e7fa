"""Cluster all recent reports into response zones with k-means, so that each report has a base nearby."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import is_valid_coordinate
from blotter.operators.components import NotConvergedError
from blotter.operators.proximity import deduplicate_points
from blotter.operators.space import double
from blotter.plans.hotspots import hotspot_input
from blotter.plans.incidents import LOCATION_COLUMNS, completed_reports
from blotter.schemas import Schema, to_ddl, create_local_df
from blotter.sources.stores import Store
from blotter.workspace import materialize_with_count

Center = tuple[float, float]

ZONE_CENTERS: Schema = {
    "zone_id": "int",
    "center_lat": "double",
    "center_lng": "double",
}

# Clustering has converged once moving every centre to its cluster mean would cut the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 100


def build_response_zones(
    reports_df: DataFrame,
    as_of: datetime,
    target: Store,
    num_zones: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Fit the zones, write their centres to `zone_centers`, and return each report's zone assignment."""
    recent_df = hotspot_input(completed_reports(reports_df), as_of).filter(
        is_valid_coordinate()
    )
    centers = fit_centers(
        deduplicate_points(recent_df, LOCATION_COLUMNS, key="report_id"),
        num_zones,
        seed,
    )
    center_rows = ((zone_id, *center) for zone_id, center in enumerate(centers))
    target.replace(
        "zone_centers",
        create_local_df(reports_df.sparkSession, ZONE_CENTERS, center_rows).coalesce(1),
    )
    zone_col = (
        _nearest_center(centers)
        if centers
        else F.lit(None).cast(f"struct<{to_ddl(ZONE_CENTERS)}>")
    )
    return recent_df.withColumn("zone", zone_col).select(
        "report_id", *(f"zone.{name}" for name in ZONE_CENTERS)
    )


def fit_centers(locations_df: DataFrame, num_zones: int, seed: int = 0) -> list[Center]:
    """Fit `num_zones` centres to weighted distinct locations, or one per location if fewer. No cluster is empty."""
    locations_df, num_locations = materialize_with_count(locations_df)
    if num_locations <= num_zones:
        return sorted(map(tuple, locations_df.select(*LOCATION_COLUMNS).collect()))
    features_df = locations_df.withColumn(
        "features", array_to_vector(F.array(*LOCATION_COLUMNS))
    )
    initial_centers = (
        KMeans(k=num_zones, weightCol="weight", seed=seed, maxIter=10)
        .fit(features_df)
        .clusterCenters()
    )
    return _refine_centers(
        locations_df,
        [tuple(map(float, center)) for center in initial_centers],
        num_zones,
    )


def _refine_centers(
    locations_df: DataFrame, centers: list[Center], num_zones: int
) -> list[Center]:
    """Run Lloyd's algorithm until the cost converges, since MLlib stops at `maxIter` and may leave empty clusters."""
    centroid = F.struct(
        *(
            F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
            for axis in LOCATION_COLUMNS
        )
    ).alias("mean")
    agg_exprs = (
        centroid,
        F.expr("sum(weight) AS weight"),
        F.expr("sum(weight * squared) AS cost"),
    )
    for _ in range(MAX_ITERATIONS):
        assigned_df = locations_df.withColumn("zone", _nearest_center(centers)).select(
            "*", "zone.*"
        )
        # Safe to collect: one row per non-empty zone.
        zone_stats = sorted(assigned_df.groupBy("zone_id").agg(*agg_exprs).collect())
        cost_reduction = sum(
            zone.weight * math.dist(zone.mean, centers[zone.zone_id]) ** 2
            for zone in zone_stats
        )
        if len(
            zone_stats
        ) == num_zones and cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            zone.cost for zone in zone_stats
        ):
            return centers
        farthest_points = (
            assigned_df.orderBy(F.desc("squared"), *LOCATION_COLUMNS)
            .select(*LOCATION_COLUMNS)
            .take(num_zones - len(zone_stats))
        )
        centers = [
            *(tuple(zone.mean) for zone in zone_stats),
            *map(tuple, farthest_points),
        ]
    raise NotConvergedError(
        f"The zones were still moving after {MAX_ITERATIONS} passes"
    )


def _nearest_center(centers: list[Center]) -> Column:
    """Return a struct with the `squared` distance to the nearest centre, its `zone_id` and its coordinates."""
    candidate_exprs = (
        f"struct(pow(latitude - {lat}, 2) + pow(longitude - {lng}, 2) AS squared, "
        f"{zone_id} AS zone_id, {lat} AS center_lat, {lng} AS center_lng)"
        for zone_id, (lat, lng) in enumerate(map(double, center) for center in centers)
    )
    return F.expr(f"array_min(array({', '.join(candidate_exprs)}))")
