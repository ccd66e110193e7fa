"""Alternative hotspot definitions, each addressing one limitation of the published definition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import (
    chord_length,
    coordinate_mean,
    coordinate_sum,
    is_valid_coordinate,
    unit_vector,
)
from blotter.functions.rules import NOMINAL_RADIUS_KM
from blotter.operators.dbscan import dbscan, drop_noise
from blotter.operators.ordering import sort_rows
from blotter.operators.proximity import deduplicate_points
from blotter.operators.space import double, euclidean_space
from blotter.operators.stability import build_radius_levels, select_stable_clusters
from blotter.plans.hotspots import (
    EPS,
    MIN_SAMPLES,
    HOTSPOT_SUMMARY_SCHEMA,
    hotspot_input,
    hotspot_reports,
    aggregate_hotspot_sites,
    hotspot_stats,
    label_hotspots,
    neighborhood,
    number_hotspots,
)
from blotter.plans.incidents import (
    POINT_KWARGS,
    LOCATION_COLUMNS,
    enrich_reports,
    clamp_severity,
    mean_severity,
    aggregate_incidents,
)
from blotter.schemas import conform_output, create_local_df, select_fields
from blotter.workspace import materialize


def parameter_sweep(
    incidents: DataFrame,
    radii_millidegrees: Sequence[int] = (5, 10, 20),
    min_samples_values: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Count the hotspots and the core, border and noise incidents for each combination of DBSCAN parameters.

    Runs only one neighbour search per radius.
    """
    param_schema = {"eps_millidegrees": "int", "min_samples": "int"}
    radius_col = F.explode(F.lit(list(radii_millidegrees))).alias("eps_millidegrees")
    points = aggregate_incidents(incidents, *LOCATION_COLUMNS).select(
        "report_id", *LOCATION_COLUMNS, "incident_count", radius_col
    )
    labelled = label_hotspots(
        points,
        "eps_millidegrees / 1000D",
        min_samples_values,
        ["eps_millidegrees"],
        label=None,
    )
    clusters = labelled.groupBy(*param_schema, "root_id").agg(
        F.expr("sum(incident_count) AS members"),
        F.expr("sum(if(is_core, incident_count, 0)) AS cores"),
    )
    metrics = clusters.groupBy(*param_schema).agg(
        F.expr("count(root_id) AS hotspots"),
        F.expr("sum(cores) AS core_incidents"),
        F.expr(
            "sum(members - cores) FILTER (WHERE root_id IS NOT NULL) AS border_incidents"
        ),
        F.expr("sum(members) FILTER (WHERE root_id IS NULL) AS noise_incidents"),
        F.expr("max(members) FILTER (WHERE root_id IS NOT NULL) AS largest_hotspot"),
    )
    param_grid = create_local_df(
        incidents.sparkSession,
        param_schema,
        product(radii_millidegrees, min_samples_values),
    )
    return param_grid.join(metrics, list(param_schema), "left").fillna(0)


def category_hotspots(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Cluster each category separately, so that common categories do not mask rare ones."""
    labelled = label_hotspots(
        aggregate_hotspot_sites(incidents), eps, min_samples, ["category"], label=None
    )
    sorted_stats = sort_rows(
        hotspot_stats(labelled, ["category", "root_id"]), ["root_id"], ["category"]
    )
    schema = {"category": "string", **HOTSPOT_SUMMARY_SCHEMA}
    return conform_output(sorted_stats.with_rank("hotspot_id").to_frame(), schema).drop(
        "primary_category"
    )


def find_subclusters(
    incidents: DataFrame,
    eps: float = EPS,
    inner_eps: float = EPS / 2,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Find clusters at the smaller radius `inner_eps`, and map each to the hotspot that contains its core points."""
    sites_by_level = aggregate_hotspot_sites(incidents).withColumn(
        "is_inner", F.explode(F.lit([False, True]))
    )
    radius_expr = f"if(is_inner, {double(inner_eps)}, {double(eps)})"
    labelled = materialize(
        label_hotspots(
            sites_by_level, radius_expr, min_samples, ["is_inner"], label="number"
        )
    )
    inner = labelled.filter("is_inner").withColumnRenamed("number", "subcluster_id")
    # `root_id` is the smallest report id at its location, so it also matches a site in the outer clustering.
    outer = labelled.filter("NOT is_inner AND is_core").selectExpr(
        "report_id AS root_id", "number AS hotspot_id"
    )
    subclusters = hotspot_stats(inner, ["subcluster_id", "root_id"]).join(
        outer.distinct(), "root_id"
    )
    return conform_output(
        subclusters, {"subcluster_id": "int", **HOTSPOT_SUMMARY_SCHEMA}
    )


def geodesic_hotspots(
    incidents: DataFrame,
    radius_km: float = NOMINAL_RADIUS_KM,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Find hotspots by great-circle distance, using unit vectors to handle the poles and the antimeridian."""
    vector = unit_vector()
    locations = aggregate_incidents(
        incidents.filter(is_valid_coordinate()), *LOCATION_COLUMNS
    ).withColumns(vector)
    space = euclidean_space(list(vector), chord_length(radius_km))
    members = drop_noise(
        dbscan(locations, space, min_samples, label=None, **POINT_KWARGS)
    )
    sums = aggregate_incidents(
        members,
        "root_id",
        **{axis: F.sum(F.col(axis) * F.col("incident_count")) for axis in vector},
    )
    longitude = F.degrees(F.atan2("y", "x"))
    return number_hotspots(sums).select(
        F.col("hotspot_id").cast("int"),
        "root_id",
        "incident_count",
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("center_lat"),
        F.when(longitude <= -180, 180.0).otherwise(longitude).alias("center_lng"),
        mean_severity().alias("avg_severity"),
    )


def severity_weighted_hotspots(
    reports: DataFrame,
    analysis: DataFrame,
    as_of: datetime,
    eps: float = EPS,
    min_weight: int = 15,
) -> DataFrame:
    """Find hotspots with each incident weighted by its severity, clamped to the valid range."""
    incidents = enrich_reports(
        reports, analysis.withColumn("severity", clamp_severity("severity"))
    )
    locations = aggregate_incidents(hotspot_input(incidents, as_of), *LOCATION_COLUMNS)
    labelled = dbscan(
        locations,
        neighborhood(eps),
        min_weight,
        key="report_id",
        weight="severity_sum",
        label=None,
    )
    sums = aggregate_incidents(
        drop_noise(labelled),
        "root_id",
        **{axis: coordinate_sum(axis, "severity_sum") for axis in LOCATION_COLUMNS},
    )
    hotspots = number_hotspots(sums).withColumns(
        {
            "total_weight": F.col("severity_sum"),
            "center_lat": coordinate_mean("latitude", "severity_sum"),
            "center_lng": coordinate_mean("longitude", "severity_sum"),
        }
    )
    base_schema = {
        "hotspot_id": "int",
        "incident_count": "bigint",
        "total_weight": "bigint",
    }
    return conform_output(
        hotspots,
        {
            **base_schema,
            **select_fields(HOTSPOT_SUMMARY_SCHEMA, "center_lat", "center_lng"),
        },
    )


def approximate_members(
    incidents: DataFrame,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    tolerance: float = 0.1,
) -> DataFrame:
    """Cluster reports with approximate DBSCAN, using an effective radius between `eps` and `eps * (1 + tolerance)`.

    Reports are snapped to a grid, which bounds the number of points per cell regardless of data density. Snapping
    changes a distance by at most one grid diagonal, which is kept just under half of `eps * tolerance`. Clustering at
    the midpoint of the range therefore finds every true neighbour and includes none from beyond the range.
    """
    grid_step = 0.49 * tolerance * eps / math.sqrt(2)
    snapped = hotspot_reports(incidents).withColumns(
        {axis: F.rint(F.col(axis) / grid_step) * grid_step for axis in LOCATION_COLUMNS}
    )
    labelled = label_hotspots(
        snapped, eps * (1 + tolerance / 2), min_samples, label=None
    )
    return labelled.select("report_id", "is_core", "root_id")


def variable_density_hotspots(
    incidents: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Find hotspots with a per-cluster radius selected by stability: smaller in dense areas, larger in sparse ones.

    `radius_degrees` is the selected radius. `stability` increases with a hotspot's size and with the range of radii
    over which it persists.
    """
    sites = materialize(aggregate_hotspot_sites(incidents))
    locations = materialize(deduplicate_points(sites, LOCATION_COLUMNS, **POINT_KWARGS))
    radii = build_radius_levels(locations, LOCATION_COLUMNS, min_samples)
    assignments = locations.join(
        select_stable_clusters(locations, LOCATION_COLUMNS, radii, min_samples), "id"
    )
    stats = hotspot_stats(
        sites.join(assignments, list(LOCATION_COLUMNS)),
        ["root_id", "radius", "stability"],
    )
    schema = {
        **HOTSPOT_SUMMARY_SCHEMA,
        "radius_degrees": "double",
        "stability": "double",
    }
    return conform_output(
        number_hotspots(stats).withColumnRenamed("radius", "radius_degrees"), schema
    )
