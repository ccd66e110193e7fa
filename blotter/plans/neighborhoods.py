"""Intermediate clustering results as standalone tables, for explaining hotspots and tuning parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.nearest import PointTree
from blotter.operators.proximity import (
    deduplicate_points,
    neighbor_pairs,
    with_neighbor_count,
)
from blotter.operators.skew import salted_join
from blotter.plans.correlations import (
    DEFAULTS,
    FEATURES,
    CorrelationSettings,
    aggregate_correlation_sites,
    with_spacetime_features,
)
from blotter.plans.hotspots import (
    EPS,
    MIN_SAMPLES,
    hotspot_reports,
    label_hotspots,
    neighborhood,
)
from blotter.plans.incidents import POINT_KWARGS, LOCATION_COLUMNS
from blotter.workspace import materialize


def location_pairs(incidents: DataFrame, eps: float = EPS) -> DataFrame:
    """Return all ordered pairs of neighboring locations. Each location is identified by its smallest report id."""
    pairs = neighbor_pairs(
        deduplicate_points(incidents, LOCATION_COLUMNS, **POINT_KWARGS),
        neighborhood(eps),
    )
    dy, dx = (F.col(axis) - F.col(f"point.{axis}") for axis in LOCATION_COLUMNS)
    return pairs.select(
        F.col("id").alias("src_id"),
        F.col("point.id").alias("dst_id"),
        F.col("point.weight").alias("dst_incidents"),
        F.sqrt(dy * dy + dx * dx).alias("distance"),
    )


def core_points(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Count the incidents within `eps` of each report and flag the reports that are DBSCAN core points."""
    return with_neighbor_count(
        hotspot_reports(incidents), neighborhood(eps), **POINT_KWARGS
    ).select(
        "report_id",
        F.col("incident_count").alias("own_incidents"),
        "neighbor_count",
        (F.col("neighbor_count") >= min_samples).alias("is_core"),
    )


def core_components(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return each core report with the smallest id and the size of its connected component of core points."""
    labeled = label_hotspots(hotspot_reports(incidents), eps, min_samples, label=None)
    cores = materialize(labeled.filter("is_core").select("report_id", "root_id"))
    component_sizes = cores.groupBy("root_id").agg(
        F.count("*").alias("component_reports")
    )
    return salted_join(cores, component_sizes, ["root_id"])


def k_distance(incidents: DataFrame, k: int = MIN_SAMPLES) -> DataFrame:
    """Return each report's distance to its `k`-th nearest incident: the smallest radius that makes it a core point."""
    reports = materialize(hotspot_reports(incidents))
    distances = PointTree.build(
        deduplicate_points(reports, LOCATION_COLUMNS, **POINT_KWARGS), LOCATION_COLUMNS
    ).kth_distances(k)
    return salted_join(reports, distances, LOCATION_COLUMNS, "left").select(
        "report_id", "k_distance"
    )


def spacetime_neighbors(
    incidents: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Return the space-time features, same-category neighbor count and core flag for each report and category."""
    reports = with_spacetime_features(
        aggregate_correlation_sites(incidents, "report_id"), settings
    )
    points = reports.select("report_id", "category", *FEATURES, "incident_count")
    counts = with_neighbor_count(
        points, settings.neighborhood, ["category"], **POINT_KWARGS
    )
    return counts.drop("incident_count").withColumn(
        "is_core", F.col("neighbor_count") >= settings.min_samples
    )
