"""Hotspot profiles: geometry, category breakdown, risk by weekday and hour, and nearby reports.

Hotspot sizes can be heavily skewed, so nothing here processes all of a hotspot's members in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import (
    UNITS_PER_DEGREE,
    coordinate_mean,
    coordinate_sum,
    exact_degrees,
    units_to_degrees,
    haversine_km,
    degrees_to_units,
)
from blotter.functions.rules import NOMINAL_RADIUS_KM, risk_level
from blotter.operators.dbscan import drop_noise
from blotter.operators.hull import convex_hulls
from blotter.operators.median import geometric_medians
from blotter.operators.nearest import PointTree
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import salted_join
from blotter.plans.hotspots import (
    EPS,
    MIN_SAMPLES,
    HOTSPOT_SUMMARY_SCHEMA,
    find_hotspots,
    hotspot_reports,
    aggregate_hotspot_sites,
    label_hotspots,
)
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    WEEKLY_SLOT_COLUMNS,
    mean_severity,
    aggregate_incidents,
    total_incidents,
    with_weekly_slot,
)
from blotter.schemas import REPORTS, conform_output, select_fields
from blotter.workspace import materialize


def member_locations(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return the distinct locations that belong to a hotspot, with `hotspot_id` and `incident_count`."""
    labelled = label_hotspots(
        aggregate_incidents(incidents, *LOCATION_COLUMNS), eps, min_samples
    )
    return drop_noise(labelled).select(
        "hotspot_id", *LOCATION_COLUMNS, "incident_count"
    )


def hotspot_centers(members: DataFrame, key: str = "hotspot_id") -> DataFrame:
    """Compute each hotspot's published centroid (`center_lat`, `center_lng`) and incident count (`member_count`)."""
    member_count = F.sum("incident_count")
    lat, lng = (
        coordinate_mean(coordinate_sum(axis, "incident_count"), member_count).cast(
            "double"
        )
        for axis in LOCATION_COLUMNS
    )
    return members.groupBy(key).agg(
        lat.alias("center_lat"),
        lng.alias("center_lng"),
        member_count.alias("member_count"),
    )


def median_centers(locations: DataFrame) -> DataFrame:
    """Compute each hotspot's geometric median, weighted by incident count, from `member_locations`."""
    points = locations.selectExpr(
        "hotspot_id", "longitude AS x", "latitude AS y", "incident_count AS weight"
    )
    return geometric_medians(points, "hotspot_id").selectExpr(
        "hotspot_id",
        "weight AS incident_count",
        "median_y AS median_lat",
        "median_x AS median_lng",
        "total_distance",
    )


def compute_hotspot_hulls(locations: DataFrame) -> DataFrame:
    """Compute each hotspot's convex hull from `member_locations`. Vertices run counter-clockwise from the west."""
    points = locations.select(
        "hotspot_id",
        degrees_to_units("longitude").alias("x"),
        degrees_to_units("latitude").alias("y"),
    )
    degree_columns = {
        "latitude": units_to_degrees("y"),
        "longitude": units_to_degrees("x"),
    }
    vertices = convex_hulls(points, "hotspot_id").withColumns(degree_columns)
    return conform_output(
        vertices,
        {
            "hotspot_id": "int",
            "vertex_no": "int",
            **select_fields(REPORTS, *LOCATION_COLUMNS),
        },
    )


def compute_hotspot_extents(locations: DataFrame) -> DataFrame:
    """Compute each hotspot's bounding box and distance-to-centre statistics from `member_locations`."""
    locations = materialize(locations)
    with_centers = salted_join(locations, hotspot_centers(locations), ["hotspot_id"])
    distance_km = haversine_km("center_lat", "center_lng", *LOCATION_COLUMNS)
    by_distance = sort_rows(
        with_centers.withColumn("km", distance_km),
        ["km", *LOCATION_COLUMNS],
        ["hotspot_id"],
    )
    members = by_distance.with_running_total(
        "reached", F.col("incident_count")
    ).to_frame()
    bounds = (
        exact_degrees(agg_func(axis)).cast(REPORTS[axis]).alias(f"{prefix}_{suffix}")
        for axis, suffix in zip(LOCATION_COLUMNS, ("lat", "lng"))
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    )
    return members.groupBy("hotspot_id").agg(
        F.expr("sum(incident_count) AS incident_count"),
        F.expr("count(*) AS location_count"),
        *bounds,
        F.expr("max(km) AS max_km"),
        F.expr("min(km) FILTER (WHERE 10 * reached >= 9 * member_count) AS p90_km"),
        F.expr(f"sum(if(km <= {NOMINAL_RADIUS_KM}, incident_count, 0)) AS within_1km"),
    )


def category_mix(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute each category's `share` of each hotspot, and its `lift` relative to its share of all incidents."""
    labelled = label_hotspots(
        aggregate_hotspot_sites(incidents), eps, min_samples
    ).drop("report_id")
    category_stats = materialize(
        aggregate_incidents(labelled, "hotspot_id", "category")
    )
    by_count = sort_rows(
        category_stats.filter("hotspot_id >= 0"),
        [F.desc("incident_count"), "category"],
        ["hotspot_id"],
    )
    ranked = by_count.with_rank("category_rank", start=1).to_frame()
    for key in ("hotspot_id", "category"):
        totals = category_stats.groupBy(key).agg(
            F.sum("incident_count").alias(f"{key}_total")
        )
        ranked = salted_join(ranked, totals, [key])
    share = F.col("incident_count") / F.col("hotspot_id_total")
    return ranked.select(
        "hotspot_id",
        "category",
        "incident_count",
        mean_severity().alias("avg_severity"),
        share.alias("share"),
        (share / (F.col("category_total") / total_incidents(category_stats))).alias(
            "lift"
        ),
        F.col("category_rank").cast("int"),
    )


def weekly_risk(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute the risk level per hotspot, weekday and hour, ranked within each hotspot by total severity."""
    labelled = label_hotspots(
        aggregate_incidents(
            with_weekly_slot(incidents), *LOCATION_COLUMNS, *WEEKLY_SLOT_COLUMNS
        ),
        eps,
        min_samples,
    )
    # Each window partition has at most 168 rows (7 days x 24 hours), so skew is not a concern.
    severity_window = Window.partitionBy("hotspot_id").orderBy(
        F.desc("severity_sum"), *WEEKLY_SLOT_COLUMNS
    )
    return aggregate_incidents(
        drop_noise(labelled), "hotspot_id", *WEEKLY_SLOT_COLUMNS
    ).select(
        "hotspot_id",
        *WEEKLY_SLOT_COLUMNS,
        "incident_count",
        mean_severity().alias("avg_severity"),
        risk_level(mean_severity(), "incident_count").alias("risk_level"),
        F.row_number().over(severity_window).alias("slot_rank"),
    )


def top_hotspots(
    incidents: DataFrame,
    count: int = 10,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return the top `count` hotspots by total severity in each primary category."""
    severity_window = Window.partitionBy("primary_category").orderBy(
        F.desc("total_severity"), "hotspot_id"
    )
    top_ranked = (
        find_hotspots(aggregate_hotspot_sites(incidents), eps, min_samples)
        .withColumnRenamed("severity_sum", "total_severity")
        .withColumn("priority", F.row_number().over(severity_window))
        .filter(F.col("priority") <= count)
    )
    summary_fields = select_fields(
        HOTSPOT_SUMMARY_SCHEMA,
        "hotspot_id",
        "center_lat",
        "center_lng",
        "incident_count",
    )
    return conform_output(
        top_ranked,
        {
            "primary_category": "string",
            "priority": "int",
            **summary_fields,
            "total_severity": "bigint",
        },
    )


def nearest_hotspots(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """For each report outside all hotspots, find the hotspot with the nearest centre and its distance in degrees."""
    labelled = materialize(label_hotspots(hotspot_reports(incidents), eps, min_samples))

    def with_xy_units(df: DataFrame, lat_col: str, lng_col: str) -> DataFrame:
        return df.withColumns(
            {
                "y": degrees_to_units(lat_col).cast("double"),
                "x": degrees_to_units(lng_col).cast("double"),
            }
        )

    centers = with_xy_units(
        hotspot_centers(drop_noise(labelled)), "center_lat", "center_lng"
    )
    center_index = PointTree.build(
        centers.selectExpr("y", "x", "hotspot_id AS id", "1 AS weight"), ("y", "x")
    )
    noise_points = with_xy_units(
        labelled.filter("root_id IS NULL"), *LOCATION_COLUMNS
    ).select("report_id", "y", "x")

    # Differences of integer units are exact as doubles, but their squares need decimal precision to resolve near ties.
    dy, dx = (
        (F.col(axis) - F.col(f"point.{axis}")).cast("decimal(13,0)") for axis in "yx"
    )
    closest = F.min(F.struct((dy * dy + dx * dx).alias("squared"), "point.id")).alias(
        "closest"
    )
    nearest = (
        center_index.nearest(noise_points.select("y", "x").distinct())
        .groupBy("y", "x")
        .agg(closest)
    )
    return salted_join(noise_points, nearest, ["y", "x"], "left").select(
        "report_id",
        F.col("closest.id").alias("hotspot_id"),
        (F.sqrt("closest.squared") / UNITS_PER_DEGREE).alias("distance"),
    )
