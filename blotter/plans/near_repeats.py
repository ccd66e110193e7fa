"""Near-repeat analysis: repeat locations, incident chains, space-time pair counts and category co-location."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import interval_literal, epoch_micros
from blotter.functions.geo import exact_degrees
from blotter.operators.boxes import BoxTree
from blotter.operators.dbscan import dbscan
from blotter.operators.dual_tree import count_pairs
from blotter.operators.proximity import deduplicate_points
from blotter.operators.space import GRID_MARGIN, Axis, Space, double
from blotter.plans.hotspots import EPS, neighborhood
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    completed_reports,
    filter_located,
    aggregate_by_report_and_category,
    filter_lookback,
)
from blotter.plans.temporal import LOOKBACK_DAYS
from blotter.schemas import REPORTS
from blotter.workspace import materialize

# Distance band labels, and time band labels with their inclusive upper bounds in days.
DISTANCE_BANDS = ("same", "close", "near")
GAP_BANDS = {"0": 0, "1-7": 7, "8-14": 14}
LAST_GAP_BAND = "15+"


def repeat_locations(
    reports: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    min_reports: int = 3,
    quick_repeat_days: int = 7,
) -> DataFrame:
    """Find repeatedly reported exact locations, and count reports within `quick_repeat_days` of the previous one.

    Every report after the first on a date is a quick repeat, so the window only has to sort each location's daily
    aggregates rather than its individual reports.
    """
    recent = filter_located(filter_lookback(completed_reports(reports), days, as_of))
    daily = recent.groupBy(*LOCATION_COLUMNS, F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("reports"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    gap = F.col("first_at") - F.lag("last_at").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("day")
    )
    non_quick_count = F.when(
        gap <= interval_literal(timedelta(days=quick_repeat_days)), 0
    ).otherwise(1)
    daily = daily.withColumn("quick", F.col("reports") - non_quick_count)
    locations = daily.groupBy(*LOCATION_COLUMNS).agg(
        F.sum("reports").alias("report_count"),
        F.count("*").cast("int").alias("active_days"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("quick").alias("quick_repeats"),
    )
    coordinates = {
        axis: exact_degrees(axis).cast(REPORTS[axis]) for axis in LOCATION_COLUMNS
    }
    share = F.col("report_count") / recent.agg(F.count("*")).scalar()
    return locations.filter(F.col("report_count") >= min_reports).withColumns(
        {**coordinates, "share": share}
    )


def find_incident_chains(
    incidents: DataFrame,
    eps: float = EPS,
    max_gap: timedelta = timedelta(hours=48),
    min_reports: int = 3,
) -> DataFrame:
    """Find chains of same-category reports, with each link within `eps` in distance and `max_gap` in calendar time."""
    geo_space = neighborhood(eps)
    max_gap_micros = max_gap // timedelta(microseconds=1)
    time_axis = Axis(
        "moment",
        cell_width=double(max_gap_micros * (1 - GRID_MARGIN)),
        reach=double(max_gap_micros),
    )
    space = Space(
        (*geo_space.axes, time_axis), f"{geo_space.rule} AND {{2}} <= {max_gap_micros}"
    )

    points = _distinct_report_categories(incidents).withColumn(
        "moment", epoch_micros("created_at")
    )
    # With a minimum of one sample, every point is a core point and the clusters are the connected components.
    clustered = dbscan(points, space, 1, ["category"], key="report_id", label=None)
    locations = clustered.groupBy("category", "root_id", *LOCATION_COLUMNS).agg(
        F.count("*").alias("reports"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    chains = locations.groupBy("category", "root_id").agg(
        F.sum("reports").alias("report_count"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count("*").alias("location_count"),
    )
    return chains.filter(F.col("report_count") >= min_reports)


def count_near_repeat_pairs(incidents: DataFrame, eps: float = EPS) -> DataFrame:
    """Count same-category report pairs by distance band and time band, giving the contingency table for a Knox test.

    Pairs are counted without being enumerated. Reports with the same location and date collapse into one weighted
    point, and two bounding boxes whose pairs all fall in one band are counted in a single step.
    """
    reports = _distinct_report_categories(incidents).withColumn(
        "day", F.unix_date(F.to_date("created_at"))
    )
    points = deduplicate_points(
        reports, [*LOCATION_COLUMNS, "day"], ["category"], key="report_id"
    )
    return count_pairs(
        points,
        LOCATION_COLUMNS,
        "category",
        (0, eps / 2, eps),
        "day",
        list(GAP_BANDS.values()),
    ).select(
        "category",
        F.lit(list(DISTANCE_BANDS))[F.col("ring")].alias("distance_band"),
        F.lit([*GAP_BANDS, LAST_GAP_BAND])[F.col("gap")].alias("gap_band"),
        F.col("pairs").alias("pair_count"),
    )


def category_colocation(incidents: DataFrame, eps: float = EPS) -> DataFrame:
    """For each pair of categories, count the reports in the first that are near a different report in the second."""
    reports = materialize(_distinct_report_categories(incidents).drop("created_at"))
    points = materialize(
        deduplicate_points(reports, LOCATION_COLUMNS, ["category"], key="report_id")
    )
    targets = points.withColumnRenamed("category", "near_category")

    # A category matches every report at a location unless its only point in range is one of those same reports.
    match_condition = (
        "point.weight > 1 OR point.latitude != latitude OR point.longitude != longitude"
    )
    tree = BoxTree.build(targets, neighborhood(eps), labels=["near_category"])
    # Matches outnumber the points several times over, so carry along all columns needed for counting to avoid a join.
    probes = points.select("category", *LOCATION_COLUMNS, "weight")
    matches = materialize(tree.labels_in_reach(probes, probes.columns, match_condition))
    same_category_matches = matches.filter("category = near_category AND weight = 1")
    isolated = targets.filter("weight = 1").join(
        same_category_matches, [*LOCATION_COLUMNS, "near_category"], "left_anti"
    )

    pair_keys = ["category", "near_category"]
    isolated_matches = probes.join(
        isolated.select(*LOCATION_COLUMNS, "near_category"), list(LOCATION_COLUMNS)
    )
    all_matches = matches.unionByName(isolated_matches).select(*pair_keys, "weight")
    self_matches = reports.join(
        isolated.selectExpr("id AS report_id", "near_category"), "report_id"
    )
    adjusted_matches = all_matches.unionByName(
        self_matches.select(*pair_keys, F.lit(-1).alias("weight"))
    )
    return (
        adjusted_matches.groupBy(*pair_keys)
        .agg(F.sum("weight").alias("near_reports"))
        .filter("near_reports > 0")
        .join(
            points.groupBy("category").agg(F.sum("weight").alias("category_reports")),
            "category",
        )
        .withColumn("share", F.col("near_reports") / F.col("category_reports"))
    )


def _distinct_report_categories(incidents: DataFrame) -> DataFrame:
    return aggregate_by_report_and_category(incidents).select(
        "report_id", "category", *LOCATION_COLUMNS, "created_at"
    )
