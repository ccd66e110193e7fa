"""Queries that profile hotspots and track their week-over-week changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.history import backfill_hotspots
from blotter.plans import hotspot_history, hotspot_profiles
from blotter.plans.hotspot_history import weekly_run_times
from blotter.plans.hotspot_profiles import member_locations
from blotter.queries.common import (
    WEEK,
    load_all_incidents,
    load_hotspot_incidents,
    get_target_folder_store,
    with_default_run_time,
)

WEEKLY_RUNS = 5


@with_default_run_time()
def hotspot_median_centers(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each hotspot's geometric median: the point that minimizes the total distance to its incidents."""
    return hotspot_profiles.median_centers(
        member_locations(load_hotspot_incidents(spark, source, run_time))
    )


@with_default_run_time()
def hotspot_extent(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each hotspot's spatial extent and the number of its incidents within the published radius."""
    return hotspot_profiles.compute_hotspot_extents(
        member_locations(load_hotspot_incidents(spark, source, run_time))
    )


@with_default_run_time()
def hotspot_outline(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the vertices of each hotspot's convex hull for map rendering."""
    return hotspot_profiles.compute_hotspot_hulls(
        member_locations(load_hotspot_incidents(spark, source, run_time))
    )


@with_default_run_time()
def hotspot_category_mix(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each hotspot's category distribution, with each category's lift over its overall share."""
    return hotspot_profiles.category_mix(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def hotspot_weekly_risk(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the risk level per hotspot, day of week and hour."""
    return hotspot_profiles.weekly_risk(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def top_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the top ten hotspots per primary category, ranked by total severity."""
    return hotspot_profiles.top_hotspots(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def nearest_hotspot(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find the nearest hotspot for each recent report that is not assigned to one."""
    return hotspot_profiles.nearest_hotspots(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def hotspot_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill `hotspot_history` with the last five weekly runs, skipping existing runs unless `redo` is set."""
    path = get_target_folder_store(spark, target).path("hotspot_history")
    return backfill_hotspots(
        load_all_incidents(spark, source),
        weekly_run_times(run_time, WEEKLY_RUNS),
        path,
        redo,
    )


@with_default_run_time()
def hotspot_lifecycle(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Classify hotspot changes since last week as new, ended, continued, merged, split or regrouped."""
    return hotspot_history.compute_lifecycle(
        load_all_incidents(spark, source), run_time - WEEK, run_time
    )


@with_default_run_time()
def hotspot_tracks(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Track hotspots across the last five weekly runs, assigning each a stable identifier and an age."""
    return hotspot_history.track_hotspots(
        load_all_incidents(spark, source), weekly_run_times(run_time, WEEKLY_RUNS)
    )


@with_default_run_time()
def hotspot_hit_rate(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Backtest hotspots: return the share of the last week's incidents within hotspots detected before that week."""
    return hotspot_history.hit_rate(load_all_incidents(spark, source), run_time)
