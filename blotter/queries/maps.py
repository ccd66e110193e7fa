"""Spatial queries that do not use clustering: map layers, repeat locations and distinct location counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.history import update_location_sketches
from blotter.plans import maps, near_repeats, outbreaks, patrols, sketches
from blotter.plans.audits import LOOKBACKS
from blotter.queries.common import (
    load_all_incidents,
    load_hotspot_incidents,
    get_target_folder_store,
    with_default_run_time,
)
from blotter.sources.stores import read_source
from blotter.sources.tables import PartitionedTable


@with_default_run_time()
def heatmap_tiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Aggregate the last 30 days of incidents by map tile and write `heatmap_tiles`, partitioned by zoom level."""
    tiles_table = PartitionedTable(
        spark,
        get_target_folder_store(spark, target).path("heatmap_tiles"),
        maps.TILES_SCHEMA,
        "zoom",
    )
    tiles_table.replace_all(
        maps.heatmap_tiles(load_hotspot_incidents(spark, source, run_time))
    )
    return tiles_table.read()


@with_default_run_time()
def density_surface(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Compute a kernel density estimate of incidents on a fine grid."""
    return maps.density_surface(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def significant_cells(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return grid cells whose neighborhood incident count is significantly above the regional baseline."""
    return maps.significant_cells(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def space_time_scan(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Detect emerging outbreaks: areas with more recent reports than expected from their baseline and the overall trend."""
    return outbreaks.space_time_scan(read_source(spark, source, "reports"), run_time)


@with_default_run_time()
def patrol_coverage(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Rank patrol sites by marginal coverage of recent incidents, and include the cumulative share covered."""
    return patrols.patrol_coverage(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def map_sample(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return a weighted sample of recent reports for plotting, downsampling dense areas and keeping sparse ones in full."""
    return maps.map_sample(read_source(spark, source, "reports"), run_time)


@with_default_run_time()
def repeat_locations(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find exact coordinates with many reports, such as repeatedly targeted addresses and default map pins."""
    return near_repeats.repeat_locations(
        read_source(spark, source, "reports"), run_time
    )


@with_default_run_time()
def approx_distinct_locations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    changed_days: int = max(LOOKBACKS),
) -> DataFrame:
    """Write daily sketches to `daily_locations` and estimate distinct locations per category and lookback window.

    Subsequent runs against the same target can read only the last `changed_days` days and reuse older sketches.
    """
    start_date = run_time.date() - timedelta(days=changed_days)
    daily_sketches_df = update_location_sketches(
        load_all_incidents(spark, source),
        get_target_folder_store(spark, target),
        start_date,
    )
    return sketches.estimate_distinct_locations(
        daily_sketches_df, run_time.date(), LOOKBACKS
    )
