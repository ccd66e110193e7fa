"""Temporal incident queries: views of the weekly time slots, and daily trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.history import backfill_slots, merge_slots
from blotter.jobs.refresh import TEMPORAL
from blotter.plans import temporal_views, trends
from blotter.queries.common import (
    WEEK,
    load_all_incidents,
    get_target_folder_store,
    get_target_store,
    load_temporal_incidents,
    with_default_run_time,
)
from blotter.sources.stores import read_source


def temporal_backfill(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill `temporal_history` with the risk-rated slots of every run in `refresh_runs`."""
    path = get_target_folder_store(spark, target).path("temporal_history")
    return backfill_slots(
        load_all_incidents(spark, source),
        read_source(spark, source, "refresh_runs"),
        path,
    )


@with_default_run_time()
def temporal_snapshot_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge new slots into the temporal table, seeded with last week's if missing, and return each slot's change."""
    incidents = load_all_incidents(spark, source)
    store = get_target_store(spark, target)
    if not store.exists(TEMPORAL.table):
        merge_slots(incidents, store, run_time - WEEK)
    return merge_slots(incidents, store, run_time).rows


@with_default_run_time()
def temporal_rollup(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return dashboard totals for every combination of weekday, hour and category."""
    return temporal_views.rollup_slots(load_temporal_incidents(spark, source, run_time))


@with_default_run_time()
def high_risk_windows(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each category's windows of consecutive high-risk hours, for shift planning."""
    return temporal_views.high_risk_windows(
        load_temporal_incidents(spark, source, run_time)
    )


@with_default_run_time()
def regional_temporal_patterns(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the risk-rated weekly slots for each one-degree region."""
    return temporal_views.regional_patterns(
        load_temporal_incidents(spark, source, run_time)
    )


@with_default_run_time()
def daily_category_trend(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return daily incident counts per category, with the week-over-week change."""
    return trends.daily_category_trend(load_all_incidents(spark, source), run_time)


@with_default_run_time()
def cell_spikes(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the days on which a grid cell's report count spiked above its trailing four-week baseline."""
    return trends.detect_cell_spikes(read_source(spark, source, "reports"), run_time)
