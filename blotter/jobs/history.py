"""Preserve the history that a refresh overwrites: per-run snapshots, daily sketches and diffs between runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.jobs.refresh import TEMPORAL, published
from blotter.plans import hotspot_history, sketches, temporal, temporal_views
from blotter.plans.incidents import filter_historical_lookback, filter_categorized
from blotter.reporting import JobResult, log_job_result
from blotter.sources.stores import Store
from blotter.sources.tables import PartitionedTable
from blotter.workspace import materialize_with_count, materialize_with_metrics

log = logging.getLogger(__name__)

DAILY_LOCATIONS = "daily_locations"


def backfill_hotspots(
    incidents: DataFrame,
    run_times: Sequence[datetime],
    path: str,
    redo: bool = False,
    runs_per_job: int = 8,
) -> DataFrame:
    """Write each run's hotspots to its own partition under `path`, and return the full history.

    Existing runs are skipped unless `redo` is set, so an interrupted backfill resumes where it stopped.
    """
    history = PartitionedTable(
        incidents.sparkSession, path, hotspot_history.HOTSPOT_HISTORY_SCHEMA, "run_time"
    )
    partition_by_run = {
        datetime.fromisoformat(value): value for value in history.partitions()
    }
    pending = sorted({run for run in run_times if redo or run not in partition_by_run})
    for start in range(0, len(pending), runs_per_job):
        batch = pending[start : start + runs_per_job]
        partitions_to_replace = [
            partition_by_run[run] for run in batch if run in partition_by_run
        ]
        history.replace(
            hotspot_history.hotspot_snapshots(incidents, batch), partitions_to_replace
        )
        log.info("hotspot history: wrote %d runs up to %s", len(batch), batch[-1])
    return history.read()


def backfill_slots(incidents: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Write each logged run's risk-rated slots to its own partition under `path`, and return the full history."""
    history = PartitionedTable(
        incidents.sparkSession, path, temporal_views.SLOT_HISTORY_SCHEMA, "run_id"
    )
    run_id = F.col("run_id").cast("string")
    # Safe to collect: the row count is bounded by the number of history partitions.
    partitions_to_replace = [
        value
        for (value,) in runs.filter(run_id.isin(sorted(history.partitions())))
        .select(run_id)
        .collect()
    ]
    history.replace(
        temporal_views.slot_snapshots(incidents, runs), partitions_to_replace
    )
    return history.read()


def update_location_sketches(
    incidents: DataFrame, target: Store, since: date
) -> DataFrame:
    """Recompute the `daily_locations` sketches from `since` onwards, keep earlier days, and return the full table."""
    recent_incidents = incidents.filter(
        F.col("created_at") > timestamp(datetime.combine(since, time()))
    )
    daily_sketches = sketches.daily_location_sketches(recent_incidents)
    if target.exists(DAILY_LOCATIONS):
        daily_sketches = daily_sketches.unionByName(
            target.read(DAILY_LOCATIONS).filter(F.col("day") < since)
        )
    target.replace(DAILY_LOCATIONS, daily_sketches)
    return target.read(DAILY_LOCATIONS)


def merge_slots(incidents: DataFrame, target: Store, run_time: datetime) -> JobResult:
    """Update the target's temporal table to its state as of `run_time`, and return the per-slot diff.

    The table is overwritten in full, and only if a slot has changed. A run that produces no slots is a no-op.
    """
    incidents_as_of = filter_categorized(
        filter_historical_lookback(incidents, temporal.LOOKBACK_DAYS, run_time)
    )
    new_slots, slot_count = materialize_with_count(
        temporal.temporal_table(temporal.weekly_slot_stats(incidents_as_of), run_time)
    )
    old_slots = published(target, TEMPORAL)
    changes, metrics = materialize_with_metrics(
        temporal_views.diff_slots(old_slots, new_slots if slot_count else old_slots),
        changed=F.count_if(F.col("action") != "none"),
        escalated=F.count_if("escalated"),
    )
    if metrics["changed"]:
        target.replace(TEMPORAL.table, new_slots, "id")
    return log_job_result("temporal slots", changes, metrics)
