"""Run the streaming jobs on a replay of the stored tables until all available input is processed.

A call with the same `target` resumes where the previous one stopped and processes the rows added since, using its
own run time. For a live feed, pass any streaming DataFrame to the classes in `blotter.streaming`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.clock import timestamp
from blotter.jobs.refresh import combine_findings, published, read_published_findings
from blotter.plans.audits import REFRESH_INTERVAL
from blotter.plans.feeds import REPORT_VALUE_COLUMNS
from blotter.queries.common import (
    feed_end_time,
    load_hotspot_incidents,
    read_tables,
    get_target_folder_store,
    with_default_run_time,
)
from blotter.schemas import (
    ANALYSIS_MESSAGES,
    REPORT_ANALYSIS,
    REPORT_CHANGES,
    REPORTS,
    select_fields,
)
from blotter.sources.replay import replay_as_stream
from blotter.sources.stores import CatalogStore, open_store, read_source
from blotter.streaming.cells import CellBursts, CellWindows
from blotter.streaming.correlations import CorrelationUpdater
from blotter.streaming.hotspots import HotspotAlerts, HotspotUpdater
from blotter.streaming.ingest import AnalysisIngest, ReportAnalysisJoin, ReportUpsert
from blotter.streaming.live import LiveRefresh
from blotter.streaming.refresh import StreamingRefresh, StreamingSlots
from blotter.streaming.runner import StreamingJob
from blotter.workspace import materialize

FEED_SCHEMAS = {
    "reports": select_fields(REPORTS, "id", *REPORT_VALUE_COLUMNS, "updated_at"),
    "report_analysis": REPORT_ANALYSIS,
    "report_changes": REPORT_CHANGES,
    "analysis_messages": ANALYSIS_MESSAGES,
}

# Trigger one refresh midway through the feeds, one at their end after a long gap, and one with no new data.
LIVE_SCHEDULE = (timedelta(days=-4), timedelta(), REFRESH_INTERVAL)


@with_default_run_time()
def refresh_from_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the three result tables after each micro-batch of reports, and return the final rows."""
    store = get_target_folder_store(spark, target)
    job = StreamingRefresh(
        open_store(spark, source),
        store,
        store.path("streaming_refresh"),
        lambda: run_time,
    )
    _run_job_on_replay(job, spark, source, "reports")
    return read_published_findings(store)


@with_default_run_time(feed_end_time)
def live_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    database: str | None = None,
    delays: Sequence[timedelta] = LIVE_SCHEDULE,
) -> DataFrame:
    """Consume both feeds on a simulated clock, publish to the catalog at each trigger, and return every snapshot.

    Tables are published to `database`. The default database is named after the target and stored under it.
    """
    folder = get_target_folder_store(spark, target).path("live_refresh")
    catalog_store = CatalogStore(
        spark, database or f"live_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    )
    catalog_store.ensure_database(f"{folder}/published")
    static_tables = read_tables(spark, source, "reports", "report_analysis")
    snapshots = []
    feeds = _create_replay_streams(
        spark, source, folder, "report_changes", "analysis_messages"
    )
    for trigger_time in (run_time + delay for delay in delays):
        job = LiveRefresh(*static_tables, catalog_store, folder, trigger_time)
        # The static tables are the same for every trigger, so only the first compares them with the job's copy.
        start_query = job.resume if snapshots else job.start
        start_query(*feeds, every=None).awaitTermination()
        findings = combine_findings(partial(published, catalog_store), ["last_updated"])
        snapshots.append(
            materialize(findings.select(timestamp(trigger_time).alias("run_time"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


def stream_analysis_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and store valid JSON analysis messages, quarantine the rest, and return each message's outcome."""
    job = AnalysisIngest(
        spark, get_target_folder_store(spark, target).path("analysis_ingest")
    )
    _run_job_on_replay(job, spark, source, "analysis_messages")
    return job.result()


def stream_report_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the latest state of each report from a change feed with duplicate and out-of-order events."""
    job = ReportUpsert(
        spark, get_target_folder_store(spark, target).path("report_upsert")
    )
    _run_job_on_replay(job, spark, source, "report_changes")
    return job.result()


def stream_report_analysis_join(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Left join each new report to the analysis messages received within six hours."""
    job = ReportAnalysisJoin(
        spark, get_target_folder_store(spark, target).path("report_analysis_join")
    )
    _run_job_on_replay(job, spark, source, "report_changes", "analysis_messages")
    return job.settle()


@with_default_run_time()
def stream_temporal_patterns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally update the risk-rated weekly slots with each micro-batch of analyses."""
    folder = get_target_folder_store(spark, target).path("streaming_slots")
    job = StreamingSlots(read_source(spark, source, "reports"), folder, run_time)
    _run_job_on_replay(job, spark, source, "report_analysis")
    return job.result()


@with_default_run_time(feed_end_time)
def stream_hotspot_upkeep(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally update the hotspots from a change feed of inserted, relocated and deleted reports."""
    folder = get_target_folder_store(spark, target).path("hotspot_upkeep")
    job = HotspotUpdater(
        *read_tables(spark, source, "reports", "report_analysis"), folder, run_time
    )
    _run_job_on_replay(job, spark, source, "report_changes")
    return job.result()


@with_default_run_time(feed_end_time)
def stream_correlation_upkeep(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Incrementally update the clusters of related incidents and their flags from both feeds."""
    folder = get_target_folder_store(spark, target).path("correlation_upkeep")
    job = CorrelationUpdater(
        *read_tables(spark, source, "reports", "report_analysis"), folder, run_time
    )
    _run_job_on_replay(job, spark, source, "report_changes", "analysis_messages")
    return job.result()


@with_default_run_time()
def stream_hotspot_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Emit one alert for each change that places a completed report inside a known hotspot."""
    job = HotspotAlerts(
        load_hotspot_incidents(spark, source, run_time),
        get_target_folder_store(spark, target).path("alerting"),
    )
    _run_job_on_replay(job, spark, source, "report_changes")
    return job.result()


def stream_cell_windows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return grid cells with five or more reports in a 24-hour window that slides every six hours."""
    job = CellWindows(spark, get_target_folder_store(spark, target).path("busy_cells"))
    _run_job_on_replay(job, spark, source, "reports")
    return job.result()


def stream_cell_bursts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return bursts of three or more reports in one grid cell, which usually indicate a single ongoing event."""
    job = CellBursts(spark, get_target_folder_store(spark, target).path("cell_bursts"))
    _run_job_on_replay(job, spark, source, "reports")
    return job.result()


def _run_job_on_replay(
    job: StreamingJob, spark: SparkSession, source: str, *names: str
) -> None:
    job.start(
        *_create_replay_streams(spark, source, job.folder, *names)
    ).awaitTermination()


def _create_replay_streams(
    spark: SparkSession, source: str, folder: str, *names: str
) -> list[DataFrame]:
    tables = read_tables(spark, source, *names)
    return [
        replay_as_stream(table, f"{folder}/replayed_{name}", FEED_SCHEMAS[name])
        for name, table in zip(names, tables)
    ]
