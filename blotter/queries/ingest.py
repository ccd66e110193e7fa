"""Ingestion queries for CSV exports, change feeds, version history and the incident store."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.jobs import ingest
from blotter.jobs.incident_store import IncidentStore
from blotter.plans.feeds import reports_at, build_version_history
from blotter.queries.common import (
    WEEK,
    feed_end_time,
    read_tables,
    get_target_folder_store,
    get_target_store,
    with_default_run_time,
)
from blotter.sources.exports import read_export_lines
from blotter.sources.stores import read_source


def load_report_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load valid lines from CSV exports, quarantine invalid ones, and return the outcome of each line."""
    return ingest.load_export(
        _load_export_lines(spark, source, csv_folder), get_target_store(spark, target)
    ).rows


def upsert_report_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert exported reports into a stored copy of `reports`, keeping the latest version of each report."""
    lines_df = _load_export_lines(spark, source, csv_folder)
    return ingest.upsert_export(
        read_source(spark, source, "reports"), lines_df, get_target_store(spark, target)
    ).rows


def merge_report_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the inserts, updates and deletes of `report_changes` into a stored copy of `reports`."""
    reports, changes = read_tables(spark, source, "reports", "report_changes")
    return ingest.merge_changes(reports, changes, get_target_store(spark, target)).rows


def report_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every version of each report, with its validity interval, to `report_versions` (SCD Type 2)."""
    store = get_target_store(spark, target)
    store.replace(
        "report_versions",
        build_version_history(*read_tables(spark, source, "reports", "report_changes")),
    )
    return store.read("report_versions")


@with_default_run_time(lambda spark: feed_end_time(spark) - WEEK / 2)
def reports_as_of(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return a point-in-time snapshot of `reports`, flagging rows whose state the history cannot determine.

    `run_time` defaults to half a week before the end of the change feed.
    """
    return reports_at(
        *read_tables(spark, source, "reports", "report_changes"), run_time
    )


@with_default_run_time()
def incident_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write the last 90 days of incidents to `incidents`, a date-partitioned table shared by all three jobs."""
    store = IncidentStore(
        spark, get_target_folder_store(spark, target).path("incidents")
    )
    store.rebuild(*read_tables(spark, source, "reports", "report_analysis"), run_time)
    return store.table.read()


@with_default_run_time(feed_end_time)
def incident_store_upkeep(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply `report_changes` to `incidents` and return a change summary per date partition.

    If the store is incomplete for `run_time`, it is first rebuilt as of one week earlier.
    """
    reports, analysis, changes = read_tables(
        spark, source, "reports", "report_analysis", "report_changes"
    )
    store = IncidentStore(
        spark, get_target_folder_store(spark, target).path("incidents")
    )
    if not store.covers(run_time):
        store.rebuild(reports, analysis, run_time - WEEK)
    return store.apply_changes(changes, analysis, run_time)


@with_default_run_time()
def incremental_incident_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    missed_days: int = 2,
) -> DataFrame:
    """Update `incidents` with daily incremental loads and return a change summary per load and date partition.

    Catch-up loads for the previous `missed_days` days run first, skipping any the store has already reached.
    Each catch-up load reads only the rows written at or before its load time.
    """
    reports, analysis = read_tables(spark, source, "reports", "report_analysis")
    store = IncidentStore(
        spark, get_target_folder_store(spark, target).path("incidents")
    )
    load_summaries = []
    for days_ago in range(missed_days, -1, -1):
        load_time = run_time - timedelta(days=days_ago)
        if days_ago and (store.as_of() or datetime.min) >= load_time:
            continue
        source_dfs = (
            (
                df.filter(
                    F.col(timestamp_col).cast("timestamp_ntz") <= timestamp(load_time)
                )
                if days_ago
                else df
            )
            for df, timestamp_col in (
                (reports, "updated_at"),
                (analysis, "analyzed_at"),
            )
        )
        load_summaries.append(
            store.load(*source_dfs, load_time).rows.select(
                timestamp(load_time).alias("load_time"), "*"
            )
        )
    return reduce(DataFrame.union, load_summaries)


def _load_export_lines(
    spark: SparkSession, source: str, csv_folder: str | None
) -> DataFrame:
    return (
        read_export_lines(spark, csv_folder)
        if csv_folder
        else read_source(spark, source, "report_export_lines")
    )
