"""Data quality checks and audits for the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import validation
from blotter.plans import audits, quality, sketches
from blotter.queries.common import (
    read_tables,
    get_target_folder_store,
    get_target_store,
    with_default_run_time,
)
from blotter.sources.stores import read_source


@with_default_run_time()
def validate_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Quarantine reports with an invalid location, timestamp or status, and return the rules each one violates."""
    reports = read_source(spark, source, "reports")
    return validation.validate_reports(
        reports, get_target_store(spark, target), run_time
    ).rows


def validate_analyses(spark: SparkSession, source: str) -> DataFrame:
    """Return reports whose analyses are missing, orphaned, duplicated, conflicting or out of range."""
    return validation.validate_analyses(
        *read_tables(spark, source, "reports", "report_analysis")
    ).rows


def latest_analysis(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each report's most recent analysis to `latest_analysis`."""
    store = get_target_store(spark, target)
    store.replace(
        "latest_analysis",
        quality.latest_analysis(read_source(spark, source, "report_analysis")),
    )
    return store.read("latest_analysis")


def harmonize_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write analyses with standardized categories to `report_analysis`, and the spelling variants alongside it.

    If `target` is the source folder, downstream jobs read the standardized version; the raw file is not modified.
    """
    analysis = read_source(spark, source, "report_analysis")
    return validation.standardize_categories(
        analysis, get_target_folder_store(spark, target)
    ).rows


def duplicate_reports(spark: SparkSession, source: str) -> DataFrame:
    """Return reports that were resubmitted under a new id, each paired with its original."""
    return quality.find_duplicate_reports(read_source(spark, source, "reports"))


def swapped_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return reports whose latitude and longitude are likely swapped."""
    return quality.find_swapped_coordinates(read_source(spark, source, "reports"))


@with_default_run_time()
def job_input_funnel(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Count the rows remaining after each input filter, for each of the three jobs."""
    return audits.job_input_funnel(
        *read_tables(spark, source, "reports", "report_analysis"), run_time
    )


def late_arrival_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the new reports that arrived late or missed a lookback window, per six-hourly refresh."""
    return audits.count_late_arrivals(
        *read_tables(spark, source, "reports", "report_changes")
    )


def approx_analysis_delay(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate percentiles of the delay between a report and its analysis, per category."""
    return sketches.analysis_delays(
        *read_tables(spark, source, "reports", "report_analysis")
    )
