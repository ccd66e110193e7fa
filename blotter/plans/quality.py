"""Data quality checks for invalid reports, invalid analyses and duplicate submissions."""

from __future__ import annotations

import string
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import EPOCH, period_index, seconds_between, timestamp
from blotter.functions.geo import is_valid_coordinate
from blotter.operators.sessions import aggregate_event_spans, with_session
from blotter.operators.skew import salted_join
from blotter.plans.incidents import (
    COMPLETED_STATUSES,
    HIGHEST_SEVERITY,
    LOWEST_SEVERITY,
    LOCATION_COLUMNS,
    REGION,
    REGIONS_PER_DEGREE,
    is_completed,
    filter_located,
    with_cell,
)
from blotter.schemas import REPORT_ANALYSIS, require_columns
from blotter.workspace import materialize


def report_rules(as_of: datetime) -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    latitude, longitude, created_at, status = map(
        F.col, (*LOCATION_COLUMNS, "created_at", "report_status")
    )
    normalized_status = F.translate(
        F.trim(status), string.ascii_uppercase, string.ascii_lowercase
    )
    return {
        "no_location": latitude.isNull() & longitude.isNull(),
        "half_location": latitude.isNull() != longitude.isNull(),
        "out_of_range": ~is_valid_coordinate(),
        "zero_location": (latitude == 0) & (longitude == 0),
        "no_time": created_at.isNull(),
        "future_time": created_at > timestamp(as_of),
        "no_status": status.isNull() | (status == ""),
        "status_spelling": ~is_completed()
        & normalized_status.isin(*COMPLETED_STATUSES),
    }


def with_rule_violations(reports: DataFrame, as_of: datetime) -> DataFrame:
    """Add a `rules` array with the names of the `report_rules` that each report violates."""
    require_columns(
        reports, "reports", "id", *LOCATION_COLUMNS, "created_at", "report_status"
    )
    violations = (
        F.when(condition, name) for name, condition in report_rules(as_of).items()
    )
    return reports.withColumn("rules", F.array_compact(F.array(*violations)))


def find_swapped_coordinates(reports: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Find reports whose latitude and longitude appear to be swapped, which a range check can miss.

    A report is flagged if swapping them puts it in a one-degree region with at least `min_ratio` times as many reports.
    """
    require_columns(reports, "reports", "id", *LOCATION_COLUMNS)
    gridded = with_cell(
        filter_located(reports).selectExpr("id AS report_id", *LOCATION_COLUMNS),
        REGION,
        REGIONS_PER_DEGREE,
    )
    region_counts = materialize(
        gridded.groupBy(*REGION).agg(F.count("*").alias("region_reports"))
    )
    swapped_counts = region_counts.toDF(*reversed(REGION), "swapped_region_reports")
    suspect_regions = region_counts.join(swapped_counts, list(REGION)).filter(
        f"swapped_region_reports >= {min_ratio} * region_reports"
    )
    return salted_join(gridded, materialize(suspect_regions), REGION).drop(*REGION)


def find_analysis_problems(reports: DataFrame, analysis: DataFrame) -> DataFrame:
    """Find report ids with missing, multiple, invalid or orphaned analyses, with counts of the affected rows."""
    require_columns(reports, "reports", "id", "report_status")
    require_columns(analysis, "report_analysis", *REPORT_ANALYSIS)
    severity_in_range = f"severity BETWEEN {LOWEST_SEVERITY} AND {HIGHEST_SEVERITY}"
    distinct_analyses = analysis.groupBy(*REPORT_ANALYSIS).agg(
        F.count("*").alias("copies")
    )
    counts = distinct_analyses.groupBy("report_id").agg(
        F.expr("sum(copies) AS analysis_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr("count(DISTINCT category) AS distinct_categories"),
        F.expr("sum(if(category IS NULL, copies, 0)) AS null_category_rows"),
        F.expr(f"sum(if({severity_in_range}, 0, copies)) AS bad_severity_rows"),
    )
    report_statuses = reports.select(
        F.col("id").alias("report_id"),
        F.coalesce(is_completed(), F.lit(False)).alias("completed"),
    )
    return (
        counts.join(report_statuses, "report_id", "full")
        .filter("completed OR analysis_rows IS NOT NULL")
        .fillna(0, counts.columns[1:])
        .selectExpr(*counts.columns, "completed IS NULL AS is_orphan")
        .filter(
            "analysis_rows != 1 OR null_category_rows > 0 OR bad_severity_rows > 0 OR is_orphan"
        )
    )


def latest_analysis(analysis: DataFrame) -> DataFrame:
    """Return each report's latest analysis, breaking ties by highest severity, then smallest category (nulls last)."""
    require_columns(analysis, "report_analysis", *REPORT_ANALYSIS)
    ascending_keys = (
        timestamp(EPOCH) - F.col("analyzed_at"),
        -F.col("severity").cast("bigint"),
        F.col("category"),
    )
    sort_key = F.struct(
        *(part for key in ascending_keys for part in (key.isNull(), key))
    )
    latest_record = F.min_by(
        F.struct("category", "severity", "analyzed_at"), sort_key
    ).alias("chosen")
    latest = analysis.groupBy("report_id").agg(
        latest_record, (F.count("*") - 1).alias("superseded_rows")
    )
    return latest.select("report_id", "chosen.*", "superseded_rows")


def find_duplicate_reports(
    reports: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find reports with the same location and description as one sent at most `max_gap` earlier, with the original."""
    require_columns(
        reports, "reports", "id", *LOCATION_COLUMNS, "created_at", "description"
    )
    eligible = filter_located(reports).filter(
        "created_at IS NOT NULL AND description != ''"
    )
    # Compare by a hash of the full content to avoid shuffling the descriptions.
    content_hash = F.unhex(
        F.sha2(F.concat_ws(",", *LOCATION_COLUMNS, "description"), 256)
    )
    hashed = materialize(
        eligible.select("id", "created_at", content_hash.alias("content"))
    )

    spans = aggregate_event_spans(
        hashed,
        ["content"],
        "created_at",
        max_gap,
        first_id=F.min(F.struct("created_at", "id"))["id"],
    )
    session_window = Window.partitionBy("content", "session")
    sessions = with_session(spans, ["content"], max_gap).select(
        "content",
        "period",
        F.min(F.struct("first_at", "first_id")).over(session_window).alias("original"),
        F.sum("event_count").over(session_window).alias("run_size"),
    )
    bucketed = hashed.withColumn("period", period_index("created_at", max_gap))
    return (
        salted_join(bucketed, sessions.filter("run_size > 1"), ["content", "period"])
        .filter("id != original.first_id")
        .select(
            F.col("id").alias("report_id"),
            F.col("original.first_id").alias("original_id"),
            seconds_between("original.first_at", "created_at").alias("seconds_after"),
        )
    )
