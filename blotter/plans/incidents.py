"""Join reports with their analyses to build incidents, the input to all downstream analytics.

A completed report yields one incident per analysis, or a single incident if it has none. Incidents are stored as
partial aggregates: rows with `incident_count`, `severity_sum` and `max_severity` that each represent one or more
incidents. These aggregates can be merged, so every step can pre-aggregate its input before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import day_of_week, hour_of_day, timestamp
from blotter.functions.columns import ColumnOrName
from blotter.functions.exact import rounded_mean
from blotter.functions.geo import grid_index
from blotter.operators.sieve import sparse_join
from blotter.operators.skew import find_hot_keys, remembered_hot_keys
from blotter.schemas import require_columns
from blotter.workspace import (
    broadcast_if_small,
    get_known_size,
    materialize,
    mark_rereadable,
)

# Statuses that mark a report as completed, and the defaults used when no analysis provides a value.
COMPLETED_STATUSES = ("complete", "completed")
DEFAULT_CATEGORY = "other"
DEFAULT_SEVERITY = 1

# Expected severity range. It is not enforced on the input.
LOWEST_SEVERITY, HIGHEST_SEVERITY = 1, 5

LOCATION_COLUMNS = ("latitude", "longitude")
WEEKLY_SLOT_COLUMNS = ("day_of_week", "hour_of_day")
ANALYSIS_RESULT_COLUMNS = ("report_id", "category", "severity")
AGGREGATE_COLUMNS = ("incident_count", "severity_sum", "max_severity")

# The three map grids, from fine to coarse: their index column names and their resolution in cells per degree.
CELL, CELLS_PER_DEGREE = ("cell_y", "cell_x"), 100
AREA, AREAS_PER_DEGREE = ("area_y", "area_x"), 10
REGION = ("region_lat", "region_lng")
REGIONS_PER_DEGREE = 1

# Prefilter the analysis table only if it has more than this many rows in total per selected report.
ANALYSES_PER_REPORT_ESTIMATE = 10

# Key and weight columns to pass to the distance operators for incident aggregates.
POINT_KWARGS = {"key": "report_id", "weight": "incident_count"}


def is_completed(statuses: Sequence[str] = COMPLETED_STATUSES) -> Column:
    """Check whether the report status exactly matches one of `statuses`."""
    return F.col("report_status").isin(*statuses)


def is_recent(days: int, as_of: datetime) -> Column:
    """Check whether a row was created strictly less than `days` before `as_of`. Future-dated rows count as recent."""
    return F.col("created_at") > timestamp(as_of - timedelta(days=days))


def is_located() -> Column:
    """Check whether both coordinates are non-null. Their range is not validated."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def filter_completed(
    df: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES
) -> DataFrame:
    """Keep only completed reports."""
    return df.filter(is_completed(statuses))


def filter_lookback(df: DataFrame, days: int, as_of: datetime) -> DataFrame:
    """Keep rows from the last `days`, pruning older partitions if the data is partitioned by `incident_date`."""
    if "incident_date" in df.columns:
        df = df.filter(F.col("incident_date") >= (as_of - timedelta(days=days)).date())
    return df.filter(is_recent(days, as_of))


def filter_historical_lookback(
    df: DataFrame, days: int, run_time: datetime
) -> DataFrame:
    """Apply the lookback window of a past run. Unlike a live run, it must exclude rows created after `run_time`."""
    return filter_lookback(df, days, run_time).filter(
        F.col("created_at") <= timestamp(run_time)
    )


def filter_created_between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep rows created between `start` (inclusive) and `end` (exclusive)."""
    return df.filter(
        (F.col("created_at") >= timestamp(start))
        & (F.col("created_at") < timestamp(end))
    )


def filter_located(df: DataFrame) -> DataFrame:
    """Keep rows that have both coordinates."""
    return df.filter(is_located())


def filter_categorized(incidents: DataFrame) -> DataFrame:
    """Keep incidents whose category comes from an analysis rather than the default."""
    return incidents.filter("categorized")


def completed_reports(reports: DataFrame) -> DataFrame:
    """Select `report_id`, `created_at` and the coordinates (as doubles) of completed reports. Supports streaming."""
    require_columns(
        reports, "reports", "id", *LOCATION_COLUMNS, "created_at", "report_status"
    )
    return filter_completed(reports).select(
        F.col("id").alias("report_id"),
        F.col("created_at").cast("timestamp_ntz"),
        *(F.col(name).cast("double") for name in LOCATION_COLUMNS),
    )


def enrich_reports(reports: DataFrame, analysis: DataFrame) -> DataFrame:
    """Return all incidents as aggregates with `report_id`, `created_at`, coordinates, `category` and `categorized`.

    Analyses of hot report ids are pre-aggregated before the join to avoid skew. Filters on the result are pushed
    down to both scans, and `filter_categorized` turns the join into an inner join.
    """
    return join_analyses(reports, analysis, hot_report_condition(analysis))


def join_analyses(
    reports: DataFrame, analysis: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Like `enrich_reports`, but pre-aggregate only where `is_hot` is true. If it is None, each row is one incident."""
    completed = completed_reports(reports)
    require_columns(analysis, "report_analysis", *ANALYSIS_RESULT_COLUMNS)
    counts = analysis.select(
        *ANALYSIS_RESULT_COLUMNS, F.lit(1).cast("bigint").alias("incident_count")
    )
    if is_hot is not None:
        counts = counts.filter(~is_hot).unionByName(
            count_analysis_results(analysis.filter(is_hot))
        )
    return join_analysis_counts(completed, counts)


def count_analysis_results(analysis: DataFrame) -> DataFrame:
    """Count the analyses for each distinct combination of `ANALYSIS_RESULT_COLUMNS`, as `incident_count`."""
    return analysis.groupBy(*ANALYSIS_RESULT_COLUMNS).agg(
        F.count("*").alias("incident_count")
    )


def join_analysis_counts(completed: DataFrame, analysis_counts: DataFrame) -> DataFrame:
    """Left join the output of `completed_reports` with `analysis_counts` to build incident aggregates."""
    incidents = fill_defaults(completed.join(analysis_counts, "report_id", "left"))
    severity_sum = F.col("severity") * F.col("incident_count")
    return incidents.withColumn("severity_sum", severity_sum).withColumnRenamed(
        "severity", "max_severity"
    )


def hot_report_condition(analysis: DataFrame) -> Column | None:
    """Return a condition matching reports with enough analyses to skew a join, or None if there are none."""
    require_columns(analysis, "report_analysis", "report_id")
    return (find_hot_keys if get_known_size(analysis) else remembered_hot_keys)(
        analysis, ["report_id"]
    )


def filter_analyses_by_reports(analysis: DataFrame, report_ids: DataFrame) -> DataFrame:
    """Keep analyses whose `report_id` is in `report_ids`, which is broadcast if small to avoid a shuffle."""
    return materialize(
        analysis.join(
            broadcast_if_small(report_ids).select("report_id"), "report_id", "left_semi"
        )
    )


def prefilter_analyses_by_lookback(
    analysis: DataFrame, reports: DataFrame, days: int, as_of: datetime
) -> DataFrame:
    """Keep analyses of completed reports from the last `days` if that filter is selective; otherwise keep all."""
    require_columns(analysis, "report_analysis", *ANALYSIS_RESULT_COLUMNS)
    recent_ids = filter_lookback(completed_reports(reports), days, as_of).select(
        "report_id"
    )
    if recent_ids.count() * ANALYSES_PER_REPORT_ESTIMATE >= analysis.count():
        return analysis
    return materialize(
        sparse_join(
            analysis.select(*ANALYSIS_RESULT_COLUMNS),
            recent_ids,
            ["report_id"],
            "left_semi",
        )
    )


def fill_defaults(joined: DataFrame) -> DataFrame:
    """Fill null analysis values with defaults, and record in `categorized` whether a category was provided."""
    defaults = {
        "category": DEFAULT_CATEGORY,
        "severity": DEFAULT_SEVERITY,
        "incident_count": 1,
    }
    filled = {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    return joined.withColumns({"categorized": F.col("category").isNotNull(), **filled})


def aggregate_incidents(
    incidents: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Aggregate incidents by `keys`. If `report_id` is present but not a key, its minimum identifies the group."""
    if "report_id" in incidents.columns and not any(
        isinstance(key, str) and key == "report_id" for key in keys
    ):
        extra_aggs = {"report_id": F.min("report_id"), **extra_aggs}
    return incidents.groupBy(*keys).agg(
        F.sum("incident_count").alias("incident_count"),
        F.sum("severity_sum").alias("severity_sum"),
        F.max("max_severity").alias("max_severity"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def with_hot_location_flag(incidents: DataFrame) -> DataFrame:
    """Add `at_busy_place`, true where the coordinates are a hot key. The input must be backed by immutable files."""
    is_hot = find_hot_keys(filter_located(incidents), LOCATION_COLUMNS)
    return incidents.withColumn(
        "at_busy_place", F.lit(False) if is_hot is None else is_hot
    )


def aggregate_sites(
    incidents: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate incidents by keys that include the location. Each of `extra_aggs` must be named after its input column.

    Most locations are reported once, so a full aggregation would shuffle every row and merge very few. If the input
    comes from `with_hot_location_flag`, only rows at hot locations are aggregated and the rest pass through.
    """
    if "at_busy_place" not in incidents.columns:
        return aggregate_incidents(incidents, *keys, **extra_aggs)
    hot_sites = aggregate_incidents(
        incidents.filter("at_busy_place"), *keys, **extra_aggs
    )
    return mark_rereadable(
        incidents.filter("NOT at_busy_place")
        .select(hot_sites.columns)
        .union(materialize(hot_sites))
    )


def aggregate_by_report_and_category(incidents: DataFrame) -> DataFrame:
    """Aggregate to one row per report and category, for jobs that must not double-count repeated analyses."""
    return aggregate_incidents(
        incidents, "report_id", "category", "created_at", *LOCATION_COLUMNS
    )


def mean_severity() -> Column:
    """Return the unrounded mean severity of an aggregate row, as used by the rating rules."""
    return F.col("severity_sum") / F.col("incident_count")


def clamp_severity(severity: ColumnOrName) -> Column:
    """Clamp `severity` to the expected range. Nulls map to the lowest severity."""
    return F.least(
        F.greatest(severity, F.lit(LOWEST_SEVERITY)), F.lit(HIGHEST_SEVERITY)
    )


def rounded_mean_severity() -> Column:
    """Return the mean severity of an aggregate row rounded to two decimals, as stored in the output tables."""
    return rounded_mean("severity_sum", "incident_count")


def total_incidents(aggregates: DataFrame) -> Column:
    """Return the total incident count of `aggregates` as a scalar subquery."""
    return aggregates.agg(F.coalesce(F.sum("incident_count"), F.lit(0))).scalar()


def require_min_total(aggregates: DataFrame, min_incidents: int) -> DataFrame:
    """Return all rows if their total incident count is at least `min_incidents`, and no rows otherwise."""
    return aggregates.filter(total_incidents(aggregates) >= min_incidents)


def filter_min_group_size(aggregates: DataFrame, min_incidents: int) -> DataFrame:
    """Keep groups with at least `min_incidents` incidents. Expects one row per group."""
    return aggregates.filter(F.col("incident_count") >= min_incidents)


def most_frequent_value(value_col: str, count_col: str = "incident_count") -> Column:
    """Aggregate to the mode of `value_col`, with ties going to the smallest. Expects one counted row per value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def with_weekly_slot(df: DataFrame) -> DataFrame:
    """Add the weekday and hour of `created_at`."""
    return df.withColumns(
        {
            "day_of_week": day_of_week("created_at"),
            "hour_of_day": hour_of_day("created_at"),
        }
    )


def with_cell(
    df: DataFrame, names: Sequence[str] = CELL, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Add the y and x indices of each row's grid cell as the columns in `names`."""
    return df.withColumns(
        {
            name: grid_index(axis, cells_per_degree)
            for name, axis in zip(names, LOCATION_COLUMNS)
        }
    )
