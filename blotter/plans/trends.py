"""Incident time series. Data is pre-aggregated by day, so window functions run over dates rather than incidents."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import DAYS_PER_WEEK
from blotter.plans.incidents import (
    CELL,
    filter_categorized,
    completed_reports,
    filter_created_between,
    filter_located,
    mean_severity,
    aggregate_incidents,
    with_cell,
)
from blotter.plans.temporal import LOOKBACK_DAYS
from blotter.workspace import materialize


def daily_category_trend(
    incidents: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return zero-filled daily counts per category for the last `days` full days, with rolling week-over-week totals."""
    start_date, end_date = _full_day_range(as_of, days)
    warmup_start = start_date - timedelta(weeks=2)
    dated_incidents = _filter_date_range(
        filter_categorized(incidents), warmup_start, end_date
    ).drop("report_id")
    daily_stats = materialize(aggregate_incidents(dated_incidents, "category", "day"))
    categories = (
        daily_stats.filter(F.col("day") >= start_date).select("category").distinct()
    )
    date_spine = categories.withColumn(
        "day", F.explode(F.sequence(F.lit(warmup_start), F.lit(end_date)))
    )

    category_window = Window.partitionBy("category").orderBy("day")
    return (
        date_spine.join(daily_stats, ["category", "day"], "left")
        .withColumn("avg_severity", mean_severity())
        .fillna(0, ["incident_count"])
        .withColumn(
            "week_count",
            F.sum("incident_count").over(
                category_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
            ),
        )
        .withColumn(
            "previous_week_count",
            F.lag("week_count", DAYS_PER_WEEK).over(category_window),
        )
        .filter(F.col("day") >= start_date)
        .select(
            "category",
            F.col("day").alias("incident_date"),
            "incident_count",
            "avg_severity",
            "week_count",
            "previous_week_count",
            F.try_divide("week_count", "previous_week_count").alias("week_ratio"),
        )
    )


def detect_cell_spikes(
    reports: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    baseline_days: int = 28,
    deviations: int = 3,
    min_reports: int = 3,
) -> DataFrame:
    """Find days when a grid cell's report count exceeds its baseline mean plus `deviations` standard deviations."""
    start_date, end_date = _full_day_range(as_of, days)
    dated_reports = _filter_date_range(
        filter_located(completed_reports(reports)),
        start_date - timedelta(days=baseline_days),
        end_date,
    )
    daily_counts = (
        with_cell(dated_reports)
        .groupBy(*CELL, "day")
        .agg(F.count("*").alias("report_count"))
    )

    # Empty days add nothing to either sum, so they need no rows. Scaling by the baseline length keeps values integral.
    baseline_window = (
        Window.partitionBy(*CELL)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("report_count").cast("decimal(14,0)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    scaled_variance = (
        baseline_days * F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
        - total * total
    )
    scaled_stats = daily_counts.withColumns(
        {
            "total": total,
            "variance": scaled_variance,
            "excess": baseline_days * count - total,
        }
    )
    return (
        scaled_stats.filter(
            (F.col("day") >= start_date) & (F.col("report_count") >= min_reports)
        )
        .filter(f"excess > 0 AND excess * excess > {deviations**2} * variance")
        .select(
            *CELL,
            F.col("day").alias("spike_date"),
            "report_count",
            (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt("variance") / baseline_days).alias("baseline_sd"),
        )
    )


def _full_day_range(as_of: datetime, days: int) -> tuple[date, date]:
    return as_of.date() - timedelta(days=days), as_of.date() - timedelta(days=1)


def _filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    start = datetime.combine(start_date, time())
    end = datetime.combine(end_date + timedelta(days=1), time())
    return filter_created_between(df, start, end).withColumn(
        "day", F.to_date("created_at")
    )
