"""Approximate aggregations using fixed-size sketches, for metrics that would otherwise need all values on one node."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import interval_literal, seconds_between
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    filter_categorized,
    filter_located,
    hot_report_condition,
)
from blotter.schemas import require_columns

# 2**14 registers give a standard error of 0.8 percent.
LOCATION_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def daily_location_sketches(incidents: DataFrame) -> DataFrame:
    """Return the incident count and a HyperLogLog sketch of distinct locations per day and category.

    Lookback windows have an exclusive lower bound, so an incident at exactly midnight belongs to the previous day.
    """
    day = F.to_date(
        F.col("created_at") - interval_literal(timedelta(microseconds=1))
    ).alias("day")
    return (
        filter_categorized(filter_located(incidents))
        .groupBy(day, "category")
        .agg(
            F.sum("incident_count").alias("incident_count"),
            F.hll_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), LOCATION_SKETCH_BITS).alias(
                "locations"
            ),
        )
    )


def estimate_distinct_locations(
    daily_sketches: DataFrame, today: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Merge `daily_location_sketches` into distinct counts per category and lookback from the start of `today`."""
    return (
        daily_sketches.withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .filter(F.col("day") >= F.date_sub(F.lit(today), "lookback_days"))
        .groupBy("lookback_days", "category")
        .agg(
            F.sum("incident_count").alias("incident_count"),
            F.hll_sketch_estimate(F.hll_union_agg("locations")).alias(
                "location_estimate"
            ),
        )
    )


def analysis_delays(
    reports: DataFrame, analysis: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the report-to-analysis delay in seconds per category, excluding negative delays."""
    require_columns(reports, "reports", "id", "created_at")
    require_columns(analysis, "report_analysis", "report_id", "category", "analyzed_at")
    analysis_times = analysis.select("report_id", "category", "analyzed_at")
    report_times = reports.select(F.col("id").alias("report_id"), "created_at")
    joined = analysis_times.join(report_times, "report_id")
    if (is_hot := hot_report_condition(analysis)) is not None:
        # Salting cannot spread exact duplicates. The sketch bounds the number of hot keys, so broadcast their reports.
        hot_joined = analysis_times.filter(is_hot).join(
            F.broadcast(report_times.filter(is_hot)), "report_id"
        )
        joined = joined.filter(~is_hot).unionByName(hot_joined)
    percentiles = F.percentile_approx(
        "delay", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        joined.filter("category IS NOT NULL AND analyzed_at >= created_at")
        .withColumn("delay", seconds_between("created_at", "analyzed_at"))
        .groupBy("category")
        .agg(
            F.count("*").alias("delay_count"),
            *(
                percentiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percents)
            ),
        )
    )
