"""Entry points for related incidents: correlation cluster membership, incident chains and near repeats."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import correlation_views, near_repeats, neighborhoods, recurrence
from blotter.queries.common import (
    load_all_incidents,
    load_correlation_incidents,
    with_default_run_time,
)


@with_default_run_time()
def spacetime_neighbors(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each report's location and time-of-week features, and its same-category neighbors in feature space."""
    return neighborhoods.spacetime_neighbors(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def correlation_members(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each categorized report's cluster and role, for drilling down from a flagged cluster."""
    return correlation_views.correlation_members(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def correlation_backtest(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Backtest the clusters from a week ago: which have recurred, and the rates for flagged and unflagged clusters."""
    return recurrence.compute_recurrence_rates(
        recurrence.cluster_outcomes(load_all_incidents(spark, source), run_time)
    ).rows


@with_default_run_time()
def cyclic_correlations(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find correlation clusters that can wrap around midnight and the end of the week."""
    return correlation_views.cyclic_correlations(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def organized_cluster_timeline(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """List each likely organized cluster's reports chronologically, with the time gaps and distances between them."""
    return correlation_views.organized_timeline(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def organized_hotspot_overlap(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the hotspots that overlap each likely organized cluster."""
    return correlation_views.organized_hotspot_overlap(
        load_all_incidents(spark, source), run_time
    )


@with_default_run_time()
def report_risk_context(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Enrich each recent report with the results of the hotspot, temporal and correlation analyses."""
    return correlation_views.report_risk_context(
        load_all_incidents(spark, source), run_time
    )


@with_default_run_time()
def near_repeat_chains(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find chains of same-category reports that are close in both location and calendar time."""
    return near_repeats.find_incident_chains(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def near_repeat_counts(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Count same-category report pairs by distance and days apart."""
    return near_repeats.count_near_repeat_pairs(
        load_correlation_incidents(spark, source, run_time)
    )


@with_default_run_time()
def category_colocation(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Measure how often each pair of incident categories occurs in close proximity."""
    return near_repeats.category_colocation(
        load_correlation_incidents(spark, source, run_time)
    )
