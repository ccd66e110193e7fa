"""Cluster same-category incidents by location and time of week to find those that may share an offender."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    time_span_days,
    timestamp,
)
from blotter.functions.geo import coordinate_mean, coordinate_sum
from blotter.functions.rules import cluster_key, confidence_score, is_likely_organized
from blotter.operators.dbscan import dbscan, drop_noise
from blotter.operators.ordering import sort_rows
from blotter.operators.space import Space, double, euclidean_space
from blotter.plans.incidents import (
    POINT_KWARGS,
    LOCATION_COLUMNS,
    WEEKLY_SLOT_COLUMNS,
    filter_categorized,
    filter_located,
    mean_severity,
    rounded_mean_severity,
    filter_min_group_size,
    require_min_total,
    aggregate_incidents,
    aggregate_sites,
    with_weekly_slot,
    filter_lookback,
)
from blotter.schemas import CRIME_CORRELATIONS, conform_output
from blotter.workspace import broadcast_if_small, materialize

LOOKBACK_DAYS = 60

FEATURES = ("f_lat", "f_lng", "f_day", "f_hour")
CLUSTER_KEY = ("category", "root_id")


@dataclass(frozen=True)
class CorrelationSettings:
    """Feature weights, DBSCAN parameters and minimum incident counts for correlation clustering."""

    space_weight: float = 0.7
    time_weight: float = 0.3
    eps: float = 0.05
    min_samples: int = 3
    min_incidents: int = 10
    min_category_incidents: int = 5
    min_cluster_incidents: int = 3

    @property
    def neighborhood(self) -> Space:
        """The Euclidean space over the `with_spacetime_features` columns. Weekday and hour do not wrap around."""
        spatial_exprs = [
            f"{name} * {double(self.space_weight)}" for name in LOCATION_COLUMNS
        ]
        time_fractions = (
            f"day_of_week / {DAYS_PER_WEEK}",
            f"hour_of_day / {HOURS_PER_DAY}",
        )
        # Keep this order of operations: incidents four hours apart at one location are exactly the default radius
        # apart, so floating-point rounding determines whether they are neighbours.
        time_exprs = [
            f"({fraction}) * {double(self.time_weight)}" for fraction in time_fractions
        ]
        space = euclidean_space(FEATURES, self.eps, narrow=["f_day"])
        axes = tuple(
            replace(axis, formula=formula)
            for axis, formula in zip(space.axes, spatial_exprs + time_exprs)
        )
        return replace(
            space, axes=axes, sources=(*LOCATION_COLUMNS, *WEEKLY_SLOT_COLUMNS)
        )


DEFAULTS = CorrelationSettings()


def correlation_input(
    incidents: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to incidents in the lookback window that have a location and a category."""
    return filter_categorized(filter_located(filter_lookback(incidents, days, as_of)))


def aggregate_correlation_sites(recent_incidents: DataFrame, *by: str) -> DataFrame:
    """Apply `aggregate_sites` by category, location and weekly slot, adding the first and last incident timestamps."""
    time_aggs = {"first_at": F.min("first_at"), "last_at": F.max("last_at")}
    with_timestamps = with_weekly_slot(recent_incidents).withColumns(
        dict.fromkeys(time_aggs, F.col("created_at"))
    )
    return aggregate_sites(
        with_timestamps,
        *by,
        "category",
        *LOCATION_COLUMNS,
        *WEEKLY_SLOT_COLUMNS,
        **time_aggs,
    )


def with_spacetime_features(
    sites: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Add the four weighted feature columns."""
    return settings.neighborhood.with_axes(sites.drop(*FEATURES))


def eligible_categories(
    sites: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Return the categories with enough incidents to cluster, or no rows if the overall total is too low."""
    category_counts = sites.groupBy("category").agg(
        F.sum("incident_count").alias("incident_count")
    )
    checked_counts = require_min_total(category_counts, settings.min_incidents)
    # Materialize so that both thresholds share one aggregation of `sites`. Inside a join, each would scan it again.
    return materialize(
        filter_min_group_size(checked_counts, settings.min_category_incidents).select(
            "category"
        )
    )


def label_clusters(
    sites: DataFrame,
    space: Space,
    settings: CorrelationSettings = DEFAULTS,
    keep_noise: bool = True,
) -> DataFrame:
    """Cluster each category independently in a single job. See `dbscan` for the added columns."""
    return dbscan(
        sites,
        space,
        settings.min_samples,
        ["category"],
        label=None,
        keep_noise=keep_noise,
        **POINT_KWARGS,
    )


def modal_value(col_name: str, num_values: int) -> Column:
    """Return an aggregate for the mode of an integer column in `[0, num_values)`, weighted by `incident_count`.

    Ties resolve to the smallest value.
    """
    counts = f"array({', '.join(f'sum(if({col_name} = {value}, incident_count, 0))' for value in range(num_values))})"
    return F.expr(f"int(array_position({counts}, array_max({counts})) - 1)")


def correlation_stats(labelled: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute each cluster's totals, centroid, time span, modal day and hour, organized flag, score and `extra_aggs`."""
    clusters = aggregate_incidents(
        drop_noise(labelled),
        *CLUSTER_KEY,
        lat_sum=coordinate_sum("latitude", "incident_count"),
        lng_sum=coordinate_sum("longitude", "incident_count"),
        first_at=F.min("first_at"),
        last_at=F.max("last_at"),
        most_common_day=modal_value("day_of_week", DAYS_PER_WEEK),
        most_common_hour=modal_value("hour_of_day", HOURS_PER_DAY),
        **extra_aggs,
    )
    span_days = time_span_days("first_at", "last_at")
    return clusters.select(
        *CLUSTER_KEY,
        "incident_count",
        "severity_sum",
        coordinate_mean("lat_sum", "incident_count").alias("center_lat"),
        coordinate_mean("lng_sum", "incident_count").alias("center_lng"),
        span_days.alias("time_span_days"),
        "most_common_day",
        "most_common_hour",
        is_likely_organized("incident_count", span_days, mean_severity()).alias(
            "is_likely_organized"
        ),
        confidence_score("incident_count", span_days, mean_severity()).alias(
            "confidence_score"
        ),
        *extra_aggs,
    )


def number_clusters(
    stats: DataFrame, sites: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Apply the minimum sizes to `correlation_stats`, and add `cluster_no`, `cluster_id` and a sequential `id`.

    Categories are clustered independently, so small ones can be filtered out here, after aggregation, where it is cheap.
    """
    eligible = stats.join(
        broadcast_if_small(eligible_categories(sites, settings)),
        "category",
        "left_semi",
    )
    ordered = (
        sort_rows(eligible, ["root_id"], ["category"])
        .with_rank("cluster_no")
        .with_position("id", start=1)
    )
    large_clusters = filter_min_group_size(
        ordered.to_frame(), settings.min_cluster_incidents
    )
    return large_clusters.withColumn(
        "cluster_id", cluster_key("category", "cluster_no")
    )


def correlation_table(
    sites: DataFrame, as_of: datetime, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Build the published `crime_correlations` table. The `with_spacetime_features` columns are optional in `sites`."""
    sites = materialize(sites)
    stats = correlation_stats(
        label_clusters(sites, settings.neighborhood, settings, keep_noise=False)
    )
    output_df = number_clusters(stats, sites, settings).withColumns(
        {"avg_severity": rounded_mean_severity(), "last_updated": timestamp(as_of)}
    )
    return conform_output(output_df, CRIME_CORRELATIONS)
