"""Report-level views of the correlation clusters and their relationship to the hotspot and temporal analyses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY, seconds_between
from blotter.functions.geo import haversine_km
from blotter.operators.dbscan import drop_noise
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import salted_join
from blotter.operators.space import Axis, Space, double, euclidean_space
from blotter.plans.correlations import (
    CLUSTER_KEY,
    DEFAULTS,
    CorrelationSettings,
    correlation_input,
    aggregate_correlation_sites,
    correlation_stats,
    eligible_categories,
    label_clusters,
    number_clusters,
    with_spacetime_features,
)
from blotter.plans.hotspots import (
    hotspot_input,
    hotspot_reports,
    label_hotspots,
    member_role,
)
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    WEEKLY_SLOT_COLUMNS,
    mean_severity,
    with_weekly_slot,
    filter_lookback,
)
from blotter.plans.temporal import (
    LOOKBACK_DAYS,
    SLOT_KEY,
    rate_slots,
    temporal_input,
    weekly_slot_stats,
)
from blotter.schemas import CRIME_CORRELATIONS, conform_output, select_fields
from blotter.workspace import materialize

_CLUSTER_RATING_SCHEMA = select_fields(
    CRIME_CORRELATIONS, "cluster_id", "is_likely_organized", "confidence_score"
)


def clustered_reports(
    recent_incidents: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Return one labelled aggregate row per report and category.

    Each row has its cluster's published ID, organized flag and confidence score, or nulls if there is no such cluster.
    """
    reports = with_spacetime_features(
        aggregate_correlation_sites(recent_incidents, "report_id"), settings
    )
    labelled = materialize(label_clusters(reports, settings.neighborhood, settings))
    clusters = number_clusters(correlation_stats(labelled), labelled, settings)
    ratings = conform_output(
        clusters,
        {
            **select_fields(dict(clusters.dtypes), *CLUSTER_KEY),
            **_CLUSTER_RATING_SCHEMA,
        },
    )
    return salted_join(labelled, ratings, CLUSTER_KEY, "left")


def correlation_members(
    recent_incidents: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Return the cluster and role per report and category. The role is `skipped` if there are too few incidents."""
    output_cols = ("report_id", "category", "incident_count", "cluster_id")
    members = clustered_reports(recent_incidents, settings).select(
        *output_cols, member_role().alias("role")
    )
    members = materialize(members)
    eligible = eligible_categories(members, settings).withColumn(
        "eligible", F.lit(True)
    )
    return (
        salted_join(members, eligible, ["category"], "left")
        .selectExpr(*output_cols, "if(eligible, role, 'skipped') AS role")
        .withColumnRenamed("incident_count", "own_incidents")
    )


def cyclic_neighborhood(settings: CorrelationSettings = DEFAULTS) -> Space:
    """Return the correlation distance space with circular distances for weekday and hour."""
    spatial_axes = euclidean_space(
        LOCATION_COLUMNS, settings.eps / settings.space_weight
    ).axes
    time_axes = tuple(
        Axis(
            name,
            "1",
            reach=double(settings.eps / settings.time_weight * period),
            narrow=True,
            period=period,
        )
        for name, period in zip(WEEKLY_SLOT_COLUMNS, (DAYS_PER_WEEK, HOURS_PER_DAY))
    )
    space_weight, time_weight, eps = map(
        double, (settings.space_weight, settings.time_weight, settings.eps)
    )
    scalings = (
        f"/ {axis.period} * {time_weight}" if axis.period else f"* {space_weight}"
        for axis in spatial_axes + time_axes
    )
    squared_distance = " + ".join(
        f"pow({{{index}}} {scaling}, 2)" for index, scaling in enumerate(scalings)
    )
    return Space(spatial_axes + time_axes, f"{squared_distance} <= {eps} * {eps}")


def cyclic_correlations(
    recent_incidents: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Clusters on clocks that wrap, so that a series around midnight or the weekend stays whole."""
    sites = materialize(aggregate_correlation_sites(recent_incidents))
    stats = correlation_stats(
        label_clusters(sites, cyclic_neighborhood(settings), settings)
    )
    return number_clusters(stats, sites, settings).select(
        "category",
        F.col("cluster_no").cast("int"),
        "incident_count",
        mean_severity().alias("avg_severity"),
        "time_span_days",
        "is_likely_organized",
    )


def organized_timeline(
    recent_incidents: DataFrame, settings: CorrelationSettings = DEFAULTS
) -> DataFrame:
    """Sequence each likely organized cluster's reports by time, with the time gap and distance from the previous one."""
    members = (
        clustered_reports(recent_incidents, settings)
        .filter("is_likely_organized")
        .selectExpr(
            "cluster_id",
            "report_id",
            "first_at AS created_at",
            "max_severity AS severity",
            *LOCATION_COLUMNS,
        )
    )
    ordered = sort_rows(members, ["created_at", "report_id"], ["cluster_id"])
    timeline = (
        ordered.with_rank("sequence_no", start=1)
        .with_previous("previous", "created_at", *LOCATION_COLUMNS)
        .to_frame()
    )
    return timeline.select(
        "cluster_id",
        "report_id",
        F.col("sequence_no").cast("int"),
        "created_at",
        "severity",
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
        haversine_km(
            "previous.latitude", "previous.longitude", *LOCATION_COLUMNS
        ).alias("step_km"),
    )


def organized_hotspot_overlap(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Count the reports shared by each likely organized cluster and hotspot, and their fraction of each."""
    organized = clustered_reports(correlation_input(incidents, as_of)).filter(
        "is_likely_organized"
    )
    organized = materialize(
        organized.select("report_id", "cluster_id", "category", "confidence_score")
    )
    hotspot_members = drop_noise(
        label_hotspots(hotspot_reports(hotspot_input(incidents, as_of)))
    )
    hotspot_members = materialize(hotspot_members.select("report_id", "hotspot_id"))

    grouped = organized.join(hotspot_members, "report_id").groupBy(
        "cluster_id", "hotspot_id", "category", "confidence_score"
    )
    overlaps = materialize(grouped.agg(F.count("*").alias("shared_reports")))
    for members, prefix in ((organized, "cluster"), (hotspot_members, "hotspot")):
        report_counts = members.groupBy(f"{prefix}_id").agg(
            F.count("*").alias(f"{prefix}_reports")
        )
        overlaps = salted_join(overlaps, report_counts, [f"{prefix}_id"])
    return overlaps.selectExpr(
        "cluster_id",
        "hotspot_id",
        "category",
        "shared_reports",
        "shared_reports / cluster_reports AS cluster_share",
        "shared_reports / hotspot_reports AS hotspot_share",
        "confidence_score",
    )


def report_risk_context(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Return the hotspot, weekly slot risk level and correlation cluster per recent geolocated report and category."""
    incidents = materialize(filter_lookback(incidents, LOOKBACK_DAYS, as_of))
    reports = hotspot_reports(
        with_weekly_slot(hotspot_input(incidents, as_of)), *SLOT_KEY
    )
    hotspot_labels = materialize(
        label_hotspots(reports).select("report_id", *SLOT_KEY, "hotspot_id")
    )
    slot_risks = rate_slots(weekly_slot_stats(temporal_input(incidents, as_of))).select(
        *SLOT_KEY, "risk_level"
    )
    clusters = clustered_reports(correlation_input(incidents, as_of)).select(
        "report_id", "category", *_CLUSTER_RATING_SCHEMA
    )
    return (
        salted_join(hotspot_labels, slot_risks, SLOT_KEY, "left")
        .join(clusters, ["report_id", "category"], "left")
        .drop(*WEEKLY_SLOT_COLUMNS)
    )
