"""Hotspot detection: spatial DBSCAN clustering of recent incidents across all categories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.functions.geo import coordinate_mean, coordinate_sum
from blotter.functions.rules import nominal_radius
from blotter.operators.dbscan import dbscan, drop_noise
from blotter.operators.ordering import with_row_id
from blotter.operators.space import Space, euclidean_space
from blotter.plans.incidents import (
    POINT_KWARGS,
    LOCATION_COLUMNS,
    most_frequent_value,
    filter_located,
    rounded_mean_severity,
    aggregate_incidents,
    aggregate_sites,
    filter_lookback,
)
from blotter.schemas import HOTSPOT_ANALYSIS, conform_output, select_fields

# Lookback window, neighbourhood radius in planar degrees, and minimum incidents within that radius for a core point.
LOOKBACK_DAYS = 30
EPS = 0.01
MIN_SAMPLES = 5

HOTSPOT_SUMMARY_SCHEMA = select_fields(
    HOTSPOT_ANALYSIS,
    "hotspot_id",
    "center_lat",
    "center_lng",
    "incident_count",
    "avg_severity",
    "max_severity",
    "primary_category",
)


def neighborhood(eps: float | str = EPS) -> Space:
    """Return the clustering space: Euclidean distance in degrees, with radius `eps`.

    The radius covers less east-west ground distance at higher latitudes and does not wrap at the antimeridian.
    """
    return euclidean_space(LOCATION_COLUMNS, eps)


def hotspot_input(
    incidents: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to located incidents in the lookback window, whether or not they have been analysed."""
    return filter_located(filter_lookback(incidents, days, as_of))


def aggregate_hotspot_sites(incidents: DataFrame, *by: str) -> DataFrame:
    """Apply `aggregate_sites` by location and category, the grain needed for hotspot summaries."""
    return aggregate_sites(incidents, *by, *LOCATION_COLUMNS, "category")


def hotspot_reports(incidents: DataFrame, *by: str) -> DataFrame:
    """Aggregate incidents by report, for outputs that identify individual reports."""
    return aggregate_incidents(incidents, *by, "report_id", *LOCATION_COLUMNS)


def label_hotspots(
    aggregates: DataFrame,
    eps: float | str = EPS,
    min_samples: int | Sequence[int] = MIN_SAMPLES,
    by: Sequence[str] = (),
    label: str | None = "hotspot_id",
    keep_noise: bool = True,
) -> DataFrame:
    """Cluster incident aggregates of any grain by location. See `dbscan` for the added columns."""
    return dbscan(
        aggregates,
        neighborhood(eps),
        min_samples,
        by,
        label=label,
        keep_noise=keep_noise,
        **POINT_KWARGS,
    )


def hotspot_stats(
    labelled: DataFrame, keys: Sequence[str] = ("hotspot_id",)
) -> DataFrame:
    """Aggregate to one row per hotspot, with the statistics in `HOTSPOT_SUMMARY_SCHEMA`."""
    return summarize_sums(hotspot_sums(labelled, keys), keys)


def hotspot_sums(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates, including coordinate sums, per `keys` and category. These can be rolled up further."""
    return aggregate_incidents(
        drop_noise(labelled),
        *dict.fromkeys([*keys, "category"]),
        lat_sum=coordinate_sum("latitude", "incident_count"),
        lng_sum=coordinate_sum("longitude", "incident_count"),
    )


def summarize_sums(category_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up `hotspot_sums` output into `hotspot_stats`. The input must have one row per `keys` and category."""
    sum_exprs = {"lat_sum": F.sum("lat_sum"), "lng_sum": F.sum("lng_sum")}
    return aggregate_incidents(
        category_sums,
        *keys,
        primary_category=most_frequent_value("category"),
        **sum_exprs,
    ).select(
        *keys,
        coordinate_mean("lat_sum", "incident_count").alias("center_lat"),
        coordinate_mean("lng_sum", "incident_count").alias("center_lng"),
        rounded_mean_severity().alias("avg_severity"),
        "incident_count",
        "severity_sum",
        "max_severity",
        "primary_category",
    )


def number_hotspots(hotspots: DataFrame) -> DataFrame:
    """Add a zero-based sequential `hotspot_id` to a DataFrame with one row per `root_id`."""
    return with_row_id(hotspots, ["root_id"], "hotspot_id", start=0)


def find_hotspots(
    sites: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Cluster the output of `aggregate_hotspot_sites` and return its `hotspot_stats` with `hotspot_id`.

    Assigning ids after aggregation avoids a join on the member rows.
    """
    members = label_hotspots(sites, eps, min_samples, label=None, keep_noise=False)
    return number_hotspots(hotspot_stats(members, ["root_id"]))


def hotspot_table(
    sites: DataFrame, as_of: datetime, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Build the rows of the published `hotspot_analysis` table."""
    hotspots = find_hotspots(sites, eps, min_samples).withColumns(
        {
            "id": F.col("hotspot_id") + 1,
            "radius_km": nominal_radius(),
            "last_updated": timestamp(as_of),
        }
    )
    return conform_output(hotspots, HOTSPOT_ANALYSIS)


def member_role() -> Column:
    """Classify a row labelled by `dbscan` as `core`, `border` or `noise`."""
    return (
        F.when(F.col("is_core"), "core")
        .when(F.col("root_id").isNotNull(), "border")
        .otherwise("noise")
    )


def hotspot_members(
    incidents: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return each report's hotspot and DBSCAN role. `contested` flags reports that border more than one hotspot."""
    return label_hotspots(hotspot_reports(incidents), eps, min_samples).select(
        "report_id",
        F.col("incident_count").alias("own_incidents"),
        "hotspot_id",
        member_role().alias("role"),
        (F.size("near_roots") > 1).alias("contested"),
    )
