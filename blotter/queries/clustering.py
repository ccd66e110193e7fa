"""Entry points for the intermediate steps of hotspot clustering and for alternative hotspot definitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.validation import clean_incidents
from blotter.plans import hotspot_variants, hotspots, neighborhoods
from blotter.queries.common import (
    load_hotspot_incidents,
    read_tables,
    with_default_run_time,
)
from blotter.schemas import conform_output


@with_default_run_time()
def neighbor_pairs(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return all pairs of incident locations within the hotspot radius of each other."""
    return neighborhoods.location_pairs(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def core_points(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each recent report's neighboring incident count and whether it is a DBSCAN core point."""
    return neighborhoods.core_points(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def core_components(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the connected components of the neighbor graph of core reports."""
    return neighborhoods.core_components(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def hotspot_members(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each recent report's hotspot and role, for drilling down from a hotspot."""
    return hotspots.hotspot_members(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def k_distance(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each recent report's distance to its fifth-nearest incident, for tuning the radius."""
    return neighborhoods.k_distance(load_hotspot_incidents(spark, source, run_time))


@with_default_run_time()
def hotspot_parameter_sweep(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Compare clustering results across a grid of three radii and three `min_samples` values."""
    return hotspot_variants.parameter_sweep(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def category_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find hotspots separately for each category."""
    return hotspot_variants.category_hotspots(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def cleaned_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find hotspots after deduplicating incidents and dropping invalid reports."""
    incidents = clean_incidents(
        *read_tables(spark, source, "reports", "report_analysis"), run_time
    ).rows
    sites = hotspots.aggregate_hotspot_sites(
        hotspots.hotspot_input(incidents, run_time)
    )
    return conform_output(
        hotspots.find_hotspots(sites), hotspots.HOTSPOT_SUMMARY_SCHEMA
    )


@with_default_run_time()
def geodesic_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find hotspots using a great-circle radius of one kilometer."""
    return hotspot_variants.geodesic_hotspots(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def severity_weighted_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find hotspots with each incident weighted by its severity."""
    reports, analysis = read_tables(spark, source, "reports", "report_analysis")
    return hotspot_variants.severity_weighted_hotspots(reports, analysis, run_time)


@with_default_run_time()
def hotspot_subclusters(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find denser subclusters within each hotspot by clustering at half the radius."""
    return hotspot_variants.find_subclusters(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def variable_density_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Find hotspots in both dense and sparse areas, each at the radius where it is most stable."""
    return hotspot_variants.variable_density_hotspots(
        load_hotspot_incidents(spark, source, run_time)
    )


@with_default_run_time()
def approx_hotspots(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Assign recent reports to approximate clusters, allowing a radius up to 10% larger to bound work in dense areas."""
    return hotspot_variants.approximate_members(
        load_hotspot_incidents(spark, source, run_time)
    )
