"""Model training and scoring queries. Each model holds out the most recent data for evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.models import anomalies, forecasts, labels, zones
from blotter.queries.common import (
    WEEK,
    load_all_incidents,
    read_tables,
    get_target_folder_store,
    get_target_store,
    with_default_run_time,
)
from blotter.sources.stores import read_source

LABEL_HOLDOUT = 2 * WEEK


@with_default_run_time()
def predict_category(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Train a category classifier on descriptions, then score unlabelled reports and the two-week holdout set."""
    reports, analysis = read_tables(spark, source, "reports", "report_analysis")
    model_path = get_target_folder_store(spark, target).path("category_model")
    return labels.predict_categories(
        reports, analysis, run_time - LABEL_HOLDOUT, model_path
    ).rows


@with_default_run_time()
def predict_severity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Train a severity model, then score unlabelled reports and the two-week holdout set."""
    reports, analysis = read_tables(spark, source, "reports", "report_analysis")
    model_path = get_target_folder_store(spark, target).path("severity_model")
    return labels.predict_severities(
        reports, analysis, run_time - LABEL_HOLDOUT, model_path
    ).rows


@with_default_run_time()
def forecast_slot_counts(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Forecast the last week's incident counts per category and hour from prior weeks, and include the actuals."""
    return forecasts.forecast_slot_counts(
        load_all_incidents(spark, source), run_time - WEEK
    ).rows


@with_default_run_time()
def forecast_cell_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Predict each grid cell's probability of a report in the last week from prior weeks, and include the actuals."""
    model_path = get_target_folder_store(spark, target).path("cell_risk_model")
    return forecasts.forecast_cell_risk(
        read_source(spark, source, "reports"), run_time - WEEK, model_path
    ).rows


@with_default_run_time()
def response_zones(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Cluster all recent reports into sixteen compact zones and write the centers to `zone_centers`."""
    return zones.build_response_zones(
        read_source(spark, source, "reports"), run_time, get_target_store(spark, target)
    )


@with_default_run_time()
def unusual_incidents(
    spark: SparkSession, source: str, run_time: datetime | None = None
) -> DataFrame:
    """Score how anomalous each recent incident's category, hour and severity are for its area."""
    return anomalies.score_recent_incidents(load_all_incidents(spark, source), run_time)
