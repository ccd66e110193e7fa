"""Temporal patterns: historical risk levels by weekday, hour and category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from blotter.functions.clock import timestamp
from blotter.functions.rules import risk_level
from blotter.operators.ordering import with_row_id
from blotter.plans.incidents import (
    WEEKLY_SLOT_COLUMNS,
    filter_categorized,
    mean_severity,
    rounded_mean_severity,
    aggregate_incidents,
    with_weekly_slot,
    filter_lookback,
)
from blotter.schemas import TEMPORAL_PATTERNS, conform_output, select_fields

LOOKBACK_DAYS = 90

SLOT_KEY = (*WEEKLY_SLOT_COLUMNS, "category")
RATED_SLOT_SCHEMA = select_fields(
    TEMPORAL_PATTERNS, *SLOT_KEY, "incident_count", "avg_severity", "risk_level"
)


def temporal_input(
    incidents: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to categorized incidents in the lookback window, with or without coordinates."""
    return filter_categorized(filter_lookback(incidents, days, as_of))


def weekly_slot_stats(incidents: DataFrame, *by: str) -> DataFrame:
    """Aggregate incidents by weekday, hour, category and any `by` columns. Empty slots are omitted."""
    return aggregate_incidents(
        with_weekly_slot(incidents).drop("report_id"), *by, *SLOT_KEY
    )


def rate_slots(slots: DataFrame) -> DataFrame:
    """Add the rounded `avg_severity` and the `risk_level` to slot aggregates."""
    return slots.withColumns(
        {
            "avg_severity": rounded_mean_severity(),
            "risk_level": risk_level(mean_severity(), "incident_count"),
        }
    )


def temporal_table(slots: DataFrame, as_of: datetime) -> DataFrame:
    """Build the `temporal_patterns` output table from slot aggregates."""
    rated = rate_slots(with_row_id(slots, SLOT_KEY))
    return conform_output(
        rated.withColumn("last_updated", timestamp(as_of)), TEMPORAL_PATTERNS
    )
