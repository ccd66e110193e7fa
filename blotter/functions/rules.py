"""Classification and scoring rules based on counts and severities. All rules expect the unrounded mean severity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, column

# Risk levels in ascending order, with their mean severity and incident count thresholds.
RISK_LEVELS = ("low", "medium", "high", "critical")
MEDIUM_SEVERITY = 2
HIGH_SEVERITY = 3
CRITICAL_SEVERITY = 4
RECURRING_COUNT, FREQUENT_COUNT = 3, 5

# Thresholds for flagging a cluster as likely organized.
ORGANIZED_MIN_COUNT = 4
ORGANIZED_MAX_SPAN_DAYS = 45
ORGANIZED_MIN_SEVERITY = 2.5

# Confidence score: the scale and the weight of a cluster's size, time span and severity.
COUNT_SCALE, COUNT_WEIGHT = 10, 0.4
SPAN_SCALE_DAYS, SPAN_WEIGHT = 60, 0.3
SEVERITY_SCALE, SEVERITY_WEIGHT = 5, 0.3

# Fixed radius published for every hotspot. It is not derived from the data.
NOMINAL_RADIUS_KM = 1.0


def risk_level(mean_severity: ColumnOrName, count: ColumnOrName) -> Column:
    """Classify a time slot's risk. `high` and `critical` require recurring incidents; frequency alone gives `medium`."""
    severity = column(mean_severity)
    count = column(count)
    low, medium, high, critical = RISK_LEVELS
    is_recurring = count >= RECURRING_COUNT
    return (
        F.when(is_recurring & (severity >= CRITICAL_SEVERITY), critical)
        .when(is_recurring & (severity >= HIGH_SEVERITY), high)
        .when((severity >= MEDIUM_SEVERITY) | (count >= FREQUENT_COUNT), medium)
        .otherwise(low)
    )


def risk_rank(level: ColumnOrName) -> Column:
    """Return the rank of a risk level, from 1 (`low`) to 4 (`critical`), or 0 if it is null or unknown."""
    return F.coalesce(
        F.array_position(F.lit(list(RISK_LEVELS)), column(level)), F.lit(0)
    )


def is_likely_organized(
    count: ColumnOrName, span_days: ColumnOrName, mean_severity: ColumnOrName
) -> Column:
    """Check whether a cluster meets the size, time span and severity thresholds for organized activity."""
    return (
        (column(count) >= ORGANIZED_MIN_COUNT)
        & (column(span_days) <= ORGANIZED_MAX_SPAN_DAYS)
        & (column(mean_severity) >= ORGANIZED_MIN_SEVERITY)
    )


def confidence_score(
    count: ColumnOrName, span_days: ColumnOrName, mean_severity: ColumnOrName
) -> Column:
    """Return a cluster's confidence score, capped at 1 with no lower bound, or null if any input is null.

    Many scores fall on a rounding tie, so reordering these floating-point operations would change the results.
    """
    count_score = column(count) / COUNT_SCALE * COUNT_WEIGHT
    span_score = (1 - column(span_days) / SPAN_SCALE_DAYS) * SPAN_WEIGHT
    severity_score = column(mean_severity) / SEVERITY_SCALE * SEVERITY_WEIGHT
    score = count_score + span_score + severity_score
    return F.when(score > 1, 1.0).otherwise(score)


def cluster_key(category: ColumnOrName, label: ColumnOrName) -> Column:
    """Return a cluster's published key, such as `theft_0`, or null for noise (a negative label)."""
    return F.when(
        column(label) >= 0, F.concat(category, F.lit("_"), column(label).cast("string"))
    )


def nominal_radius() -> Column:
    """Return the published hotspot radius in kilometres."""
    return F.lit(NOMINAL_RADIUS_KM)
