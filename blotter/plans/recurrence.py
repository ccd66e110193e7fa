"""Backtest how well `is_likely_organized` and `confidence_score` predict which correlation clusters recur."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.boxes import BoxTree
from blotter.operators.proximity import deduplicate_points
from blotter.plans.correlations import (
    CLUSTER_KEY,
    DEFAULTS,
    FEATURES,
    LOOKBACK_DAYS,
    CorrelationSettings,
    aggregate_correlation_sites,
    correlation_stats,
    label_clusters,
    number_clusters,
    with_spacetime_features,
)
from blotter.plans.incidents import (
    POINT_KWARGS,
    filter_historical_lookback,
    filter_categorized,
    filter_located,
)
from blotter.reporting import JobResult, log_job_result
from blotter.schemas import CRIME_CORRELATIONS, Schema, conform_output, select_fields
from blotter.workspace import materialize, materialize_with_metrics

# Boundaries between the confidence score bands in the summary.
CONFIDENCE_THRESHOLDS = (0.4, 0.6, 0.8)

_OUTCOME_SCHEMA: Schema = {
    **select_fields(
        CRIME_CORRELATIONS,
        "cluster_id",
        "incident_count",
        "is_likely_organized",
        "confidence_score",
    ),
    "next_incidents": "bigint",
    "first_next_at": "timestamp_ntz",
}


def cluster_outcomes(
    incidents: DataFrame,
    as_of: datetime,
    test_days: int = 7,
    settings: CorrelationSettings = DEFAULTS,
) -> DataFrame:
    """Build clusters as of `test_days` before `as_of`, and count the later incidents that neighbor their core points.

    Test-period incidents do not affect the clustering. Each counts once for every same-category cluster in range.
    """
    eligible = filter_categorized(filter_located(incidents))
    space = settings.neighborhood

    def build_sites(days: int, end: datetime) -> DataFrame:
        return with_spacetime_features(
            aggregate_correlation_sites(
                filter_historical_lookback(eligible, days, end)
            ),
            settings,
        )

    train_sites = materialize(
        label_clusters(
            build_sites(LOOKBACK_DAYS, as_of - timedelta(days=test_days)),
            space,
            settings,
        )
    )
    cores = materialize(
        deduplicate_points(
            train_sites.filter("is_core"), FEATURES, CLUSTER_KEY, **POINT_KWARGS
        )
    )

    site_cols = ["category", "report_id", "incident_count", "first_at"]
    test_sites = materialize(
        build_sites(test_days, as_of).select(*site_cols, *FEATURES)
    )
    matches = BoxTree.build(
        cores, space, by=["category"], labels=["root_id"]
    ).labels_in_reach(test_sites, site_cols)
    recurrences = matches.groupBy(*CLUSTER_KEY).agg(
        F.sum("incident_count").alias("next_incidents"),
        F.min("first_at").alias("first_next_at"),
    )
    clusters = number_clusters(
        correlation_stats(train_sites), train_sites, settings
    ).join(recurrences, list(CLUSTER_KEY), "left")
    return conform_output(clusters.fillna({"next_incidents": 0}), _OUTCOME_SCHEMA)


def compute_recurrence_rates(outcomes: DataFrame) -> JobResult:
    """Add `flag_recurrence` to `cluster_outcomes`: the recurrence rate of the clusters with the same flag as the row.

    The job metrics hold the recurrence rate for each flag value and confidence band, or None for an empty segment.
    """
    is_flagged = F.col("is_likely_organized")
    score = F.col("confidence_score")
    segments = {"flagged": is_flagged, "unflagged": ~is_flagged}
    for low, high in pairwise((-math.inf, *CONFIDENCE_THRESHOLDS, math.inf)):
        segments[f"confidence [{low}, {high})"] = (score >= low) & (score < high)
    recurred = (F.col("next_incidents") > 0).cast("int")
    outcomes, rates = materialize_with_metrics(
        outcomes, **{name: F.avg(F.when(segments[name], recurred)) for name in segments}
    )
    flag_rate = (
        F.when(is_flagged, rates["flagged"])
        .otherwise(rates["unflagged"])
        .cast("double")
    )
    return log_job_result(
        "share of clusters that struck again",
        outcomes.withColumn("flag_recurrence", flag_rate),
        rates,
    )
