"""Score how anomalous an incident is relative to its area's history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import hour_of_day
from blotter.operators.skew import salted_join
from blotter.plans.hotspots import LOOKBACK_DAYS
from blotter.plans.incidents import (
    AREA,
    AREAS_PER_DEGREE,
    clamp_severity,
    is_recent,
    filter_located,
    aggregate_by_report_and_category,
    with_cell,
    filter_lookback,
)
from blotter.workspace import materialize

ANOMALY_FEATURES = ("category", "hour_of_day", "severity")
# Weight of the global prior, as a pseudo-count of incidents. Sparse areas mostly follow the global distribution.
AREA_PRIOR_WEIGHT = 30


def compute_area_frequencies(history_df: DataFrame) -> DataFrame:
    """Count the occurrences of each feature value per area."""
    return (
        _unpivot_features(_extract_features(history_df))
        .groupBy(*AREA, "trait", "value")
        .agg(F.count("*").alias("seen"))
    )


def score_incidents(recent_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Return each report and category with each feature's surprisal in its area, in bits, and their sum as `score`.

    A value with probability 1/2 in the area scores one bit, and one with probability 1/1000 about ten.
    Category surprisal is null for uncategorised reports.
    """
    frequencies_df = materialize(frequencies_df)
    recent_df = materialize(_extract_features(recent_df))
    profile_cols = [*AREA, *ANOMALY_FEATURES]

    def sum_counts_by(output_col: str, *keys: str) -> DataFrame:
        return frequencies_df.groupBy("trait", *keys).agg(
            F.sum("seen").alias(output_col)
        )

    value_totals_df = sum_counts_by("value_total", "value")
    feature_totals_df = value_totals_df.groupBy("trait").agg(
        (F.sum("value_total") + F.count("*")).alias("smoothed_total")
    )
    counts_df = (
        _unpivot_features(recent_df.select(*profile_cols).distinct())
        .join(frequencies_df, [*AREA, "trait", "value"], "left")
        .join(sum_counts_by("area_total", *AREA), [*AREA, "trait"], "left")
        .join(value_totals_df, ["trait", "value"], "left")
        # Safe to broadcast: one row per feature.
        .join(F.broadcast(feature_totals_df), "trait", "left")
        .fillna(0, ["seen", "area_total", "value_total", "smoothed_total"])
    )
    global_prior = (F.col("value_total") + 1) / (F.col("smoothed_total") + 1)
    surprisal = F.log2(
        (F.col("area_total") + AREA_PRIOR_WEIGHT)
        / (F.col("seen") + AREA_PRIOR_WEIGHT * global_prior)
    )
    surprisal_df = counts_df.groupBy(*profile_cols).agg(
        *(
            F.max(F.when(F.col("trait") == feature, surprisal)).alias(
                f"{feature}_surprise"
            )
            for feature in ANOMALY_FEATURES
        )
    )
    scores_df = surprisal_df.withColumn(
        "score",
        F.expr(
            " + ".join(
                f"coalesce({feature}_surprise, 0)" for feature in ANOMALY_FEATURES
            )
        ),
    )
    # Use a struct as a null-safe join key, so that null categories match.
    recent_df, scores_df = (
        df.withColumn("profile", F.struct(*profile_cols))
        for df in (recent_df, scores_df)
    )
    return salted_join(recent_df, scores_df.drop(*profile_cols), ["profile"]).drop(
        "profile"
    )


def score_recent_incidents(
    incidents_df: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Score incidents from the last `days` days against frequencies from all earlier history."""
    history_df = incidents_df.filter(~is_recent(days, as_of))
    return score_incidents(
        filter_lookback(incidents_df, days, as_of), compute_area_frequencies(history_df)
    )


def _extract_features(incidents_df: DataFrame) -> DataFrame:
    """Return the features of each report and category. Uncategorised reports have only hour and severity."""
    located_df = filter_located(incidents_df).withColumn(
        "category", F.when(F.col("categorized"), F.col("category"))
    )
    return with_cell(
        aggregate_by_report_and_category(located_df), AREA, AREAS_PER_DEGREE
    ).select(
        "report_id",
        "category",
        *AREA,
        hour_of_day("created_at").alias("hour_of_day"),
        clamp_severity("max_severity").alias("severity"),
    )


def _unpivot_features(features_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{feature}', string({feature})" for feature in ANOMALY_FEATURES
    )
    return features_df.selectExpr(
        "*", f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, value)"
    ).filter("value IS NOT NULL")
