"""Forecast the week beginning at `week_start` using only earlier weeks, and evaluate against actuals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    interval_literal,
    seconds_between,
    timestamp,
)
from blotter.models.saving import save_and_reload
from blotter.plans.incidents import (
    CELL,
    filter_categorized,
    completed_reports,
    filter_created_between,
    filter_located,
    with_cell,
)
from blotter.reporting import JobResult, log_job_result
from blotter.workspace import materialize, materialize_with_metrics

HISTORY_WEEKS = 12
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

# Prior weights, as pseudo-counts of incidents, for the pooled trend and a category's smoothed day-by-hour profile.
TREND_PRIOR_WEIGHT = 2_000
PROFILE_PRIOR_WEIGHT = 2_000

# Side lengths, in cells, of the enclosing grid blocks used for neighbourhood features.
BLOCK_SIZES = (3, 10)
CELL_FEATURES = (
    "own_rate",
    "recent_rate",
    "active_share",
    *(f"block_rate_{block_size}" for block_size in BLOCK_SIZES),
)


def forecast_slot_counts(
    incidents_df: DataFrame, week_start: datetime, history_weeks: int = HISTORY_WEEKS
) -> JobResult:
    """Forecast incident counts per category and hour of the week, as the weekly level times the seasonal profile.

    The level extrapolates a linear trend in the weekly totals. Sparse categories are shrunk towards the pooled trend
    of all categories, and towards a profile built from their own weekday and hour shares.
    """
    filtered_df = filter_categorized(
        filter_created_between(
            incidents_df, week_start - history_weeks * WEEK, week_start + WEEK
        )
    )
    slot = F.pmod(_period_index(week_start, HOUR), F.lit(HOURS_PER_WEEK))
    grouped = filtered_df.groupBy(
        "category", _period_index(week_start, WEEK).alias("week"), slot.alias("slot")
    )
    counts_df = materialize(grouped.agg(F.sum("incident_count").alias("incidents")))

    slot_totals_df = counts_df.groupBy("category", "slot").agg(
        F.expr("sum(if(week < 0, incidents, 0)) AS past"),
        F.expr("sum(if(week = -1, incidents, 0)) AS week_before"),
        F.expr("sum(if(week = 0, incidents, 0)) AS actual_count"),
    )
    target_week_df = (
        _fit_weekly_trend(counts_df.filter("week < 0"), history_weeks)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .join(slot_totals_df, ["category", "slot"], "left")
        .fillna(0)
        .withColumn(
            "slot_start", timestamp(week_start) + interval_literal(HOUR) * F.col("slot")
        )
        .withColumn("forecast", F.col("level") * _weekly_slot_share())
    )
    forecasts_df, metrics = materialize_with_metrics(
        target_week_df,
        squared_error=F.expr("sum(pow(forecast - actual_count, 2))"),
        week_before_squared_error=F.expr("sum(pow(week_before - actual_count, 2))"),
    )
    result_df = forecasts_df.select(
        "category", "slot_start", "actual_count", "forecast"
    )
    return log_job_result("slot forecast, held out", result_df, metrics)


def _fit_weekly_trend(history_df: DataFrame, num_weeks: int) -> DataFrame:
    """Return each category's `total` and week-0 `level`, from a least-squares fit over weeks `-num_weeks` to -1."""
    mean_week = -(num_weeks + 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(-num_weeks, 0))
    cross_product = F.sum(F.col("incidents") * (F.col("week") - mean_week))
    pooled_trend = history_df.agg(cross_product / F.sum("incidents")).scalar()
    totals_df = history_df.groupBy("category").agg(
        F.sum("incidents").alias("total"), cross_product.alias("tilt")
    )
    slope = (
        F.col("total")
        * (F.col("tilt") + TREND_PRIOR_WEIGHT * pooled_trend)
        / (F.col("total") + TREND_PRIOR_WEIGHT)
        / sum_of_squares
    )
    level = F.greatest(F.col("total") / num_weeks - slope * mean_week, F.lit(0.0))
    return totals_df.select("category", "total", level.alias("level"))


def _weekly_slot_share() -> Column:
    """Return a slot's smoothed share of its category's weekly total. Requires exactly 168 rows per category."""
    day = F.floor(F.col("slot") / HOURS_PER_DAY)
    hour = F.pmod("slot", F.lit(HOURS_PER_DAY))
    day_total, hour_total = (
        F.sum("past").over(Window.partitionBy("category", key)) for key in (day, hour)
    )
    prior_share = (day_total / F.col("total")) * (hour_total / F.col("total"))
    return (F.col("past") + PROFILE_PRIOR_WEIGHT * prior_share) / (
        F.col("total") + PROFILE_PRIOR_WEIGHT
    )


def forecast_cell_risk(
    reports_df: DataFrame,
    week_start: datetime,
    model_path: str,
    history_weeks: int = HISTORY_WEEKS,
) -> JobResult:
    """Predict the probability of a report in the target week for each grid cell with past reports.

    A logistic regression is trained to predict the last week of history from the preceding weeks, and is then
    applied one week ahead.
    """
    filtered_df = filter_created_between(
        filter_located(completed_reports(reports_df)),
        week_start - history_weeks * WEEK,
        week_start + WEEK,
    )
    grouped = with_cell(filtered_df).groupBy(
        *CELL, _period_index(week_start, WEEK).alias("week")
    )
    weekly_counts_df = materialize(grouped.agg(F.count("*").alias("reports")))
    train_df, label_stats = materialize_with_metrics(
        _build_cell_features(weekly_counts_df, -history_weeks, -1), share=F.avg("label")
    )
    test_df = _build_cell_features(weekly_counts_df, -history_weeks, 0)

    if label_stats["share"] in (None, 0, 1):
        # The training set is empty or single-class, so fall back to the share of active weeks.
        scored_df = test_df.withColumn("probability", F.col("active_share"))
    else:
        stages = [
            VectorAssembler(inputCols=list(CELL_FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
        ]
        model = save_and_reload(Pipeline(stages=stages).fit(train_df), model_path)
        scored_df = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )

    scored_df, metrics = materialize_with_metrics(
        scored_df.select(*CELL, "past_reports", "label", "probability"),
        expected_share=F.avg("probability"),
        actual_share=F.avg("label"),
    )
    metrics["area_under_roc"] = BinaryClassificationEvaluator(
        rawPredictionCol="probability"
    ).evaluate(scored_df)
    result_df = scored_df.select(
        *CELL, "past_reports", (F.col("label") == 1).alias("had_report"), "probability"
    )
    return log_job_result("cell risk model, held out", result_df, metrics)


def _build_cell_features(
    weekly_counts_df: DataFrame, first_week: int, target_week: int
) -> DataFrame:
    """Build features from the weeks before `target_week`. `label` is whether the cell had a report in that week."""
    num_weeks = target_week - first_week
    in_history = f"week >= {first_week} AND week < {target_week}"
    cells_df = weekly_counts_df.groupBy(*CELL).agg(
        F.expr(f"sum(if({in_history}, reports, 0)) AS past_reports"),
        F.expr(
            f"log1p(sum(if({in_history}, reports * pow(0.5, {target_week} - week), 0))) AS recent_rate"
        ),
        F.expr(f"count_if({in_history}) / {num_weeks} AS active_share"),
        F.expr(f"double(max(week = {target_week})) AS label"),
    )
    rate_cols = {"own_rate": F.log(F.col("past_reports") / num_weeks)}
    for block_size in BLOCK_SIZES:
        block_window = Window.partitionBy(
            *(F.floor(F.col(axis) / block_size) for axis in CELL)
        )
        rate_cols[f"block_rate_{block_size}"] = F.log1p(
            (F.sum("past_reports").over(block_window) - F.col("past_reports"))
            / num_weeks
        )
    return cells_df.filter("past_reports > 0").withColumns(rate_cols)


def _period_index(start: datetime, period: timedelta) -> Column:
    """Return the period index of `created_at`: 0 for the period beginning at `start`, -1 for the previous one, etc."""
    return F.floor(
        seconds_between(timestamp(start), "created_at") / period.total_seconds()
    )
