"""Derived views of the weekly slots: rollups, high-risk windows, regional patterns, snapshots and diffs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    interval_literal,
    timestamp,
)
from blotter.functions.rules import risk_rank
from blotter.plans.incidents import (
    REGION,
    REGIONS_PER_DEGREE,
    AGGREGATE_COLUMNS,
    WEEKLY_SLOT_COLUMNS,
    filter_categorized,
    filter_located,
    mean_severity,
    aggregate_incidents,
    with_cell,
    with_weekly_slot,
    filter_lookback,
)
from blotter.plans.temporal import (
    LOOKBACK_DAYS,
    RATED_SLOT_SCHEMA,
    SLOT_KEY,
    rate_slots,
    weekly_slot_stats,
)
from blotter.schemas import Schema, conform_output, create_local_df

SLOT_HISTORY_SCHEMA: Schema = {"run_id": "bigint", **RATED_SLOT_SCHEMA}


def rollup_slots(incidents: DataFrame) -> DataFrame:
    """Aggregate over every subset of weekday, hour and category; null marks a rolled-up dimension.

    Each report has one weekday and hour, so distinct report counts are additive across slots and all eight grouping
    sets can be computed from the small slot-level aggregate. Each report is counted on its first row in sort order,
    so tasks only need a hash table of slots, not of reports.
    """
    report_window = Window.partitionBy("report_id").orderBy(*SLOT_KEY)

    def is_first(*keys: str) -> Column:
        return ~F.struct(*keys).eqNullSafe(F.lag(F.struct(*keys)).over(report_window))

    first_row_flags = {
        "in_category": is_first(*SLOT_KEY),
        "in_all": is_first(*WEEKLY_SLOT_COLUMNS),
    }
    flagged = with_weekly_slot(incidents).withColumns(first_row_flags).drop("report_id")
    slot_counts = aggregate_incidents(
        flagged, *SLOT_KEY, **{name: F.count_if(name) for name in first_row_flags}
    )
    unpivot_expr = (
        "stack(2, category, in_category, NULL, in_all) AS (category, report_count)"
    )
    slots = slot_counts.selectExpr(
        *WEEKLY_SLOT_COLUMNS, *AGGREGATE_COLUMNS, unpivot_expr
    )
    grouping_sets = [
        [*time_cols, "category"]
        for time_cols in ([], ["day_of_week"], ["hour_of_day"], WEEKLY_SLOT_COLUMNS)
    ]
    return slots.groupingSets(grouping_sets, *SLOT_KEY).agg(
        F.sum("incident_count").alias("incident_count"),
        F.sum("report_count").alias("report_count"),
        (F.sum("severity_sum") / F.sum("incident_count")).alias("avg_severity"),
        F.max("max_severity").alias("max_severity"),
    )


def high_risk_windows(incidents: DataFrame) -> DataFrame:
    """Find consecutive `high` or `critical` hours per category, wrapping around from Saturday to Sunday."""
    high_risk_slots = rate_slots(weekly_slot_stats(incidents)).filter(
        F.col("risk_level").isin("high", "critical")
    )
    hour_of_week = F.col("day_of_week") * HOURS_PER_DAY + F.col("hour_of_day")
    # Gaps and islands on at most 168 rows per category: consecutive hours share the count of earlier lower-risk hours.
    category_window = Window.partitionBy("category")
    island_id = (
        hour_of_week - F.row_number().over(category_window.orderBy(hour_of_week)) + 1
    )
    wraps_around = (island_id == 0) & (
        F.max(hour_of_week).over(category_window) == HOURS_PER_WEEK - 1
    )
    island_slots = high_risk_slots.withColumns(
        {
            "run": F.when(
                wraps_around, HOURS_PER_WEEK - F.count("*").over(category_window)
            ).otherwise(island_id),
            "position": F.when(wraps_around, hour_of_week + HOURS_PER_WEEK).otherwise(
                hour_of_week
            ),
        }
    )
    island_aggs = {
        "start_day": F.min_by("day_of_week", "position"),
        "start_hour": F.min_by("hour_of_day", "position"),
        "hours": F.count("*").cast("int"),
        "critical_hours": F.count_if(F.col("risk_level") == "critical").cast("int"),
    }
    islands = aggregate_incidents(island_slots, "category", "run", **island_aggs)
    return islands.select(
        "category",
        *island_aggs,
        "incident_count",
        mean_severity().alias("avg_severity"),
    )


def regional_patterns(incidents: DataFrame) -> DataFrame:
    """Compute the rated slots for each one-degree region."""
    slots = weekly_slot_stats(
        with_cell(filter_located(incidents), REGION, REGIONS_PER_DEGREE), *REGION
    )
    return conform_output(
        rate_slots(slots), {**dict.fromkeys(REGION, "int"), **RATED_SLOT_SCHEMA}
    )


def slot_snapshots(
    incidents: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconstruct the rated slots that each run in `runs` (`run_id`, `started_at`) would have published.

    Each day is split into segments at the lookback window boundaries. All incidents in a segment belong to the same
    runs, so they are pre-aggregated once and only the aggregates are joined to the runs.
    """
    first_start, last_start = runs.agg(F.min("started_at"), F.max("started_at")).first()
    if first_start is None:
        return create_local_df(runs.sparkSession, SLOT_HISTORY_SCHEMA)
    lookbacks = runs.select(
        "run_id",
        "started_at",
        (F.col("started_at") - interval_literal(timedelta(days=days))).alias("since"),
    )
    boundaries = lookbacks.selectExpr("explode(array(since, started_at)) AS cut")
    boundaries_by_day = boundaries.groupBy(F.to_date("cut").alias("day")).agg(
        F.collect_set("cut").alias("cuts")
    )

    in_range = filter_categorized(filter_lookback(incidents, days, first_start)).filter(
        F.col("created_at") <= timestamp(last_start)
    )
    dated_incidents = (
        with_weekly_slot(in_range)
        .drop("report_id")
        .withColumn("day", F.to_date("created_at"))
    )
    next_boundary = F.expr("array_min(filter(cuts, cut -> cut >= created_at))")
    segmented = dated_incidents.join(boundaries_by_day, "day", "left").withColumn(
        "next_cut", next_boundary
    )
    segment_stats = aggregate_incidents(
        segmented, "day", "next_cut", *SLOT_KEY, moment=F.max("created_at")
    )

    run_days = lookbacks.selectExpr(
        "*", "explode(sequence(date(since), date(started_at))) AS day"
    )
    run_segments = segment_stats.join(run_days, "day").filter(
        "moment > since AND moment <= started_at"
    )
    return conform_output(
        rate_slots(aggregate_incidents(run_segments, "run_id", *SLOT_KEY)),
        SLOT_HISTORY_SCHEMA,
    )


def diff_slots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two temporal tables, returning each slot's change action and whether its risk level increased."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *SLOT_KEY,
            F.struct("incident_count", "avg_severity", "risk_level").alias(alias),
        )

    action = """
        CASE WHEN old IS NULL THEN 'insert'
             WHEN new IS NULL THEN 'delete'
             WHEN old != new THEN 'update'
             ELSE 'none' END
    """
    return (
        pack_values(old, "old")
        .join(pack_values(new, "new"), list(SLOT_KEY), "full")
        .selectExpr(
            *SLOT_KEY,
            "old.incident_count AS old_count",
            "new.incident_count AS new_count",
            "old.risk_level AS old_risk",
            "new.risk_level AS new_risk",
            f"{action} AS action",
        )
        .withColumn("escalated", risk_rank("new_risk") > risk_rank("old_risk"))
    )
