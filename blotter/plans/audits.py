"""Audit the reports that the jobs miss, either because they are filtered out or because they arrive late."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import EPOCH, interval_literal, period_index, timestamp
from blotter.plans import correlations, hotspots, temporal
from blotter.plans.feeds import is_delete
from blotter.plans.incidents import (
    filter_completed,
    enrich_reports,
    is_completed,
    is_located,
    is_recent,
    filter_lookback,
)

REFRESH_INTERVAL = timedelta(hours=6)


@dataclass(frozen=True)
class JobInput:
    """The input filters and minimum incident counts of a job."""

    job: str
    days: int
    needs_place: bool = False
    needs_category: bool = False
    min_incidents: int = 0
    min_category_incidents: int = 0

    def before_join(self, as_of: datetime) -> Column:
        """Return an aggregate that counts the reports remaining after each successive filter."""
        return F.struct(
            F.lit(self.job).alias("job"),
            F.count("*").alias("all_reports"),
            F.count_if(is_completed()).alias("completed"),
            F.count_if(is_completed() & is_recent(self.days, as_of)).alias("recent"),
            F.count_if(is_completed() & self._takes(as_of)).alias("located"),
        )

    def per_category(self, as_of: datetime) -> Column:
        """Return an aggregate that counts a category's incidents after the join and after the category filter."""
        passes_filters = self._takes(as_of) & (
            F.col("categorized") | F.lit(not self.needs_category)
        )
        return F.struct(
            _sum_if(self._takes(as_of), F.col("incident_count")).alias("joined"),
            _sum_if(passes_filters, F.col("incident_count")).alias("kept"),
        ).alias(self.job)

    def after_join(self) -> Column:
        """Return an aggregate that totals the `per_category` counts before and after applying the minimum sizes."""
        joined_count = F.col(self.job)["joined"]
        kept_count = F.col(self.job)["kept"]
        usable_count = F.when(
            F.sum(kept_count) >= self.min_incidents,
            _sum_if(kept_count >= self.min_category_incidents, kept_count),
        )
        return F.struct(
            F.lit(self.job).alias("job"),
            F.sum(joined_count).alias("joined"),
            F.sum(kept_count).alias("categorized"),
            usable_count.alias("usable"),
        )

    def _takes(self, as_of: datetime) -> Column:
        return is_recent(self.days, as_of) & (
            is_located() | F.lit(not self.needs_place)
        )


JOB_INPUTS = (
    JobInput("hotspot_analysis", hotspots.LOOKBACK_DAYS, needs_place=True),
    JobInput("temporal_patterns", temporal.LOOKBACK_DAYS, needs_category=True),
    JobInput(
        "crime_correlations",
        correlations.LOOKBACK_DAYS,
        needs_place=True,
        needs_category=True,
        min_incidents=correlations.DEFAULTS.min_incidents,
        min_category_incidents=correlations.DEFAULTS.min_category_incidents,
    ),
)
LOOKBACKS = sorted(job.days for job in JOB_INPUTS)


def job_input_funnel(
    reports: DataFrame, analysis: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each job's remaining rows after every filter and after the join. All three jobs share one join."""

    def aggregate_per_job(df: DataFrame, agg_exprs: Iterable[Column]) -> DataFrame:
        return df.agg(F.array(*agg_exprs).alias("jobs")).select(F.inline("jobs"))

    incidents = filter_lookback(
        enrich_reports(reports, analysis), max(LOOKBACKS), as_of
    )
    category_counts = incidents.groupBy("category").agg(
        *(job.per_category(as_of) for job in JOB_INPUTS)
    )
    pre_join_counts = aggregate_per_job(
        reports, (job.before_join(as_of) for job in JOB_INPUTS)
    )
    post_join_counts = aggregate_per_job(
        category_counts, (job.after_join() for job in JOB_INPUTS)
    )
    return pre_join_counts.join(post_join_counts, "job").fillna(0)


def count_late_arrivals(
    reports: DataFrame, changes: DataFrame, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Count the reports first seen at each refresh, and how many are late or already outside each lookback window."""
    upserts = filter_completed(changes).filter(
        ~is_delete() & F.col("created_at").isNotNull()
    )
    first_changes = upserts.groupBy("report_id").agg(
        F.min(F.struct("received_at", "change_id", "created_at")).alias("first")
    )
    new_reports = first_changes.join(
        reports.select(F.col("id").alias("report_id")), "report_id", "left_anti"
    ).select("first.*")
    refresh_time = timestamp(EPOCH) + interval_literal(interval) * (
        period_index("received_at", interval) + 1
    )
    age = F.col("refresh_time") - F.col("created_at")
    return (
        new_reports.withColumn("refresh_time", refresh_time)
        .groupBy("refresh_time")
        .agg(
            F.count("*").alias("new_reports"),
            F.count_if(age > interval_literal(interval)).alias("late_reports"),
            *(
                F.count_if(age >= interval_literal(timedelta(days=days))).alias(
                    f"past_{days}_days"
                )
                for days in LOOKBACKS
            ),
        )
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value))
