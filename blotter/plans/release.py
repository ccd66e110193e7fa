"""Report counts for public release, generalized in space and time to a minimum group size (k-anonymity)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import day_of_week
from blotter.functions.exact import from_scaled_integer
from blotter.plans.incidents import (
    CELL,
    DEFAULT_CATEGORY,
    completed_reports,
    filter_located,
    with_cell,
)
from blotter.plans.quality import latest_analysis
from blotter.schemas import Schema

MIN_REPORTS = 5

MIN_REPORTS_PER_GROUP: Schema = {
    "detail_level": "int",
    "cell_lat": "decimal(6,2)",
    "cell_lng": "decimal(6,2)",
    "period_start": "date",
    "category": "string",
    "report_count": "bigint",
}


class GeneralizationLevel(NamedTuple):
    """Granularity of a group: its cell size in hundredths of a degree, and its period (`day`, `week` or `month`)."""

    side: int
    period: str

    def corner(self) -> list[Column]:
        """Return the southwest corner of each row's cell at this level, in hundredths of a degree."""
        return [
            (
                F.col(name)
                if self.side == 1
                else F.col(name) - F.pmod(name, F.lit(self.side))
            )
            for name in CELL
        ]


GENERALIZATION_LEVELS = (
    GeneralizationLevel(1, "day"),
    GeneralizationLevel(1, "week"),
    GeneralizationLevel(10, "week"),
    GeneralizationLevel(100, "month"),
)


def daily_counts(reports: DataFrame, analysis: DataFrame) -> DataFrame:
    """Count completed reports with a location and timestamp by cell, `day` and latest category. Each counts once."""
    eligible = filter_located(completed_reports(reports)).filter(
        "created_at IS NOT NULL"
    )
    gridded = with_cell(eligible).select(
        "report_id", *CELL, F.col("created_at").cast("date").alias("day")
    )
    joined = gridded.join(
        latest_analysis(analysis).select("report_id", "category"), "report_id", "left"
    )
    grouped = joined.fillna({"category": DEFAULT_CATEGORY}).groupBy(
        "category", *CELL, "day"
    )
    return grouped.agg(F.count("*").alias("report_count"))


def generalize_counts(daily: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """Return the releasable groups, plus one row per category with a null `detail_level` for suppressed reports.

    Each of the `GENERALIZATION_LEVELS` in turn groups the unreleased reports and releases the groups with at least
    `min_reports`. Weeks start on Sunday. A group has at most one row per grid cell and day, so hot locations do not
    cause skew.
    """
    periods = {
        "week": F.date_sub("day", day_of_week("day")),
        "month": F.trunc("day", "month"),
    }
    df = daily.withColumns({**periods, "released": F.lit(None)})
    for detail_level, level in enumerate(GENERALIZATION_LEVELS, start=1):
        south, west = level.corner()
        group_window = Window.partitionBy("category", south, west, level.period)
        unreleased_count = F.sum(
            F.when(F.col("released").isNull(), F.col("report_count"))
        ).over(group_window)
        group_key = F.struct(
            F.lit(detail_level).alias("detail_level"),
            from_scaled_integer(south, 2)
            .cast(MIN_REPORTS_PER_GROUP["cell_lat"])
            .alias("cell_lat"),
            from_scaled_integer(west, 2)
            .cast(MIN_REPORTS_PER_GROUP["cell_lng"])
            .alias("cell_lng"),
            F.col(level.period).alias("period_start"),
        )
        df = df.withColumn(
            "released",
            F.coalesce("released", F.when(unreleased_count >= min_reports, group_key)),
        )
    flattened = df.select("released.*", "category", "report_count")
    return flattened.groupBy(*flattened.columns[:-1]).agg(
        F.sum("report_count").alias("report_count")
    )
