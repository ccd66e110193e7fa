"""Incremental clustering of correlated incidents from the report change and analysis feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans.correlations import (
    DEFAULTS,
    LOOKBACK_DAYS,
    correlation_input,
    aggregate_correlation_sites,
    correlation_stats,
    number_clusters,
)
from blotter.plans.incidents import rounded_mean_severity
from blotter.schemas import CRIME_CORRELATIONS, conform_output
from blotter.sources.tables import SnapshotTable
from blotter.streaming.clock import BatchContext
from blotter.streaming.upkeep import ClusterUpdater

CLUSTER_SUMMARY_SCHEMA = {
    name: data_type
    for name, data_type in CRIME_CORRELATIONS.items()
    if name not in ("id", "last_updated")
}


class CorrelationUpdater(ClusterUpdater):
    """Maintains spatiotemporal clusters, reclustering only the categories and areas affected by each batch.

    Every category is clustered, including those too small to publish. A running count per category determines
    which are published, so a category that reaches the minimum size needs no extra clustering.
    """

    by, space, min_samples, lookback_days = (
        ("category",),
        DEFAULTS.neighborhood,
        DEFAULTS.min_samples,
        LOOKBACK_DAYS,
    )
    radius_degrees = DEFAULTS.eps / DEFAULTS.space_weight

    def result(self) -> DataFrame:
        """Return the clusters as of the latest batch."""
        return conform_output(self.published.read(), CLUSTER_SUMMARY_SCHEMA)

    def _tallies(self, incidents: DataFrame, run_time: datetime) -> DataFrame:
        recent_incidents = correlation_input(incidents, run_time)
        return aggregate_correlation_sites(
            recent_incidents, "report_id", "created_at"
        ).drop("first_at", "last_at")

    def _summaries(self, members: DataFrame, **extra_aggs: Column) -> DataFrame:
        time_columns = dict.fromkeys(("first_at", "last_at"), F.col("created_at"))
        return correlation_stats(members.withColumns(time_columns), **extra_aggs)

    def _numbered(self, context: BatchContext, deltas: DataFrame) -> DataFrame:
        category_sizes = SnapshotTable(self.spark, f"{self.folder}/category_sizes")
        counts = deltas.selectExpr(
            "category", "sign * incident_count AS incident_count"
        )
        if not context.is_afresh:
            counts = counts.union(category_sizes.read(before=context.batch_id))
        totals = counts.groupBy("category").agg(
            F.sum("incident_count").alias("incident_count")
        )
        category_sizes.replace(totals.filter("incident_count > 0"), context.batch_id)
        return number_clusters(self.clusters.read(), category_sizes.read()).withColumn(
            "avg_severity", rounded_mean_severity()
        )
