"""Streaming hotspot jobs: alerts for reports inside a hotspot, and incremental updates from a change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.boxes import BoxTree
from blotter.operators.dbscan import drop_noise
from blotter.operators.proximity import deduplicate_points
from blotter.operators.skew import salted_join
from blotter.plans.feeds import is_delete
from blotter.plans.hotspots import (
    EPS,
    LOOKBACK_DAYS,
    MIN_SAMPLES,
    HOTSPOT_SUMMARY_SCHEMA,
    hotspot_input,
    hotspot_reports,
    aggregate_hotspot_sites,
    hotspot_stats,
    label_hotspots,
    neighborhood,
    number_hotspots,
)
from blotter.plans.incidents import (
    POINT_KWARGS,
    LOCATION_COLUMNS,
    filter_completed,
    filter_located,
)
from blotter.schemas import conform_output
from blotter.sources.tables import AppendTable
from blotter.streaming.clock import BatchContext
from blotter.streaming.runner import start_foreach_batch
from blotter.streaming.upkeep import ClusterUpdater
from blotter.workspace import materialize


class HotspotAlerts:
    """Emits one alert per change that places a completed report near a core point of a static set of hotspots."""

    def __init__(self, recent_incidents: DataFrame, folder: str):
        self.recent = recent_incidents
        self.folder = folder
        self.alerts = AppendTable(
            recent_incidents.sparkSession, f"{folder}/hotspot_alerts"
        )

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Cluster the recent incidents and index their core points once, then start or resume the query."""
        core_index = self._packed_cores()
        change_columns = ["change_id", "report_id", "changed_at"]

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            min_hotspot = F.min(F.struct(*core_index.labels)).alias("hotspot")
            alerts = (
                core_index.labels_in_reach(batch_df, change_columns)
                .groupBy(*change_columns)
                .agg(min_hotspot)
            )
            self.alerts.append(alerts.select(*change_columns, "hotspot.*"), batch_id)

        located_changes = filter_located(filter_completed(changes)).filter(~is_delete())
        located_changes = located_changes.select(
            *change_columns, *(F.col(name).cast("double") for name in LOCATION_COLUMNS)
        )
        return start_foreach_batch(
            located_changes.dropDuplicates(["change_id"]),
            write_alerts,
            self.folder,
            every,
        )

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()

    def _packed_cores(self) -> BoxTree:
        label_columns = ["hotspot_id", "primary_category"]
        labeled_sites = materialize(
            label_hotspots(aggregate_hotspot_sites(self.recent))
        )
        categories = hotspot_stats(labeled_sites).select(*label_columns)
        core_sites = salted_join(
            labeled_sites.filter("is_core"), categories, ["hotspot_id"]
        )
        points = materialize(
            deduplicate_points(
                core_sites, LOCATION_COLUMNS, label_columns, **POINT_KWARGS
            )
        )
        return BoxTree.build(points, neighborhood(), labels=label_columns)


class HotspotUpdater(ClusterUpdater):
    """Maintains hotspots as reports are inserted, moved, deleted or expired, reclustering only the affected areas.

    `published` maps each `root_id` in `members` to its `hotspot_id`.
    """

    by, space, min_samples, lookback_days, radius_degrees = (
        (),
        neighborhood(),
        MIN_SAMPLES,
        LOOKBACK_DAYS,
        EPS,
    )

    def result(self) -> DataFrame:
        """Return the hotspots as of the latest batch."""
        return conform_output(self.published.read(), HOTSPOT_SUMMARY_SCHEMA)

    def _tallies(self, incidents: DataFrame, run_time: datetime) -> DataFrame:
        return hotspot_reports(
            hotspot_input(incidents, run_time), "category", "created_at"
        )

    def _summaries(self, members: DataFrame, **extra_aggs: Column) -> DataFrame:
        extra_stats = (
            drop_noise(members)
            .groupBy("root_id")
            .agg(*(expr.alias(name) for name, expr in extra_aggs.items()))
        )
        return hotspot_stats(members, ["root_id"]).join(extra_stats, "root_id")

    def _numbered(self, context: BatchContext, deltas: DataFrame) -> DataFrame:
        return number_hotspots(self.clusters.read())
