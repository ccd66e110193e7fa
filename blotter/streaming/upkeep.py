"""Incremental maintenance of density clusters from change feeds and a clock, with cost proportional to the changes.

Each batch takes the reports it references, plus those that expired since the previous batch, and diffs their incidents
before and after. The diff is passed to `update_clusters` as deletes and inserts, so expiry is handled as a delete.
Members whose label changed are then upserted, and only their clusters are re-aggregated.

Members are partitioned by `sheet`, a square map tile sized to the row count. Each cluster stores its bounding box in
area cells, so a batch reads only the partitions around its changes and those of the clusters found there.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.dbscan import dbscan
from blotter.operators.incremental import STIRRED_RADII, update_clusters
from blotter.operators.skew import salted_join
from blotter.operators.space import Space
from blotter.plans.incidents import (
    AREA,
    AREAS_PER_DEGREE,
    POINT_KWARGS,
    is_recent,
    aggregate_incidents,
    with_cell,
)
from blotter.sources.buckets import KeyLookup
from blotter.sources.files import read_metadata, write_note
from blotter.sources.tables import KeyedTable, SnapshotTable
from blotter.streaming.clock import Clock, BatchJournal, BatchContext, with_heartbeat
from blotter.streaming.inputs import IncrementalInputs, union_feed_events
from blotter.streaming.runner import start_foreach_batch
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    with_size_bound,
)

# A partition is 2 ** bits area cells wide. The widest covers the whole map; out-of-range cells are clamped to its edge.
_MAX_PARTITION_BITS = 15
# Split each partition into files of at most this many members so that several tasks can read it in parallel.
_MEMBERS_PER_FILE = 100_000


class ClusterUpdater(ABC):
    """Streaming job that maintains the `members`, `clusters` and `published` tables in `folder`.

    `members` has one row per report and category with its cluster's `root_id`, which is stable when other clusters are
    added or removed. `clusters` has one summary per root, and `published` is the numbered result after each batch.

    `time` is a fixed run time or a clock, and defaults to the system clock. The static tables are read on each start.
    If they have changed, or the clock has moved backwards, the next batch recomputes all clusters.
    """

    by: Sequence[str]
    space: Space
    min_samples: int
    lookback_days: int
    radius_degrees: float

    def __init__(
        self,
        reports: DataFrame,
        analysis: DataFrame,
        folder: str,
        time: Clock | datetime | None = None,
        rows_per_sheet: int = 1_000_000,
    ):
        self.spark = reports.sparkSession
        self.folder = folder
        self.rows_per_sheet = rows_per_sheet
        self.inputs, self.journal = IncrementalInputs(
            reports, analysis, folder
        ), BatchJournal(self.spark, folder, time)
        keys = ["report_id", "category", "sheet"]
        self.members = KeyedTable(
            self.spark,
            f"{folder}/members",
            keys,
            "sheet",
            sparse_changes=True,
            maxRecordsPerFile=_MEMBERS_PER_FILE,
        )
        self.clusters = SnapshotTable(self.spark, f"{folder}/clusters")
        self.published = SnapshotTable(self.spark, f"{folder}/published")
        self._cluster_key = [*self.by, "root_id"]
        self._sheet_note = f"{folder}/_sheets.json"

    def start(
        self,
        changes: DataFrame,
        messages: DataFrame | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. A batch runs on every trigger, so incidents expire even without new input."""
        config = (
            self.inputs.prepare(),
            self.space.rule,
            self.radius_degrees,
            self.min_samples,
            self.lookback_days,
        )

        def process_batch(events: DataFrame, batch_id: int) -> None:
            batch = self.journal.step(batch_id, config)
            # An incremental update reuses the events, so materialize them to avoid fetching and parsing them again.
            events = events if batch.is_afresh else materialize(events)
            self.inputs.record(events, batch_id)
            if batch.is_afresh:
                self._cluster_afresh(batch)
            else:
                self._update(batch, events)

        return start_foreach_batch(
            with_heartbeat(union_feed_events(changes, messages)),
            process_batch,
            self.folder,
            every,
        )

    def members_on(
        self, partitions: Collection[int], before: int | None = None
    ) -> DataFrame:
        """Read the members in the given partitions. Files in all other partitions are pruned."""
        return self.members.read(before, among=F.col("sheet").isin(sorted(partitions)))

    @abstractmethod
    def _tallies(self, incidents: DataFrame, run_time: datetime) -> DataFrame:
        """Return one row per eligible report and category, with `created_at`, location and the columns of `space`."""

    @abstractmethod
    def _summaries(self, members: DataFrame, **extra_aggs: Column) -> DataFrame:
        """Aggregate all members of each cluster into one row, including `extra_aggs`."""

    @abstractmethod
    def _numbered(self, batch: BatchContext, deltas: DataFrame) -> DataFrame:
        """Return the rows to publish. `deltas` holds the points that this batch adds or removes, with a `sign`."""

    def _cluster_afresh(self, batch: BatchContext) -> None:
        incidents = self.inputs.incidents(self.inputs.events(batch.batch_id))
        points, count = materialize_with_count(self._placed(incidents, batch))
        write_note(
            self.spark, self._sheet_note, {"bits": self._sheet_bits(points, count)}
        )
        labelled = dbscan(
            points, self.space, self.min_samples, self.by, label=None, **POINT_KWARGS
        )
        previous_members = (
            self.members.read(before=batch.batch_id) if batch.previous else None
        )
        self.members.upsert(
            self._with_sheet(labelled), batch.batch_id, previous_members
        )
        self.clusters.replace(self._described(self.members.read()), batch.batch_id)
        self.published.replace(
            self._numbered(batch, points.withColumn("sign", F.lit(1))), batch.batch_id
        )

    def _update(self, batch: BatchContext, events: DataFrame) -> None:
        deltas, count = materialize_with_count(self._moves(batch, events))
        if not count:
            return
        removed, added = (
            with_size_bound(deltas.filter(F.col("sign") == sign).drop("sign"), deltas)
            for sign in (-1, 1)
        )
        clusters = self.clusters.read(before=batch.batch_id)
        affected_roots = []
        partitions = self._sheets_near(
            aggregate_incidents(deltas, "sheet", **_area_bounds_aggregates()),
            STIRRED_RADII,
        )
        read_partitions = cache(self.members_on)

        def read_members(roots: DataFrame, before: int | None) -> DataFrame:
            partitions.update(
                self._sheets_near(
                    clusters.join(broadcast_if_small(roots), self._cluster_key, "semi"),
                    1,
                )
            )
            return read_partitions(frozenset(partitions), before)

        def load_affected(roots: DataFrame) -> DataFrame:
            affected_roots.append(roots)
            return read_members(roots, batch.batch_id)

        nearby = read_partitions(frozenset(partitions), batch.batch_id)
        changed = update_clusters(
            nearby,
            removed,
            added,
            self.space,
            self.min_samples,
            self.by,
            load_affected,
            **POINT_KWARGS,
        )
        changed = materialize(changed)
        self.members.upsert(changed, batch.batch_id, removed)

        # A border member may have been reassigned to or from a cluster that was not directly affected.
        adjacent_roots = changed.select(
            *self.by, F.explode("near_roots").alias("root_id")
        )
        roots = materialize(adjacent_roots.unionByName(*affected_roots).distinct())
        recomputed = self._described(
            salted_join(read_members(roots, None), roots, self._cluster_key)
        )
        unchanged = clusters.join(
            broadcast_if_small(roots), self._cluster_key, "left_anti"
        )
        self.clusters.replace(recomputed.unionByName(unchanged), batch.batch_id)
        self.published.replace(self._numbered(batch, deltas), batch.batch_id)

    def _moves(self, batch: BatchContext, events: DataFrame) -> DataFrame:
        """Return the old (`sign` -1) and new (`sign` 1) points of each report and group that changed in this batch."""
        ids = events.select("report_id")
        if batch.run_time > batch.previous.run_time:
            expired = self.members.read(batch.batch_id).filter(
                ~is_recent(self.lookback_days, batch.run_time)
            )
            ids = expired.select("report_id").union(ids)
        incidents = self.inputs.incidents_of(
            KeyLookup(ids), self.inputs.events(batch.previous.batch_id), events
        )
        before, after = map(self._placed, incidents, (batch.previous, batch))
        key = ["report_id", *self.by]
        signed = (
            before.withColumn("sign", F.lit(-1))
            .union(after.withColumn("sign", F.lit(1)))
            .repartition(*key)
        )
        flagged = signed.withColumn(
            "_differs", F.count("*").over(Window.partitionBy(*before.columns)) == 1
        )
        changed = flagged.withColumn(
            "_differs", F.max("_differs").over(Window.partitionBy(*key))
        ).filter("_differs")
        return self._with_sheet(changed.drop("_differs"))

    def _placed(self, incidents: DataFrame, batch: BatchContext) -> DataFrame:
        return with_cell(
            self._tallies(incidents, batch.run_time), AREA, AREAS_PER_DEGREE
        )

    def _described(self, members: DataFrame) -> DataFrame:
        return self._summaries(members, **_area_bounds_aggregates())

    def _sheet_bits(self, points: DataFrame, count: int) -> int:
        """Return the largest width, in bits, at which non-empty partitions average at most `rows_per_sheet` rows."""
        if count <= self.rows_per_sheet:
            return _MAX_PARTITION_BITS
        widths = range(_MAX_PARTITION_BITS)
        partition_counts = points.select(
            *(F.approx_count_distinct(_spatial_partition(bits)) for bits in widths)
        ).first()
        return max(
            (
                bits
                for bits in widths
                if partition_counts[bits] * self.rows_per_sheet >= count
            ),
            default=0,
        )

    def _with_sheet(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "sheet",
            _spatial_partition(read_metadata(self.spark, self._sheet_note)["bits"]),
        )

    def _sheets_near(self, bounds: DataFrame, num_radii: int) -> set[int]:
        """Return the ids of the partitions within `num_radii` radii of any bounding box in `bounds`.

        `bounds` has the columns of `_area_bounds_aggregates`. Only a few numbers per table partition are collected.
        """
        bits = read_metadata(self.spark, self._sheet_note)["bits"]
        if bits == _MAX_PARTITION_BITS:
            return {0}
        margin = (
            math.floor(num_radii * self.radius_degrees * AREAS_PER_DEGREE * 1.01) + 1
        )
        for axis in AREA:
            ends = (F.col(f"least_{axis}") - margin, F.col(f"most_{axis}") + margin)
            bounds = bounds.withColumn(
                axis,
                F.explode(
                    F.sequence(*(_partition_axis_index(end, bits) for end in ends))
                ),
            )
        return {
            partition
            for (partition,) in bounds.select(_encode_partition_id(*map(F.col, AREA)))
            .distinct()
            .collect()
        }


def _area_bounds_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the minimum and maximum area cell on each axis."""
    return {
        f"{prefix}_{axis}": agg(axis)
        for axis in AREA
        for prefix, agg in (("least", F.min), ("most", F.max))
    }


def _spatial_partition(bits: int) -> Column:
    return _encode_partition_id(
        *(_partition_axis_index(F.col(axis), bits) for axis in AREA)
    )


def _partition_axis_index(area: Column, bits: int) -> Column:
    offset = 2 ** (_MAX_PARTITION_BITS - 1)
    return F.shiftright(
        F.least(F.greatest(area, F.lit(-offset)), F.lit(offset - 1)) + offset, bits
    )


def _encode_partition_id(row: Column, column: Column) -> Column:
    return F.shiftleft(row, _MAX_PARTITION_BITS) + column
