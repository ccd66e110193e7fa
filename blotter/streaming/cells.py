"""Streaming jobs over map grid cells: sliding-window report counts and burst detection."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.clock import EPOCH, period_index, timestamp
from blotter.operators.sessions import aggregate_event_spans, merge_spans
from blotter.plans.incidents import CELL, completed_reports, filter_located, with_cell
from blotter.sources.tables import AppendTable, KeyedTable
from blotter.streaming.runner import start_foreach_batch
from blotter.workspace import (
    ConfigurationError,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

CELL_WEEK_COLUMNS = (*CELL, "week")


class CellWindows:
    """Counts reports per cell in sliding windows and stores the windows with at least `min_reports`.

    Without a watermark, a streaming aggregation would keep every window of every cell in state indefinitely. Instead,
    counts are pre-aggregated on disk by *pane*, the longest interval that no window boundary splits, so each report is
    stored once. A batch aggregates only the windows that overlap its panes and could reach the threshold.
    """

    # Number of batches between compactions, which rewrite the panes into one directory with one row per cell and pane.
    compact_every = 16

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        min_reports: int = 5,
    ):
        self.folder = folder
        self.length = length
        self.slide = slide
        self.min_reports = min_reports
        self.windows = KeyedTable(
            spark, f"{folder}/cell_windows", ["window_start", *CELL]
        )
        self.panes = AppendTable(spark, f"{folder}/cell_panes")

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Counts only increase, so stored windows never need to be retracted."""
        if self.windows.exists() and not self.panes.exists():
            raise ConfigurationError(
                f"{self.folder} holds windows without their panes; use a new folder"
            )
        length_us, slide_us = (
            _duration_to_microseconds(reports.sparkSession, duration)
            for duration in (self.length, self.slide)
        )
        pane_us = math.gcd(length_us, slide_us)
        epoch_us_sql = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{EPOCH}', last_at)"
        pane_index = F.expr(
            f"({epoch_us_sql} - pmod({epoch_us_sql}, {pane_us})) div {pane_us}"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store_panes(batch_df, batch_id, pane_index)
            self.windows.upsert(
                self._changed_windows(batch_id, pane_index, length_us // pane_us - 1),
                batch_id,
            )

        return start_foreach_batch(
            _assign_cells(reports), process_batch, self.folder, every
        )

    def result(self) -> DataFrame:
        """Return the windows that have reached `min_reports`, including those still open."""
        return self.windows.read()

    def _stored_panes(self, last_batch_id: int) -> DataFrame:
        return self.panes.read(
            since=last_batch_id - last_batch_id % self.compact_every,
            before=last_batch_id + 1,
        )

    def _store_panes(
        self, batch_df: DataFrame, batch_id: int, pane_index: Column
    ) -> None:
        counts = batch_df.selectExpr(
            *CELL,
            "1L AS report_count",
            "created_at AS last_at",
            f"{batch_id}L AS batch",
        )
        if batch_id and batch_id % self.compact_every == 0:
            counts = counts.unionByName(self._stored_panes(batch_id - 1))
        panes = counts.groupBy(*CELL, pane_index.alias("pane")).agg(
            *_count_aggregates()
        )
        self.panes.append(panes.drop("pane"), batch_id)

    def _changed_windows(
        self, batch_id: int, pane_index: Column, max_offset: int
    ) -> DataFrame:
        """Return this batch's windows that reach `min_reports`. Panes up to `max_offset` apart can share a window."""
        panes = self._stored_panes(batch_id).withColumn("pane", pane_index)
        is_new = F.col("batch") == batch_id
        min_pane, max_pane = (
            panes.filter(is_new)
            .agg(F.min("pane") - max_offset, F.max("pane") + max_offset)
            .first()
        )
        window_spec = (
            Window.partitionBy(*CELL)
            .orderBy("pane")
            .rangeBetween(-max_offset, max_offset)
        )
        is_candidate = (F.sum("report_count").over(window_spec) >= self.min_reports) & (
            F.max("batch").over(window_spec) == batch_id
        )
        panes = (
            panes.filter(F.col("pane").between(min_pane, max_pane))
            .withColumn("matters", is_candidate)
            .filter("matters")
        )
        # All timestamps in a pane fall in the same windows, so `last_at` can represent the whole pane.
        windows = panes.groupBy(
            F.window("last_at", self.length, self.slide), *CELL
        ).agg(*_count_aggregates())
        changed_windows = windows.filter(
            is_new & (F.col("report_count") >= self.min_reports)
        )
        return changed_windows.select(
            F.col("window.start").alias("window_start"),
            *CELL,
            "report_count",
            "last_at",
        )


class CellBursts:
    """Sessionizes each cell's reports, with `pause` as the maximum gap within a session.

    Spark's session windows need a watermark to emit results. Instead, all sessions are stored, including those below
    `min_reports`, so a late report can merge two of them. Sessions are partitioned by week and split at week
    boundaries, so a batch reads only its own weeks and rewrites only the sessions within `pause` of its reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pause: timedelta = timedelta(hours=1),
        min_reports: int = 3,
    ):
        self.folder = folder
        self.pause = pause
        self.min_reports = min_reports
        self.runs = KeyedTable(
            spark,
            f"{folder}/cell_runs",
            [*CELL_WEEK_COLUMNS, "first_at"],
            partition_column="week",
        )

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        reports_with_week = _assign_cells(reports).withColumn(
            "week", period_index("created_at", timedelta(weeks=1))
        )
        return start_foreach_batch(reports_with_week, self._merge, self.folder, every)

    def result(self) -> DataFrame:
        """Return the sessions with at least `min_reports` reports, including those still open."""
        sessions = merge_spans(self.runs.read(), CELL, self.pause).withColumnRenamed(
            "event_count", "report_count"
        )
        return sessions.filter(F.col("report_count") >= self.min_reports)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = aggregate_event_spans(
            batch_df, CELL_WEEK_COLUMNS, "created_at", self.pause
        ).drop("period")
        affected_spans = None
        if batch_id:
            spans, metrics = materialize_with_metrics(
                spans, weeks=F.collect_set("week")
            )
            stored = self.runs.read(before=batch_id).filter(
                F.col("week").isin(list(metrics["weeks"]))
            )
            incoming = broadcast_if_small(spans)
            max_gap = F.lit(self.pause)
            gap_conditions = [
                stored["first_at"] <= incoming["last_at"] + max_gap,
                stored["last_at"] >= incoming["first_at"] - max_gap,
            ]
            key_conditions = [stored[key] == incoming[key] for key in CELL_WEEK_COLUMNS]
            affected_spans = materialize(
                stored.join(incoming, [*key_conditions, *gap_conditions], "left_semi")
            )
            spans = affected_spans.unionByName(spans)
        self.runs.upsert(
            merge_spans(spans, CELL_WEEK_COLUMNS, self.pause),
            batch_id,
            removed=affected_spans,
        )


def _assign_cells(reports: DataFrame) -> DataFrame:
    valid_reports = filter_located(completed_reports(reports)).filter(
        "created_at IS NOT NULL"
    )
    return with_cell(valid_reports).select(*CELL, "created_at")


def _count_aggregates() -> list[Column]:
    return [
        F.sum("report_count").alias("report_count"),
        *(F.max(name).alias(name) for name in ("last_at", "batch")),
    ]


def _duration_to_microseconds(spark: SparkSession, duration: str) -> int:
    """Convert a window duration string to microseconds, using Spark's own parsing."""
    window_df = (
        spark.range(1)
        .select(timestamp(EPOCH).alias("moment"))
        .select(F.window("moment", duration))
    )
    return window_df.selectExpr(
        "timestampdiff(MICROSECOND, window.start, window.end)"
    ).first()[0]
