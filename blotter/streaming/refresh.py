"""Streaming jobs that update the result tables as new input arrives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs.refresh import JOBS, Job, refresh_all
from blotter.plans.feeds import REPORT_VALUE_COLUMNS
from blotter.plans.incidents import (
    DEFAULT_SEVERITY,
    completed_reports,
    enrich_reports,
    is_recent,
    with_weekly_slot,
    filter_lookback,
)
from blotter.plans.temporal import (
    LOOKBACK_DAYS,
    RATED_SLOT_SCHEMA,
    SLOT_KEY,
    rate_slots,
)
from blotter.schemas import conform_output
from blotter.sources.digests import fingerprint
from blotter.sources.files import read_metadata, write_note
from blotter.sources.stores import Store
from blotter.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from blotter.streaming.clock import Clock, BatchJournal, BatchContext, with_heartbeat
from blotter.streaming.runner import start_foreach_batch
from blotter.workspace import broadcast_if_small, materialize_with_metrics

REPORT_TIMES_SCHEMA = {
    "id_range": "bigint",
    "report_id": "bigint",
    "created_at": "timestamp_ntz",
}
_SUM_COLUMNS = ("incident_count", "severity_sum")


class StreamingRefresh:
    """Upserts incoming reports and fully recomputes the result tables after each batch.

    A single new report can merge clusters and an expired one can split them, so the jobs are stateless and run from
    scratch. `report_analysis` is reread from `source` each time, and `clock` supplies the run time. Reports are
    partitioned by creation month, and a refresh reads only the months in its lookback window. A refresh runs on
    every trigger, so old reports expire and late analyses are picked up even if no new reports arrive.
    """

    def __init__(
        self,
        source: Store,
        target: Store,
        folder: str,
        clock: Clock,
        jobs: Sequence[Job] = JOBS,
    ):
        self.source = source
        self.target = target
        self.folder = folder
        self.clock = clock
        self.jobs = jobs
        self.arrived = KeyedTable(
            source.spark, f"{folder}/arrived_reports", ["id"], "month", rebalance=False
        )

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Each report keeps its last-arriving version, by `updated_at` within a batch."""
        versions = reports.select(
            "id", F.struct("updated_at", *REPORT_VALUE_COLUMNS).alias("version")
        )
        return start_foreach_batch(
            with_heartbeat(versions), self._refresh, self.folder, every
        )

    def recent_reports(self, run_time: datetime) -> DataFrame:
        """Return the stored reports from the month partitions that overlap the longest job lookback window."""
        cutoff = run_time - timedelta(days=max(job.lookback_days for job in self.jobs))
        return self.arrived.read().filter(
            F.col("month") >= cutoff.year * 100 + cutoff.month
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_versions = batch_df.groupBy("id").agg(F.max("version").alias("version"))
        month = F.year("created_at") * 100 + F.month("created_at")
        self.arrived.upsert(
            latest_versions.select("id", "version.*").withColumn("month", month),
            batch_id,
        )
        run_time = self.clock()
        incidents = enrich_reports(
            self.recent_reports(run_time), self.source.read("report_analysis")
        )
        refresh_all(incidents, self.target, run_time, self.jobs, side_by_side=True)


class StreamingSlots:
    """Aggregates incoming analyses into weekly slots and retracts them when they leave the lookback window.

    The timestamps of eligible reports are partitioned by ID range, and a batch reads only the ranges it needs. Its
    additions to the slots are also appended to `ledger`, clustered by date. When the clock advances, only the entries
    between the old and new cutoffs are read and subtracted, so each analysis is counted once and retracted once.

    `time` is a fixed run time or a clock, and defaults to the wall clock. All analyses in `arrived` are reaggregated
    only if the clock moves backwards or `reports` has changed since the last start.
    """

    def __init__(
        self,
        reports: DataFrame,
        folder: str,
        time: Clock | datetime | None = None,
        reports_per_range: int = 5_000_000,
    ):
        self.spark = reports.sparkSession
        self.folder = folder
        self.reports_per_range = reports_per_range
        self.reports = completed_reports(reports).select("report_id", "created_at")
        self.journal = BatchJournal(self.spark, folder, time)
        self.slots = SnapshotTable(self.spark, f"{folder}/weekly_slots")
        self.arrived, self.ledger = (
            AppendTable(self.spark, f"{folder}/{name}")
            for name in ("arrived", "ledger")
        )
        self.lookup = PartitionedTable(
            self.spark, f"{folder}/report_times", REPORT_TIMES_SCHEMA, "id_range"
        )
        self._range_note = f"{folder}/_id_ranges.json"

    def start(self, analysis: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. A batch runs on every trigger, so counts expire even without new data."""
        severity = F.coalesce("severity", F.lit(DEFAULT_SEVERITY))
        reports_fingerprint = fingerprint(self.reports)
        incidents = analysis.filter("category IS NOT NULL").select(
            "report_id",
            "category",
            F.lit(1).alias("incident_count"),
            severity.alias("severity_sum"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            context = self.journal.step(batch_id, reports_fingerprint)
            self._enter(batch_df, context)
            self._balance(context)

        return start_foreach_batch(
            with_heartbeat(incidents), process_batch, self.folder, every
        )

    def result(self) -> DataFrame:
        """Return the rated slots as of the latest batch."""
        return conform_output(self.slots.read(), RATED_SLOT_SCHEMA)

    def _enter(self, batch_df: DataFrame, context: BatchContext) -> None:
        """Append the batch's ledger entries. On a full rebuild, the batch writes a complete new ledger."""
        # Pre-aggregate to one row per report and category so that heavily analyzed reports do not cause skew.
        self.arrived.append(
            _sum_by_keys(batch_df, "report_id", "category"), context.batch_id
        )
        analysis_totals = self.arrived.read(since=context.batch_id)
        if context.is_afresh:
            self._store_lookup(context.run_time)
            analysis_totals = (
                _sum_by_keys(self.arrived.read(), "report_id", "category")
                if context.previous
                else analysis_totals
            )
        analysis_totals, metrics = materialize_with_metrics(
            analysis_totals, ranges=F.collect_set(self._id_range())
        )
        report_times = self.lookup.read().filter(
            F.col("id_range").isin(list(metrics["ranges"]))
        )
        joined = filter_lookback(report_times, LOOKBACK_DAYS, context.run_time).join(
            broadcast_if_small(analysis_totals), "report_id"
        )
        entries = joined.select(
            F.to_date("created_at").alias("day"),
            "created_at",
            "category",
            *_SUM_COLUMNS,
        )
        self.ledger.append(
            entries.hint("rebalance", "day").sortWithinPartitions("created_at"),
            context.batch_id,
        )

    def _balance(self, context: BatchContext) -> None:
        entries = with_weekly_slot(self.ledger.read(since=context.batch_id)).select(
            *SLOT_KEY, *_SUM_COLUMNS
        )
        if not context.is_afresh:
            entries = entries.union(
                self.slots.read(before=context.batch_id).select(*entries.columns)
            )
            if context.run_time > context.previous.run_time:
                prior_entries = self.ledger.read(context.built_at, context.batch_id)
                prior_entries = filter_lookback(
                    prior_entries, LOOKBACK_DAYS, context.previous.run_time
                )
                expired = with_weekly_slot(
                    prior_entries.filter(~is_recent(LOOKBACK_DAYS, context.run_time))
                )
                entries = entries.union(
                    expired.select(*SLOT_KEY, *(-F.col(name) for name in _SUM_COLUMNS))
                )
        self.slots.replace(
            rate_slots(_sum_by_keys(entries, *SLOT_KEY).filter("incident_count > 0")),
            context.batch_id,
        )

    def _store_lookup(self, run_time: datetime) -> None:
        recent_reports = filter_lookback(self.reports, LOOKBACK_DAYS, run_time)
        report_count, id_percentiles = recent_reports.select(
            F.count("*"), F.percentile_approx("report_id", [0.05, 0.95], 100)
        ).first()
        write_note(
            self.spark,
            self._range_note,
            [
                *map(float, id_percentiles or (0, 0)),
                report_count / self.reports_per_range,
            ],
        )
        self.lookup.replace_all(recent_reports.withColumn("id_range", self._id_range()))

    def _id_range(self) -> Column:
        """Return the range partition for `report_id`. Outlier IDs are clamped to the first or last range."""
        lower_bound, upper_bound, num_ranges = read_metadata(
            self.spark, self._range_note
        )
        normalized_id = (F.col("report_id") - lower_bound) / (
            upper_bound - lower_bound + 1
        )
        return F.floor(
            F.least(F.greatest(normalized_id + 1, F.lit(0)), F.lit(3)) * num_ranges
        )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
