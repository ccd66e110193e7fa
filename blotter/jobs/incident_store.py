"""The incident store: reports pre-joined to their analyses, partitioned by date and shared by all three jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs.source_marks import SourceWatermarks, SourceScan
from blotter.operators.skew import repeat_rows
from blotter.plans.feeds import changes_to_reports, get_latest_changes
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    filter_analyses_by_reports,
    is_recent,
    join_analyses,
    hot_report_condition,
    with_weekly_slot,
    filter_lookback,
)
from blotter.plans.temporal import LOOKBACK_DAYS
from blotter.reporting import JobResult, log_job_result
from blotter.schemas import Schema, conform_output
from blotter.sources.buckets import KeyLookup
from blotter.sources.files import read_metadata, write_note
from blotter.sources.tables import PartitionedTable, SnapshotTable
from blotter.workspace import broadcast_if_small, materialize

log = logging.getLogger(__name__)

INCIDENT_STORE_SCHEMA: Schema = {
    "report_id": "bigint",
    "incident_date": "date",
    "created_at": "timestamp_ntz",
    "day_of_week": "int",
    "hour_of_day": "int",
    "latitude": "double",
    "longitude": "double",
    "category": "string",
    "categorized": "boolean",
    "severity": "int",
}


def project_incidents(
    reports: DataFrame, analysis: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row per incident in the lookback window, conformed to the store schema."""
    is_hot = hot_report_condition(analysis)
    incident_counts = filter_lookback(
        join_analyses(reports, analysis, is_hot), days, as_of
    )
    with_date = with_weekly_slot(incident_counts).withColumn(
        "incident_date", F.to_date("created_at")
    )
    incidents = with_date.withColumnRenamed("max_severity", "severity")
    if is_hot is not None:
        incidents = repeat_rows(incidents, "incident_count")
    return conform_output(incidents, INCIDENT_STORE_SCHEMA)


class IncidentStore:
    """A Parquet table of the last `days` days of incidents, partitioned by date.

    Writes are not atomic across partitions, so a commit marker records that the store is consistent. It is cleared
    before each write and rewritten afterwards with the as-of time and the list of partitions. After a `load` it
    also holds the watermarks of each source table.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = LOOKBACK_DAYS):
        self.table = PartitionedTable(
            spark, path, INCIDENT_STORE_SCHEMA, "incident_date"
        )
        self.days = days
        self._marker = f"{self.table.path}/_complete.json"
        self._unplaced = SnapshotTable(spark, f"{self.table.path}/_unplaced")

    def covers(self, run_time: datetime) -> bool:
        """Check that the last write committed, its partitions are intact and no data `run_time` needs has expired."""
        marker = read_metadata(self.table.spark, self._marker)
        return bool(marker) and (
            datetime.fromisoformat(marker["as_of"]) <= run_time
            and marker["days"] >= self.days
            and set(marker["dates"]) == self.table.partitions()
        )

    def rebuild(self, reports: DataFrame, analysis: DataFrame, as_of: datetime) -> None:
        """Overwrite the entire store from the source tables."""
        with self._writing(as_of):
            self.table.replace_all(
                project_incidents(reports, analysis, as_of, self.days)
            )

    def as_of(self) -> datetime | None:
        """Return the as-of time of the last write, or None if it did not commit."""
        marker = read_metadata(self.table.spark, self._marker)
        return datetime.fromisoformat(marker["as_of"]) if marker else None

    def marks(self) -> SourceWatermarks | None:
        """Return the source watermarks, or None unless the last write was a committed `load`."""
        watermarks = (read_metadata(self.table.spark, self._marker) or {}).get("marks")
        return watermarks and SourceWatermarks(**watermarks)

    def load(
        self, reports: DataFrame, analysis: DataFrame, load_time: datetime
    ) -> JobResult:
        """Load the store incrementally, with the same result as `rebuild`, and return a change summary per date.

        Only reports with rows past the watermarks, or covered by a changed digest, are rejoined, and only changed
        partitions are written. Without valid watermarks, such as after an interrupted write, every report is
        compared with the stored data. The load is idempotent: a rerun writes nothing.
        """
        previous_marks = self.marks() if self.covers(load_time) else None
        scan = SourceScan(reports, analysis, load_time, self.days, previous_marks)
        stored = self.table.read()
        reload_keys = None
        outgoing = stored if self.table.partitions() else None
        if previous_marks:
            report_ids = scan.new_ids().union(self._unplaced.read())
            reload_keys = KeyLookup(report_ids)
            if (
                missed_ids := scan.missed_ids(
                    reload_keys, stored, self._leaving(reload_keys, load_time)
                )
            ) is not None:
                reload_keys = KeyLookup(report_ids.union(missed_ids))
            reports = reload_keys.rows_of(reports, "id")
            analysis = materialize(reload_keys.rows_of(analysis, "report_id"))
            outgoing = self._leaving(reload_keys, load_time)
        incoming = materialize(
            project_incidents(reports, analysis, load_time, self.days)
        )
        change_summary = materialize(_count_changes_by_date(stored, incoming, outgoing))

        changed_dates = _get_changed_dates(change_summary)
        merged = incoming
        if reload_keys:
            merged = reload_keys.other_rows_of(
                stored.filter(is_recent(self.days, load_time)), "report_id"
            ).union(incoming)
        if changed_dates or read_metadata(
            self.table.spark, self._marker
        ) != self._vouching(load_time, scan.marks):
            rows_to_write = merged.filter(
                F.col("incident_date").cast("string").isin(changed_dates)
            )
            rows_to_write = materialize(rows_to_write) if reload_keys else rows_to_write
            with self._writing(load_time, scan.marks):
                if changed_dates:
                    self.table.replace(rows_to_write, changed_dates)
                if (
                    not previous_marks
                    or previous_marks.unplaced_analyses != scan.marks.unplaced_analyses
                ):
                    self._unplaced.replace(scan.unplaced_ids())
        metrics = {
            "reports_taken": reload_keys and reload_keys.count,
            "dates_written": len(changed_dates),
        }
        return log_job_result(
            "incident load", materialize(self._with_totals(change_summary)), metrics
        )

    def tallies(self) -> DataFrame:
        """Return the stored rows as input for `refresh_all`. Each job's lookback filter prunes the date partitions."""
        return self.table.read().selectExpr(
            "report_id",
            "incident_date",
            "created_at",
            *LOCATION_COLUMNS,
            "category",
            "categorized",
            "1L AS incident_count",
            "bigint(severity) AS severity_sum",
            "severity AS max_severity",
        )

    def apply_changes(
        self, changes: DataFrame, analysis: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Apply a change feed, expire rows outside the lookback from `as_of`, and return a change summary per date.

        Only changed reports are rejoined and only changed partitions are written. The diff is computed against the
        current contents of the store, so reruns are idempotent. After an interrupted write, `covers` is false for
        every run time and this method raises until the store is rebuilt.
        """
        if not self.covers(as_of):
            raise RuntimeError(
                f"The store at {self.table.path} does not cover {as_of}; rebuild it first"
            )
        stored = self.table.read()
        latest_changes = materialize(get_latest_changes(changes))
        matching_analyses = filter_analyses_by_reports(analysis, latest_changes)
        incoming = materialize(
            project_incidents(
                changes_to_reports(latest_changes), matching_analyses, as_of, self.days
            )
        )
        changed_ids = broadcast_if_small(latest_changes).select("report_id")
        unexpired = stored.filter(is_recent(self.days, as_of))
        outgoing = unexpired.join(changed_ids, "report_id", "left_semi").union(
            stored.filter(~is_recent(self.days, as_of))
        )
        change_summary = materialize(_count_changes_by_date(stored, incoming, outgoing))

        changed_dates = _get_changed_dates(change_summary)
        merged = unexpired.join(changed_ids, "report_id", "left_anti").unionByName(
            incoming
        )
        rows_to_write = materialize(
            merged.filter(F.col("incident_date").cast("string").isin(changed_dates))
        )
        with self._writing(as_of):
            self.table.replace(rows_to_write, changed_dates)
        log.info("incident store: %d dates changed", len(changed_dates))
        return change_summary

    def _leaving(self, reload_keys: KeyLookup, as_of: datetime) -> DataFrame:
        """Return the stored rows that have expired or belong to reports being reloaded."""
        stored = self.table.read()
        cutoff_date = (as_of - timedelta(days=self.days)).date()
        expired = stored.filter(
            (F.col("incident_date") <= cutoff_date) & ~is_recent(self.days, as_of)
        )
        return reload_keys.rows_of(
            filter_lookback(stored, self.days, as_of), "report_id"
        ).union(expired)

    def _with_totals(self, change_summary: DataFrame) -> DataFrame:
        """Add per-date totals, read back from the table, to `change_summary`."""
        totals = (
            self.table.read()
            .groupBy("incident_date")
            .agg(
                F.count("*").alias("rows_after"),
                F.count_if("categorized").alias("categorized_rows"),
                F.sum("severity").alias("severity_total"),
            )
        )
        return totals.join(
            change_summary.drop("rows_before", "rows_after"), "incident_date", "right"
        ).fillna(0)

    @contextmanager
    def _writing(
        self, as_of: datetime, watermarks: SourceWatermarks | None = None
    ) -> Iterator[None]:
        write_note(self.table.spark, self._marker, {})
        yield
        write_note(self.table.spark, self._marker, self._vouching(as_of, watermarks))

    def _vouching(self, as_of: datetime, watermarks: SourceWatermarks | None) -> dict:
        dates = sorted(self.table.partitions())
        return {
            "as_of": as_of.isoformat(),
            "days": self.days,
            "dates": dates,
            "marks": watermarks and asdict(watermarks),
        }


def _get_changed_dates(change_summary: DataFrame) -> list[str]:
    """Collect the changed dates to the driver. The result is bounded by the number of partitions."""
    return [
        str(row.incident_date)
        for row in change_summary.filter("action != 'untouched'").collect()
    ]


def _count_changes_by_date(
    stored: DataFrame, incoming: DataFrame, outgoing: DataFrame | None
) -> DataFrame:
    """Count the rows added and removed per date. Identical incoming and outgoing rows cancel out."""
    net_changes = incoming.withColumn("net", F.lit(1))
    if outgoing is not None:
        signed_rows = net_changes.unionByName(outgoing.withColumn("net", F.lit(-1)))
        net_changes = signed_rows.groupBy(*INCIDENT_STORE_SCHEMA).agg(
            F.sum("net").alias("net")
        )
    change_counts = net_changes.groupBy("incident_date").agg(
        F.expr("sum(greatest(net, 0)) AS rows_added"),
        F.expr("sum(greatest(-net, 0)) AS rows_removed"),
    )
    action = F.expr("""
        CASE WHEN rows_before = 0 THEN 'created'
             WHEN rows_after = 0 THEN 'dropped'
             WHEN rows_added + rows_removed > 0 THEN 'rewritten'
             ELSE 'untouched' END
    """)
    return (
        stored.groupBy("incident_date")
        .agg(F.count("*").alias("rows_before"))
        .join(change_counts, "incident_date", "full")
        .fillna(0)
        .withColumn("rows_after", F.expr("rows_before + rows_added - rows_removed"))
        .select(
            "incident_date",
            "rows_before",
            "rows_after",
            "rows_added",
            "rows_removed",
            action.alias("action"),
        )
    )
