"""Merge-on-read view of the two input tables: a bucketed snapshot plus a log of subsequent feed events.

The log stores every change and message as received. Deduplication and ordering happen at read time, so the streaming
query can be stateless and the inputs can be read as of any batch or delivery time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.jobs.bucketed_inputs import BucketedInputs
from blotter.plans.feeds import (
    changes_to_reports,
    get_latest_changes,
    parse_messages,
    rejected_messages,
)
from blotter.plans.incidents import (
    ANALYSIS_RESULT_COLUMNS,
    completed_reports,
    count_analysis_results,
    join_analysis_counts,
)
from blotter.schemas import (
    ANALYSIS_MESSAGES,
    REPORT_ANALYSIS,
    REPORT_CHANGES,
    Schema,
    create_local_df,
    select_fields,
)
from blotter.sources.buckets import KeyLookup
from blotter.sources.tables import AppendTable
from blotter.workspace import fits_broadcast, materialize, with_size_bound

EVENT_SCHEMA: Schema = {
    **REPORT_CHANGES,
    **ANALYSIS_MESSAGES,
    **select_fields(REPORT_ANALYSIS, *ANALYSIS_RESULT_COLUMNS),
    "outcome": "string",
}


def union_feed_events(
    changes: DataFrame, messages: DataFrame | None = None
) -> DataFrame:
    """Union both feeds under `EVENT_SCHEMA`. Messages are parsed, and only rejected ones keep their payload."""

    def to_event_schema(df: DataFrame) -> DataFrame:
        columns = (
            F.col(name) if name in df.columns else F.lit(None) for name in EVENT_SCHEMA
        )
        return df.select(
            *(
                column.cast(EVENT_SCHEMA[name]).alias(name)
                for name, column in zip(EVENT_SCHEMA, columns)
            )
        )

    events = to_event_schema(changes.select(*REPORT_CHANGES))
    if messages is None:
        return events
    parsed = parse_messages(messages.select(*ANALYSIS_MESSAGES))
    return events.union(
        to_event_schema(
            parsed.withColumn(
                "payload", F.expr("if(outcome = 'accepted', NULL, payload)")
            )
        )
    )


class IncrementalInputs:
    """The `reports` and `analysis` tables with their feed events applied, stored in `folder`.

    For each report, the change with the highest ID takes precedence. Each accepted message adds one analysis, even if
    it arrives before its report.
    """

    # Number of batches between compactions, which deduplicate the log and rewrite it into one directory.
    compact_every = 16

    def __init__(self, reports: DataFrame, analysis: DataFrame, folder: str):
        self.reports = reports
        self.analysis = analysis
        self.spark = reports.sparkSession
        self.snapshot = BucketedInputs(self.spark, f"{folder}/snapshot")
        self.log = AppendTable(self.spark, f"{folder}/feed_log")

    def prepare(self) -> list[list[int]]:
        """Sync the snapshot with the static tables and return their fingerprints."""
        return self.snapshot.sync(self.reports, self.analysis)

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch from `union_feed_events` to the log. Replaying a batch is idempotent."""
        if batch_id and batch_id % self.compact_every == 0:
            events = self.events(through=batch_id - 1).unionByName(events).distinct()
        self.log.append(events.sortWithinPartitions("report_id"), batch_id)

    def events(
        self, through: int | None = None, received_by: datetime | None = None
    ) -> DataFrame:
        """Return the logged events, optionally up to batch `through` or delivery time `received_by`, both inclusive."""
        if (latest_version := self.log.latest()) is None:
            return create_local_df(self.spark, EVENT_SCHEMA)
        last_batch_id = latest_version.number if through is None else through
        events = self.log.read(
            since=last_batch_id - last_batch_id % self.compact_every,
            before=last_batch_id + 1,
        )
        return (
            events
            if received_by is None
            else events.filter(F.col("received_at") <= timestamp(received_by))
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected messages with their rejection reasons."""
        return rejected_messages(self.events()).distinct()

    def incidents(self, events: DataFrame) -> DataFrame:
        """Return all incidents after applying `events`. The stored reports are scanned once and never shuffled.

        Each change carries the full report row, so only the analysis counts of changed reports need a lookup.
        """
        changes = _filter_change_events(events)
        new_counts = _count_accepted_analyses(events)
        changed_keys, (_, analysis_counts) = (
            KeyLookup(changes.select("report_id")),
            self.snapshot.read(),
        )
        unchanged_incidents = changed_keys.other_rows_of(
            self.snapshot.incidents(new_counts), "report_id"
        )
        analysis_counts = changed_keys.rows_of(
            analysis_counts, "report_id"
        ).unionByName(new_counts)
        return unchanged_incidents.unionByName(
            join_analysis_counts(
                _get_latest_completed_reports(changes), analysis_counts
            )
        )

    def incidents_of(
        self, report_keys: KeyLookup, prior_events: DataFrame, batch_events: DataFrame
    ) -> list[DataFrame]:
        """Return the incidents for `report_keys` before and after applying `batch_events` on top of `prior_events`.

        The snapshot and prior events are read once. For a small key set, only matching buckets and row groups are read.
        """
        stored_reports, analysis_counts = map(
            materialize, self._snapshot_of(report_keys)
        )
        all_events = prior_events.withColumn("_is_new", F.lit(False)).unionByName(
            batch_events.withColumn("_is_new", F.lit(True))
        )
        events_after = materialize(
            report_keys.rows_of(all_events, "report_id").drop("payload")
        )
        events_before = with_size_bound(
            events_after.filter("NOT _is_new"), events_after
        )
        return [
            _apply_events(events, stored_reports, analysis_counts)
            for events in (events_before, events_after)
        ]

    def _snapshot_of(self, report_keys: KeyLookup) -> list[DataFrame]:
        return [
            report_keys.rows_of(table, "report_id") for table in self.snapshot.read()
        ]


def _apply_events(
    events: DataFrame, stored_reports: DataFrame, analysis_counts: DataFrame
) -> DataFrame:
    changes = _filter_change_events(events)
    changed_ids = changes.select("report_id")
    unchanged_reports = stored_reports.join(
        F.broadcast(changed_ids) if fits_broadcast(events) else changed_ids.distinct(),
        "report_id",
        "left_anti",
    )
    return join_analysis_counts(
        unchanged_reports.unionByName(_get_latest_completed_reports(changes)),
        analysis_counts.unionByName(_count_accepted_analyses(events)),
    )


def _filter_change_events(events: DataFrame) -> DataFrame:
    return events.filter("change_id IS NOT NULL")


def _get_latest_completed_reports(changes: DataFrame) -> DataFrame:
    return completed_reports(changes_to_reports(get_latest_changes(changes)))


def _count_accepted_analyses(events: DataFrame) -> DataFrame:
    return count_analysis_results(
        events.filter("outcome = 'accepted'")
        .select("message_id", *ANALYSIS_RESULT_COLUMNS)
        .distinct()
    )
