"""Streaming ingestion of analysis messages and report changes, and the stream-stream join between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.clock import interval_literal, period_index, seconds_between
from blotter.plans.feeds import (
    accepted_analyses,
    get_latest_changes,
    parse_messages,
    rejected_messages,
)
from blotter.sources.tables import AppendTable, KeyedTable
from blotter.streaming.runner import start_foreach_batch
from blotter.workspace import materialize, materialize_with_count


class AnalysisIngest:
    """Deduplicates and parses analysis messages, writing each to the analysis table or the quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.analyses = AppendTable(spark, f"{folder}/report_analysis")
        self.quarantine = AppendTable(spark, f"{folder}/message_quarantine")

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. All message IDs stay in state, so duplicates are dropped however late they are."""
        return start_foreach_batch(
            parse_messages(messages.dropDuplicates(["message_id"])),
            self._store,
            self.folder,
            every,
        )

    def result(self) -> DataFrame:
        """Return every ingested message with its outcome and, if accepted, its parsed values."""
        accepted = self.analyses.read().selectExpr(
            "message_id",
            "report_id",
            "analyzed_at AS received_at",
            "'accepted' AS outcome",
            "category",
            "severity",
        )
        rejected = (
            self.quarantine.read()
            .drop("payload")
            .withColumnRenamed("reason", "outcome")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _store(self, parsed: DataFrame, batch_id: int) -> None:
        parsed = materialize(parsed)
        self.analyses.append(accepted_analyses(parsed), batch_id)
        self.quarantine.append(rejected_messages(parsed), batch_id)


class ReportUpsert:
    """Upserts the latest state of each changed report. Deletes leave tombstones that older changes cannot overwrite."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.states = KeyedTable(spark, f"{folder}/report_states", ["report_id"])

    def start(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Each batch writes only the reports it contains changes for."""
        return start_foreach_batch(
            get_latest_changes(changes),
            self.states.upsert,
            self.folder,
            every,
            "update",
        )

    def result(self) -> DataFrame:
        """Return one row per report seen in the change feed."""
        return self.states.read()


class ReportAnalysisJoin:
    """Joins report inserts to the analysis messages received from `early` before to `late` after the insert."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        early: timedelta = timedelta(minutes=1),
        late: timedelta = timedelta(hours=6),
    ):
        self.folder = folder
        self.early = early
        self.late = late
        self.log = AppendTable(spark, f"{folder}/inserts_and_matches")
        self.unmatched = KeyedTable(spark, f"{folder}/unmatched_inserts", ["change_id"])

    def start(
        self, changes: DataFrame, messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Each match and each insert is logged once, for `settle` to reconcile."""
        inserts = (
            changes.filter("change_type = 'insert'")
            .select("change_id", "report_id", "changed_at")
            .distinct()
        )
        messages = messages.select("message_id", "report_id", "received_at").distinct()

        # Add a time bucket to the join key so an insert is compared only with its report's messages close in time.
        lower_bound = F.col("changed_at") - interval_literal(self.early)
        upper_bound = F.col("changed_at") + interval_literal(self.late)
        bucket_size = self.early + self.late
        matches = (
            inserts.withColumn(
                "period",
                F.explode(
                    F.array(
                        period_index(lower_bound, bucket_size),
                        period_index(upper_bound, bucket_size),
                    )
                ),
            )
            .join(
                messages.withColumn("period", period_index("received_at", bucket_size)),
                ["report_id", "period"],
            )
            .filter(F.col("received_at").between(lower_bound, upper_bound))
            .withColumn("wait_seconds", seconds_between("changed_at", "received_at"))
            .select("change_id", "message_id", "report_id", "wait_seconds")
        )
        log_entries = matches.unionByName(
            inserts.drop("changed_at"), allowMissingColumns=True
        )
        return start_foreach_batch(log_entries, self.log.append, self.folder, every)

    def settle(self) -> DataFrame:
        """Update the table of unmatched inserts and return its rows together with all matches.

        Messages can arrive arbitrarily late, so an insert is only unmatched as of a given batch. It is written when
        first found to be unmatched, and retracted if a match arrives later.
        """
        log_entries = self.log.read()
        matches = log_entries.filter("message_id IS NOT NULL")
        inserts = log_entries.filter("message_id IS NULL")
        matched_ids = matches.select("change_id").distinct()
        latest_version = self.unmatched.latest()
        stored_unmatched = self.unmatched.read() if latest_version else inserts.limit(0)
        newly_unmatched, added_count = materialize_with_count(
            inserts.join(
                matched_ids.union(stored_unmatched.select("change_id")),
                "change_id",
                "anti",
            )
        )
        newly_matched, retracted_count = materialize_with_count(
            stored_unmatched.join(matched_ids, "change_id", "semi")
        )
        if added_count or retracted_count or not latest_version:
            self.unmatched.upsert(
                newly_unmatched,
                latest_version.number + 1 if latest_version else 0,
                removed=newly_matched,
            )
        return matches.unionByName(self.unmatched.read())
