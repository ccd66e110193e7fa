"""Ingest the feeds into the stored input tables. Every job is idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.sieve import sparse_join
from blotter.plans import feeds
from blotter.reporting import JobResult, log_job_result
from blotter.schemas import ANALYSIS_MESSAGES, REPORT_ANALYSIS
from blotter.sources.stores import FolderStore, Store
from blotter.sources.tables import AppendTable, RangePartitionedTable
from blotter.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    with_size_bound,
)

log = logging.getLogger(__name__)

ACTIONS = ("inserted", "updated", "deleted")


def load_export(lines: DataFrame, target: Store) -> JobResult:
    """Parse export lines and return the outcome and parsed values of each line.

    Valid lines are written to `exported_reports`, invalid lines to `export_quarantine`, and line counts per file
    and outcome to `export_counts`.
    """
    is_loaded = F.col("outcome") == "loaded"
    is_invalid = F.col("outcome").startswith("bad_")
    parsed, metrics = materialize_with_metrics(
        feeds.parse_export_lines(lines).withColumn(
            "line_text", F.when(is_invalid, F.col("line_text"))
        ),
        loaded=F.count_if(is_loaded),
        quarantined=F.count_if(is_invalid),
    )
    invalid_lines = parsed.filter(is_invalid).selectExpr(
        "line_id", "file_name", "line_text", "outcome AS reason"
    )
    target.replace(
        "exported_reports",
        parsed.filter(is_loaded).select(*feeds.EXPORT_FIELD_PATTERNS, "line_id"),
    )
    target.replace("export_quarantine", invalid_lines)
    target.replace(
        "export_counts",
        parsed.groupBy("file_name", "outcome").agg(F.count("*").alias("line_count")),
    )
    return log_job_result(
        "export lines", parsed.drop("file_name", "line_text"), metrics
    )


def upsert_export(reports: DataFrame, lines: DataFrame, target: Store) -> JobResult:
    """Upsert export lines into the target's copy of `reports`, and return that copy with each row's `action`."""
    reports = _read_target_reports(reports, target)
    return _publish_reports(
        reports,
        feeds.updates_from_export(reports, load_export(lines, target).rows),
        target,
    )


def merge_changes(reports: DataFrame, changes: DataFrame, target: Store) -> JobResult:
    """Merge a change feed into the target's copy of `reports`, and return that copy with each row's `action`."""
    reports = _read_target_reports(reports, target)
    return _publish_reports(
        reports, feeds.updates_from_changes(reports, changes), target
    )


def append_messages(
    analysis: DataFrame, messages: DataFrame, target: FolderStore
) -> None:
    """Append each new message to the target's copy of `analysis`, or to `message_quarantine` if it is rejected."""
    analysis_table = AppendTable(target.spark, target.path("report_analysis"))
    if not analysis_table.exists():
        analysis_table.append(
            analysis.select(
                *REPORT_ANALYSIS, F.lit(None).cast("bigint").alias("message_id")
            )
        )
    parsed = materialize(
        feeds.parse_messages(messages.select(*ANALYSIS_MESSAGES).distinct())
    )
    _append_new_messages(analysis_table, feeds.accepted_analyses(parsed))
    _append_new_messages(
        AppendTable(target.spark, target.path("message_quarantine")),
        feeds.rejected_messages(parsed),
    )


def _append_new_messages(table: AppendTable, df: DataFrame) -> None:
    if table.exists():
        df = df.join(
            table.read().filter("message_id IS NOT NULL"), "message_id", "left_anti"
        ).select(df.columns)
    df, row_count = materialize_with_count(df)
    if row_count:
        table.append(df)
    log.info("%s: added %d messages", table.path, row_count)


def _read_target_reports(reports: DataFrame, target: Store) -> DataFrame:
    """Read the target's reports table, falling back to `reports` on the first run to avoid an extra copy."""
    return target.read("reports") if target.exists("reports") else reports


def _publish_reports(
    reports: DataFrame, updates: DataFrame, target: Store
) -> JobResult:
    """Merge `updates` into the target's reports. A `FolderStore` rewrites only the id ranges that changed, if any."""
    action_counts = {
        action: F.count_if(F.col("action") == action) for action in ACTIONS
    }
    updates, metrics = materialize_with_metrics(
        updates, differing=F.count_if("differs"), **action_counts
    )
    if metrics.pop("differing") or not target.exists("reports"):
        if not isinstance(target, FolderStore):
            target.replace("reports", feeds.merge_updates(reports, updates))
        elif (
            table := RangePartitionedTable(target.spark, target.path("reports"))
        ).exists():
            table.merge(
                updates.filter("differs"), feeds.drop_deleted(updates.filter("differs"))
            )
        elif table.is_in_order(reports):
            table.replace(
                feeds.drop_deleted(updates), in_order=feeds.untouched(reports, updates)
            )
        else:
            table.replace(feeds.merge_updates(reports, updates))
    stored = sparse_join(
        target.read("reports"),
        with_size_bound(updates.select("id", "action"), updates),
        ["id"],
        "left",
    )
    return log_job_result("reports", stored.fillna("kept", ["action"]), metrics)
