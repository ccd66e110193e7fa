"""Ingestion of the input feeds: the reports change log (CDC), CSV exports and JSON analysis messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.functions.parsing import (
    csv_fields,
    csv_value,
    json_member_type,
    json_object,
    parse_if_matches,
)
from blotter.operators.ordering import sort_rows
from blotter.operators.sieve import sparse_join
from blotter.schemas import REPORTS, require_columns
from blotter.workspace import broadcast_if_small, materialize, with_size_bound

REPORT_VALUE_COLUMNS = ("latitude", "longitude", "created_at", "report_status")

# CSV export fields in column order, each mapped to the regex that its raw text must match.
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
EXPORT_FIELD_PATTERNS = {
    "id": r"[0-9]{1,18}",
    "latitude": r"-?[0-9]{1,2}(\.[0-9]{1,8})?",
    "longitude": r"-?[0-9]{1,3}(\.[0-9]{1,8})?",
    "created_at": _TIMESTAMP_PATTERN,
    "report_status": r"(?s).*",
    "updated_at": _TIMESTAMP_PATTERN,
}


def is_delete() -> Column:
    """Return whether a change is a delete. Every other change type is an upsert."""
    return F.col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each changed report's state at its highest `change_id`.

    Handles out-of-order and duplicate changes, and supports streaming DataFrames.
    """
    state = F.struct(
        F.col("change_id").alias("last_change_id"),
        is_delete().alias("is_deleted"),
        *(
            F.when(~is_delete(), F.col(name)).alias(name)
            for name in REPORT_VALUE_COLUMNS
        ),
        F.col("changed_at").alias("updated_at"),
    )
    return (
        changes.groupBy("report_id")
        .agg(F.max_by(state, "change_id").alias("state"))
        .select("report_id", "state.*")
    )


def changes_to_reports(latest_changes: DataFrame) -> DataFrame:
    """Convert the output of `get_latest_changes` to report rows, excluding deleted reports."""
    return latest_changes.filter("NOT is_deleted").select(
        F.col("report_id").alias("id"), *REPORT_VALUE_COLUMNS, "updated_at"
    )


def updates_from_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new state and merge `action` of each report affected by the change log."""
    incoming = get_latest_changes(changes).withColumnRenamed("report_id", "id")
    updates = _resolve_merge_actions(
        reports, incoming, wins=F.lit(True), deletes=F.col("incoming.is_deleted")
    )
    return updates.filter(F.col("action").isNotNull())


def updates_from_export(reports: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return the new state and merge `action` of each report loaded by `parse_export_lines`.

    Conflicts are resolved in favour of the latest `updated_at`.
    """
    record = F.struct(*REPORT_VALUE_COLUMNS, "updated_at")
    loaded_by_id = parsed_lines.filter("outcome = 'loaded'").groupBy("id")
    # Struct comparison is null-safe: a null field sorts before any timestamp and equals another null.
    incoming = loaded_by_id.agg(
        F.max_by(record, F.struct("updated_at", "line_id")).alias("line")
    ).select("id", "line.*")
    is_newer = F.struct("incoming.updated_at") > F.struct("stored.updated_at")
    return _resolve_merge_actions(
        reports, incoming, wins=is_newer, deletes=F.lit(False)
    )


def merge_updates(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the full reports table with `updates` applied. Very few of the unaffected rows are shuffled."""
    updates = materialize(updates)
    return untouched(reports, updates).unionByName(drop_deleted(updates))


def untouched(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the reports with no matching row in `updates`. Nearly all rows keep their storage order."""
    updates = materialize(updates)
    updated_ids = with_size_bound(
        updates.selectExpr("id", "true AS is_touched"), updates
    )
    return (
        sparse_join(reports.select(*REPORTS), updated_ids, ["id"], "left")
        .filter("is_touched IS NULL")
        .drop("is_touched")
    )


def drop_deleted(updates: DataFrame) -> DataFrame:
    """Filter out deleted rows and select the columns of the reports schema."""
    return updates.filter("action != 'deleted'").select(*REPORTS)


def _resolve_merge_actions(
    reports: DataFrame, incoming: DataFrame, wins: Column, deletes: Column
) -> DataFrame:
    """Compare each incoming row with its stored row to determine the merge `action` and resulting values.

    `incoming` must have one row per id. Deleting an unknown report gives a null `action`. `differs` indicates whether
    the row requires a change to the stored table.
    """

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*df.drop("id").columns).alias(name))

    require_columns(reports, "reports", *REPORTS)
    incoming = materialize(incoming)
    stored = sparse_join(
        reports, with_size_bound(incoming.select("id"), incoming), ["id"]
    )
    action = (
        F.when(deletes, F.when(F.col("stored").isNotNull(), "deleted"))
        .when(F.col("stored").isNull(), "inserted")
        .when(wins, "updated")
        .otherwise("kept")
    )
    update_columns = (*REPORT_VALUE_COLUMNS, "updated_at")
    value_exprs = (
        f"if(action = 'kept', stored.{name}, incoming.{name}) AS {name}"
        for name in update_columns
    )
    resolved = (
        nest_columns(incoming, "incoming")
        .join(nest_columns(stored, "stored"), "id", "left")
        .withColumn("action", action)
    )
    same_values = " AND ".join(
        f"stored.{name} <=> incoming.{name}" for name in update_columns
    )
    differs_expr = (
        f"if(action = 'updated', NOT ({same_values}), action != 'kept') AS differs"
    )
    return resolved.selectExpr(
        "id", *value_exprs, "stored.description", "action", differs_expr
    )


def build_version_history(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2): one row per report version, with its validity period."""
    require_columns(reports, "reports", "id", *REPORT_VALUE_COLUMNS, "updated_at")
    version_columns = ("report_id", *REPORT_VALUE_COLUMNS, "valid_from")
    stored = reports.withColumnsRenamed(
        {"id": "report_id", "updated_at": "valid_from"}
    ).select(*version_columns)
    change_log = changes.withColumnRenamed("changed_at", "valid_from")
    change_log = materialize(
        change_log.select(
            *version_columns, "change_id", is_delete().alias("ends")
        ).distinct()
    )
    changed_ids = broadcast_if_small(change_log).select("report_id").distinct()

    # Only changed reports need sorting. The stored row has a null `change_id`, so it sorts first.
    initial_versions = stored.join(changed_ids, "report_id", "left_semi").withColumn(
        "ends", F.lit(False)
    )
    events = sort_rows(
        change_log.unionByName(initial_versions, allowMissingColumns=True),
        ["change_id"],
        ["report_id"],
    )
    versions = events.with_running_total(
        "version_no", F.expr("if(ends, 0, 1)")
    ).with_next("next", "valid_from")
    unchanged = stored.join(changed_ids, "report_id", "left_anti").withColumn(
        "version_no", F.lit(1)
    )
    return (
        versions.to_frame()
        .filter("NOT ends")
        .unionByName(unchanged, allowMissingColumns=True)
        .selectExpr(
            "report_id",
            "int(version_no) AS version_no",
            *REPORT_VALUE_COLUMNS,
            "valid_from",
            "next.valid_from AS valid_to",
            "next IS NULL AS is_current",
        )
    )


def reports_at(reports: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the reports table by applying each report's latest change up to `as_of`.

    If a stored row was written after `as_of` and has no such change, its earlier values are unknown. It is returned
    with its later values and `is_known` set to false, or excluded if its timestamps show that it was created after
    `as_of`. Stored rows are not shuffled when the changes are small enough to broadcast.
    """
    require_columns(reports, "reports", "id", *REPORT_VALUE_COLUMNS, "updated_at")
    latest_changes = materialize(
        get_latest_changes(changes.filter(F.col("changed_at") <= timestamp(as_of)))
    )
    changed_ids = broadcast_if_small(latest_changes).select(
        F.col("report_id").alias("id")
    )
    stored = reports.select("id", *REPORT_VALUE_COLUMNS, "updated_at").join(
        changed_ids, "id", "left_anti"
    )
    updated_later = F.col("updated_at") > timestamp(as_of)
    created_later = (F.col("created_at") > timestamp(as_of)) & (
        F.col("created_at") <= F.col("updated_at")
    )
    unchanged = stored.filter(~created_later.eqNullSafe(True)).withColumn(
        "is_known", ~updated_later.eqNullSafe(True)
    )
    return unchanged.unionByName(
        changes_to_reports(latest_changes).withColumn("is_known", F.lit(True))
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV lines, adding `outcome` and six typed fields that are null unless it is `loaded`."""
    fields = F.col("fields")
    parsed = (
        lines.withColumn("fields", csv_fields("line_text", len(EXPORT_FIELD_PATTERNS)))
        .withColumns(
            {
                f"{name}_text": csv_value(fields[index])
                for index, name in enumerate(EXPORT_FIELD_PATTERNS)
            }
        )
        .withColumns(
            {
                name: parse_if_matches(f"{name}_text", pattern, REPORTS[name])
                for name, pattern in EXPORT_FIELD_PATTERNS.items()
            }
        )
    )

    def is_malformed(name: str) -> Column:
        return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()

    outcome = (
        F.when(F.col("line_text") == ",".join(EXPORT_FIELD_PATTERNS), "header")
        .when(fields.isNull(), "bad_shape")
        .when(F.col("id").isNull(), "bad_id")
        .when(is_malformed("latitude") | is_malformed("longitude"), "bad_coordinate")
        .when(is_malformed("created_at") | is_malformed("updated_at"), "bad_time")
        .otherwise("loaded")
    )
    value_exprs = (
        f"if(outcome = 'loaded', {name}, NULL) AS {name}"
        for name in EXPORT_FIELD_PATTERNS
    )
    return parsed.withColumn("outcome", outcome).selectExpr(
        *lines.columns, "outcome", *value_exprs
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate JSON payloads, adding `outcome`, `category` and `severity`.

    `category` and `severity` are null unless the outcome is `accepted`. Supports streaming DataFrames.
    """
    # Check each field's JSON type as well as its value, so that strings and fractional numbers are not coerced.
    parsed = messages.withColumn("document", json_object("payload")).withColumns(
        {
            "category_type": json_member_type("document", "category"),
            "severity_type": json_member_type("document", "severity"),
            "category": F.try_variant_get("document", "$.category", "string"),
            "severity": F.try_variant_get("document", "$.severity", "int"),
        }
    )
    outcome = F.expr("""
        CASE WHEN document IS NULL THEN 'bad_json'
             WHEN category_type NOT IN ('VOID', 'STRING') THEN 'bad_category'
             WHEN severity_type != 'VOID' AND (severity_type != 'BIGINT' OR severity IS NULL) THEN 'bad_severity'
             ELSE 'accepted' END
    """)
    value_exprs = (
        f"if(outcome = 'accepted', {name}, NULL) AS {name}"
        for name in ("category", "severity")
    )
    return parsed.withColumn("outcome", outcome).selectExpr(
        *messages.columns, "outcome", *value_exprs
    )


def accepted_analyses(parsed_messages: DataFrame) -> DataFrame:
    """Convert the messages accepted by `parse_messages` to analysis rows, retaining `message_id`."""
    accepted = parsed_messages.filter("outcome = 'accepted'")
    return accepted.selectExpr(
        "report_id", "category", "severity", "received_at AS analyzed_at", "message_id"
    )


def rejected_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their payload and rejection `reason`."""
    rejected = parsed_messages.filter("outcome != 'accepted'")
    return rejected.selectExpr(
        "message_id", "report_id", "received_at", "payload", "outcome AS reason"
    )
