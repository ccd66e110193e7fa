"""Watermark-based change detection for source tables that have no change data feed.

Each table has a *watermark*: the latest write time a load has seen in it, up to the load time. Rows after the
watermark are new. Rows with a null or future write time (*unplaced* rows) are treated as new on every load.

A watermark alone would miss rows that are committed late, backdated, updated in place or deleted. Each load therefore
also stores checksums of its input: reports by creation date, and watermarked analyses by hash bucket of the report id.
If the new rows do not account for a checksum difference, the next load reprocesses that date or bucket.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.plans.incidents import (
    LOCATION_COLUMNS,
    ANALYSIS_RESULT_COLUMNS,
    completed_reports,
    filter_lookback,
)
from blotter.schemas import require_columns
from blotter.sources.buckets import KeyLookup
from blotter.sources.digests import digest, row_digest

# Number of report hash buckets. A single backdated or deleted analysis causes its whole bucket to be reloaded.
AUDIT_BUCKETS = 1024

_REPORT_COLUMNS = ("report_id", "created_at", *LOCATION_COLUMNS)


@dataclass(frozen=True)
class SourceWatermarks:
    """Watermarks of the two source tables, with checksums for reconciliation. Timestamps are ISO 8601 strings."""

    updated_at: str | None
    analyzed_at: str | None
    reports_by_date: dict[str, int]
    analyses_by_group: dict[str, int]
    unplaced_analyses: int


class SourceScan:
    """A scan of the source tables for the load at `load_time`, compared with the `previous_watermarks`, if any.

    Reads a few columns of both tables and shuffles only partial checksums. Persist `marks` after the load.
    """

    def __init__(
        self,
        reports: DataFrame,
        analysis: DataFrame,
        load_time: datetime,
        days: int,
        previous_watermarks: SourceWatermarks | None,
    ):
        self.reports = _with_write_time(reports, "updated_at")
        self.load_time = load_time
        self.earlier = previous_watermarks
        self.analysis = _with_write_time(
            require_columns(analysis, "report_analysis", *ANALYSIS_RESULT_COLUMNS),
            "analyzed_at",
        )
        eligible_reports = filter_lookback(completed_reports(reports), days, load_time)
        self.counted = eligible_reports.withColumn(
            "report_id", F.col("report_id").cast("bigint")
        )

        is_null_or_future = _is_after_watermark(load_time.isoformat())
        max_write_time = F.max(F.when(~is_null_or_future, F.col("written_at"))).alias(
            "latest"
        )
        bucket_stats = self.analysis.groupBy(_audit_bucket().alias("group")).agg(
            max_write_time,
            digest(ANALYSIS_RESULT_COLUMNS, ~is_null_or_future).alias("placed"),
            digest(ANALYSIS_RESULT_COLUMNS, is_null_or_future).alias("unplaced"),
            digest(
                ANALYSIS_RESULT_COLUMNS,
                ~_is_after_watermark(
                    previous_watermarks and previous_watermarks.analyzed_at
                ),
            ).alias("loaded"),
        )
        bucket_stats = bucket_stats.collect()
        self._loaded_analyses = {
            row.group: int(row.loaded) for row in bucket_stats if row.loaded
        }
        self.marks = SourceWatermarks(
            _get_latest_timestamp(self.reports.select(max_write_time).collect()),
            _get_latest_timestamp(bucket_stats),
            _checksums_by_date(self.counted.withColumn("sign", F.lit(1))),
            {row.group: int(row.placed) for row in bucket_stats if row.placed},
            sum(int(row.unplaced) for row in bucket_stats),
        )

    def unplaced_ids(self) -> DataFrame:
        """Return the ids of reports that have an analysis with a null or future write time.

        No bucket checksum covers those analyses, so the next load must reprocess these reports.
        """
        return (
            self.analysis.filter(_is_after_watermark(self.load_time.isoformat()))
            .select("report_id")
            .distinct()
        )

    def new_ids(self) -> DataFrame:
        """Return the ids of reports with a row after a previous watermark. Both filters are pushed down."""
        updated_ids = self.reports.filter(
            _is_after_watermark(self.earlier.updated_at)
        ).select(F.col("id").alias("report_id"))
        return updated_ids.union(
            self.analysis.filter(_is_after_watermark(self.earlier.analyzed_at)).select(
                "report_id"
            )
        )

    def missed_ids(
        self, reloaded_keys: KeyLookup, stored_df: DataFrame, outgoing_df: DataFrame
    ) -> DataFrame | None:
        """Return the report ids in dates and buckets with an unexplained checksum mismatch, or None if all match.

        `outgoing_df` holds the incidents in `stored_df` that have expired or whose reports are in `reloaded_keys`.
        """
        removed_df = (
            outgoing_df.select(*_REPORT_COLUMNS)
            .distinct()
            .withColumn("sign", F.lit(-1))
        )
        added_df = reloaded_keys.rows_of(self.counted, "report_id").withColumn(
            "sign", F.lit(1)
        )
        expected_checksums = Counter(self.earlier.reports_by_date)
        expected_checksums.update(_checksums_by_date(removed_df.unionByName(added_df)))
        changed_dates = _get_differing_keys(
            expected_checksums, self.marks.reports_by_date
        )
        changed_buckets = _get_differing_keys(
            self.earlier.analyses_by_group, self._loaded_analyses
        )
        if not changed_dates and not changed_buckets:
            return None
        all_reports = self.counted.select(*_REPORT_COLUMNS).union(
            stored_df.select(*_REPORT_COLUMNS)
        )
        return all_reports.filter(
            _creation_date().isin(changed_dates) | _audit_bucket().isin(changed_buckets)
        ).select("report_id")


def _with_write_time(df: DataFrame, time_col: str) -> DataFrame:
    """Add `written_at` from `time_col`. If that column is missing, the value is null and every row counts as new."""
    return df.withColumn(
        "written_at",
        (F.col(time_col) if time_col in df.columns else F.lit(None)).cast(
            "timestamp_ntz"
        ),
    )


def _is_after_watermark(watermark: str | None) -> Column:
    written_at = F.col("written_at")
    return (
        written_at.isNull()
        | (written_at > timestamp(datetime.fromisoformat(watermark)))
        if watermark
        else F.lit(True)
    )


def _get_latest_timestamp(rows: list) -> str | None:
    timestamps = [row.latest for row in rows if row.latest]
    return max(timestamps).isoformat() if timestamps else None


def _audit_bucket() -> Column:
    return F.pmod(
        F.xxhash64(F.col("report_id").cast("bigint")), F.lit(AUDIT_BUCKETS)
    ).cast("string")


def _creation_date() -> Column:
    return F.to_date("created_at").cast("string")


def _checksums_by_date(signed_df: DataFrame) -> dict[str, int]:
    """Sum the signed row hashes by creation date, giving one checksum per partition of the store."""
    signed_hash = F.when(F.col("sign") > 0, row_digest(_REPORT_COLUMNS)).otherwise(
        -row_digest(_REPORT_COLUMNS)
    )
    return {
        date: int(total)
        for date, total in signed_df.groupBy(_creation_date())
        .agg(F.sum(signed_hash))
        .collect()
    }


def _get_differing_keys(left: dict[str, int], right: dict[str, int]) -> list[str]:
    return sorted(
        key for key in {*left, *right} if left.get(key, 0) != right.get(key, 0)
    )
