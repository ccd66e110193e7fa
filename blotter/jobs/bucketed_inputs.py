"""Copies of both inputs bucketed by `report_id`, so that downstream jobs can join them without a shuffle."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.skew import get_shuffle_partitions
from blotter.plans.incidents import (
    ANALYSIS_RESULT_COLUMNS,
    completed_reports,
    count_analysis_results,
    join_analysis_counts,
)
from blotter.schemas import require_columns
from blotter.sources.buckets import BucketSpec
from blotter.sources.digests import fingerprint
from blotter.sources.files import read_metadata, write_note
from blotter.sources.tables import SnapshotTable

log = logging.getLogger(__name__)


class BucketedInputs:
    """Two `tables` under `folder` with the same bucket count: completed reports and analysis results for all reports.

    Identical analyses of a report are pre-aggregated into one row with a count, so hot keys do not skew the buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_bucket: int = 5_000_000
    ):
        self.spark = spark
        self.rows_per_bucket = rows_per_bucket
        self._note = f"{folder}/_copied.json"
        self.tables = [
            SnapshotTable(spark, f"{folder}/{name}") for name in ("reports", "verdicts")
        ]
        self._opened: list[DataFrame] = []

    def sync(self, reports: DataFrame, analysis: DataFrame) -> list[list[int]]:
        """Rewrite any bucketed copy that is stale, and return the fingerprints of both inputs."""
        inputs = [
            completed_reports(reports),
            require_columns(
                analysis, "report_analysis", *ANALYSIS_RESULT_COLUMNS
            ).select(*ANALYSIS_RESULT_COLUMNS),
        ]
        # A bucketed join needs the join key to have the same type on both sides.
        key_type = (
            inputs[0]
            .select("report_id")
            .union(inputs[1].select("report_id"))
            .schema[0]
            .dataType
        )
        completed, results = (
            df.withColumn("report_id", df["report_id"].cast(key_type)) for df in inputs
        )

        metadata = read_metadata(self.spark, self._note) or {}
        fingerprints = [fingerprint(completed), fingerprint(results)]
        num_buckets = self._bucket_count(
            max(rows for rows, _ in fingerprints),
            get_shuffle_partitions(reports),
            metadata.get("buckets"),
        )
        new_metadata = {
            "buckets": num_buckets,
            "copies": [
                [*fp, key_type.simpleString(), num_buckets] for fp in fingerprints
            ],
        }
        if metadata != new_metadata:
            write_note(self.spark, self._note, {})
            copies = zip(self.tables, (completed, count_analysis_results(results)))
            for (table, df), old, new in zip(
                copies, metadata.get("copies", [None, None]), new_metadata["copies"]
            ):
                if old != new:
                    table.replace(df, buckets=BucketSpec("report_id", num_buckets))
                    log.info("%s: wrote %d buckets", table.path, num_buckets)
            write_note(self.spark, self._note, new_metadata)
        self._opened = []
        return fingerprints

    def read(self) -> list[DataFrame]:
        """Return both tables, reusing the same DataFrames until the next `sync`."""
        if not self._opened:
            if not read_metadata(self.spark, self._note):
                raise FileNotFoundError(
                    f"The copy beside {self._note} is not whole; sync it first"
                )
            self._opened = [table.read() for table in self.tables]
        return self._opened

    def incidents(self, extra_analysis_counts: DataFrame | None = None) -> DataFrame:
        """Return the equivalent of `enrich_reports` for the last synced inputs, without shuffling either table.

        `extra_analysis_counts` is added to the stored counts. It is repartitioned to match the buckets, and the
        union preserves that partitioning.
        """
        reports, analysis_counts = self.read()
        if extra_analysis_counts is not None:
            num_buckets = read_metadata(self.spark, self._note)["buckets"]
            analysis_counts = analysis_counts.unionByName(
                extra_analysis_counts.repartition(num_buckets, "report_id")
            )
        return join_analysis_counts(reports, analysis_counts.hint("merge"))

    def _bucket_count(
        self, rows: int, shuffle_partitions: int, current_buckets: int | None
    ) -> int:
        """Choose the bucket count: one per core, up to `shuffle_partitions`, or more if the row count requires it.

        The current count is reused until its buckets exceed twice the target size.
        """
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        required_buckets = min(math.ceil(rows / self.rows_per_bucket), max_buckets)
        if current_buckets and required_buckets <= 2 * current_buckets:
            return current_buckets
        return max(
            required_buckets,
            min(shuffle_partitions, self.spark.sparkContext.defaultParallelism),
        )
