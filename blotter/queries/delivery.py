"""Queries that publish results: file exports for downstream systems and aggregated counts for public release."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import refresh
from blotter.jobs.release import publish_release
from blotter.plans import release
from blotter.plans.audits import REFRESH_INTERVAL
from blotter.queries.common import (
    load_all_incidents,
    read_tables,
    get_target_folder_store,
    get_target_store,
    with_default_run_time,
)
from blotter.schemas import create_local_df
from blotter.sources.deliveries import FORMAT_OPTIONS, ExportStore

# Offsets from the run time for the previous run and the current run.
LAST_TWO_RUNS = (-REFRESH_INTERVAL, timedelta())

_DETAILS = ("center_lat", "center_lng", "confidence_score", "last_updated")


@with_default_run_time()
def export_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime | None = None,
    delays: Sequence[timedelta] = LAST_TWO_RUNS,
) -> DataFrame:
    """Export the three result tables as Parquet and JSON Lines, and return the rows read back from each format.

    Runs one refresh per offset in `delays`, relative to `run_time`. A job with no result keeps its previous export.
    """
    store = ExportStore(spark, get_target_folder_store(spark, target).root)
    for delay in delays:
        refresh.refresh_all(
            load_all_incidents(spark, source),
            store,
            run_time + delay,
            side_by_side=True,
        )

    def read_exports(file_format: str) -> DataFrame:
        def read_job_output(job: refresh.Job) -> DataFrame:
            return (
                store.read(job.table, file_format)
                if store.exists(job.table)
                else create_local_df(spark, job.schema)
            )

        return refresh.combine_findings(read_job_output, _DETAILS).select(
            F.lit(file_format).alias("file_format"), "*"
        )

    return reduce(DataFrame.unionByName, map(read_exports, FORMAT_OPTIONS))


def public_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_reports: int = release.MIN_REPORTS,
) -> DataFrame:
    """Write report counts to `public_release`, generalized in space and time to at least `min_reports` per group."""
    daily_counts_df = release.daily_counts(
        *read_tables(spark, source, "reports", "report_analysis")
    )
    return publish_release(
        release.generalize_counts(daily_counts_df, min_reports),
        get_target_store(spark, target),
        min_reports,
    ).rows
