"""Refresh job: recompute the three result tables and publish each as a full overwrite."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import correlations, hotspots, temporal
from blotter.plans.incidents import (
    COMPLETED_STATUSES,
    prefilter_analyses_by_lookback,
    enrich_reports,
    is_recent,
    with_hot_location_flag,
    filter_lookback,
)
from blotter.schemas import (
    CRIME_CORRELATIONS,
    HOTSPOT_ANALYSIS,
    TEMPORAL_PATTERNS,
    Schema,
    create_local_df,
)
from blotter.sources.jdbc import JdbcStore
from blotter.sources.stores import Store, publish_if_nonempty
from blotter.workspace import materialize_with_metrics, scratch_folder

log = logging.getLogger(__name__)

Step = Callable[[DataFrame, datetime], DataFrame]

# The Parquet v2 writer delta-encodes ids and timestamps.
_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class Job:
    """Definition of a result table: `load` aggregates the incidents, and `analyze` turns the aggregates into rows."""

    table: str
    schema: Schema
    lookback_days: int
    load: Step
    analyze: Step


class JobReport(NamedTuple):
    """Job metrics: the number of incidents loaded, rows saved, and incidents covered by the saved rows."""

    table: str
    loaded: int
    saved: int
    incident_total: int


class TableState(NamedTuple):
    """Summary of a result table. A missing table has zero counts and no timestamp."""

    row_count: int
    incident_total: int
    last_updated: datetime | None


class RefreshError(RuntimeError):
    """Raised when a job fails. Its table and all later ones are unchanged; `finished` holds the earlier reports."""

    def __init__(self, table: str, finished: Sequence[JobReport]):
        super().__init__(f"The refresh stopped at {table}")
        self.table, self.finished = table, list(finished)


def build_hotspot_job(
    days: int = hotspots.LOOKBACK_DAYS,
    eps: float = hotspots.EPS,
    min_samples: int = hotspots.MIN_SAMPLES,
) -> Job:
    """Build the job that produces `hotspot_analysis`."""

    def load(incidents: DataFrame, run_time: datetime) -> DataFrame:
        return hotspots.aggregate_hotspot_sites(
            hotspots.hotspot_input(incidents, run_time, days)
        )

    analyze = partial(hotspots.hotspot_table, eps=eps, min_samples=min_samples)
    return Job("hotspot_analysis", HOTSPOT_ANALYSIS, days, load, analyze)


def build_temporal_job(days: int = temporal.LOOKBACK_DAYS) -> Job:
    """Build the job that produces `temporal_patterns`."""

    def load(incidents: DataFrame, run_time: datetime) -> DataFrame:
        return temporal.weekly_slot_stats(
            temporal.temporal_input(incidents, run_time, days)
        )

    return Job(
        "temporal_patterns", TEMPORAL_PATTERNS, days, load, temporal.temporal_table
    )


def build_correlation_job(
    days: int = correlations.LOOKBACK_DAYS,
    settings: correlations.CorrelationSettings = correlations.DEFAULTS,
) -> Job:
    """Build the job that produces `crime_correlations`."""

    def load(incidents: DataFrame, run_time: datetime) -> DataFrame:
        return correlations.aggregate_correlation_sites(
            correlations.correlation_input(incidents, run_time, days)
        )

    analyze = partial(correlations.correlation_table, settings=settings)
    return Job("crime_correlations", CRIME_CORRELATIONS, days, load, analyze)


HOTSPOTS, TEMPORAL, CORRELATIONS = JOBS = (
    build_hotspot_job(),
    build_temporal_job(),
    build_correlation_job(),
)


def read_incidents(
    source: Store, run_time: datetime | None = None, jobs: Sequence[Job] = JOBS
) -> DataFrame:
    """Read incidents from the store's `reports` and `report_analysis` tables, validating their schemas.

    If `run_time` is given, keep only the longest lookback window of `jobs`. This triggers a count of both tables.
    """
    read_options = (
        {"among": {"report_status": COMPLETED_STATUSES}}
        if isinstance(source, JdbcStore)
        else {}
    )
    reports = source.read("reports", **read_options)
    analysis = source.read("report_analysis")
    if run_time is None:
        return enrich_reports(reports, analysis)
    days = max(job.lookback_days for job in jobs)
    return filter_lookback(
        enrich_reports(
            reports, prefilter_analyses_by_lookback(analysis, reports, days, run_time)
        ),
        days,
        run_time,
    )


def run_job(
    job: Job, incidents: DataFrame, target: Store, run_time: datetime
) -> JobReport:
    """Compute one result table and publish it unless it is empty."""
    return _publish_result(*_compute(job, incidents, run_time), target)


def refresh_all(
    incidents: DataFrame,
    target: Store,
    run_time: datetime,
    jobs: Sequence[Job] = JOBS,
    side_by_side: bool = False,
) -> list[JobReport]:
    """Run `jobs` in order on one snapshot of the input so their tables are consistent. Stop at the first failure.

    Clustering leaves cores idle between its sequential stages. With `side_by_side`, all jobs compute concurrently
    to use that capacity. They still publish in order, and nothing is published after a failure.
    """
    finished = []
    with _prepare_job_inputs(
        incidents, run_time, jobs
    ) as inputs, ThreadPoolExecutor() as executor:
        result_fns = [
            partial(_compute, job, job_input, run_time)
            for job, job_input in zip(jobs, inputs)
        ]
        if side_by_side and len(jobs) > 1:
            # Threads inherit the caller's job group, which a streaming query uses to cancel its work when stopped.
            inherit_job_group = inheritable_thread_target(incidents.sparkSession)
            result_fns = [
                executor.submit(inherit_job_group(compute)).result
                for compute in result_fns
            ]
        for job, get_result in zip(jobs, result_fns):
            try:
                finished.append(_publish_result(*get_result(), target))
            except Exception as error:
                raise RefreshError(job.table, finished) from error
    return finished


def resume_refresh(
    incidents: DataFrame, target: Store, run_time: datetime, jobs: Sequence[Job] = JOBS
) -> list[JobReport]:
    """Resume an interrupted refresh, running only the jobs whose table was not last updated at `run_time`."""
    pending_jobs = [
        job for job in jobs if get_table_state(target, job).last_updated != run_time
    ]
    return refresh_all(incidents, target, run_time, pending_jobs)


def refresh_database(
    spark: SparkSession, run_time: datetime, jobs: Sequence[Job] = JOBS
) -> list[JobReport]:
    """Refresh the result tables of the configured database from its own source tables."""
    database = JdbcStore.from_configuration(spark)
    return refresh_all(read_incidents(database), database, run_time, jobs)


def published(target: Store, job: Job) -> DataFrame:
    """Read a job's result table, or return an empty DataFrame if it has never been published."""
    return (
        target.read(job.table)
        if target.exists(job.table)
        else create_local_df(target.spark, job.schema)
    )


def get_table_state(target: Store, job: Job) -> TableState:
    """Return the row count, incident total and last update time of a job's result table."""
    return TableState(
        *published(target, job)
        .agg(F.count("*"), _total_incident_count(), F.max("last_updated"))
        .first()
    )


def read_published_findings(target: Store) -> DataFrame:
    """Union the three published tables, returning each row's key, incident count, mean severity and main finding."""
    return combine_findings(partial(published, target))


def combine_findings(
    read_table: Callable[[Job], DataFrame], detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Like `read_published_findings`, but read with `read_table` and add `detail_columns` (null where missing)."""
    finding_specs = (
        (HOTSPOTS, F.col("hotspot_id"), "primary_category"),
        (TEMPORAL, F.concat_ws(":", *temporal.SLOT_KEY), "risk_level"),
        (CORRELATIONS, F.col("cluster_id"), "is_likely_organized"),
    )
    tables = (
        read_table(job).select(
            F.lit(job.table).alias("result_table"),
            key.cast("string").alias("row_key"),
            "incident_count",
            "avg_severity",
            F.col(finding_col).cast("string").alias("verdict"),
            *(
                name if name in job.schema else F.lit(None).alias(name)
                for name in detail_columns
            ),
        )
        for job, key, finding_col in finding_specs
    )
    return reduce(DataFrame.unionByName, tables)


def _compute(
    job: Job, incidents: DataFrame, run_time: datetime
) -> tuple[DataFrame, JobReport]:
    aggregates, input_metrics = materialize_with_metrics(
        job.load(incidents, run_time), incidents=_total_incident_count()
    )
    result_df = (
        job.analyze(aggregates, run_time)
        if input_metrics["incidents"]
        else create_local_df(incidents.sparkSession, job.schema)
    )
    result_df, output_metrics = materialize_with_metrics(
        result_df, count=F.count("*"), incidents=_total_incident_count()
    )
    return result_df, JobReport(
        job.table,
        input_metrics["incidents"],
        output_metrics["count"],
        output_metrics["incidents"],
    )


def _publish_result(rows: DataFrame, report: JobReport, target: Store) -> JobReport:
    publish_if_nonempty(rows, target, report.table, surrogate_key="id")
    log.info(
        "%s: loaded %d incidents, saved %d rows",
        report.table,
        report.loaded,
        report.saved,
    )
    return report


@contextmanager
def _prepare_job_inputs(
    incidents: DataFrame, run_time: datetime, jobs: Sequence[Job]
) -> Iterator[list[DataFrame]]:
    """Yield each job's input from one snapshot, partitioned by shortest matching lookback for partition pruning."""
    if len(jobs) < 2:
        yield [incidents]
        return
    lookbacks = sorted({job.lookback_days for job in jobs})
    shortest_lookback = F.coalesce(
        *(F.when(is_recent(days, run_time), days) for days in lookbacks)
    )
    recent_df = filter_lookback(incidents, lookbacks[-1], run_time).withColumn(
        "lookback_days", shortest_lookback
    )
    with scratch_folder(recent_df.sparkSession) as staging_dir:
        recent_df.write.options(**_COMPACT_PARQUET).partitionBy(
            "lookback_days"
        ).parquet(staging_dir)
        staged_df = with_hot_location_flag(
            recent_df.sparkSession.read.schema(recent_df.schema).parquet(staging_dir)
        )
        yield [
            staged_df.filter(F.col("lookback_days") <= job.lookback_days).drop(
                "lookback_days"
            )
            for job in jobs
        ]


def _total_incident_count() -> Column:
    return F.coalesce(F.sum("incident_count"), F.lit(0))
