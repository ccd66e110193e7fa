"""Tests for the shuffle volume of a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.refresh import JOBS, refresh_all, run_job
from blotter.plans.incidents import enrich_reports
from blotter.sources.stores import FolderStore
from blotter.workspace import materialize
from tests.made_up import NOW, analysis
from tests.workload import workload

NUM_REPORTS = 6_000


def make_skewed_location_df(spark: SparkSession) -> DataFrame:
    reports_df = spark.range(NUM_REPORTS, numPartitions=1).selectExpr(
        "id",
        "cast(if(id % 3 = 0, 0.5, 0.4 + id * 37 % 2003 / 1e4) AS decimal(10,8)) AS latitude",
        "cast(if(id % 3 = 0, 0.5, 0.4 + id * 91 % 1999 / 1e4) AS decimal(11,8)) AS longitude",
        f"timestamp_ntz '{NOW}' - make_dt_interval(id % 2 * 7, id % 5) AS created_at",
        "'complete' AS report_status",
    )
    analyses_df = reports_df.selectExpr(
        "id AS report_id", "'theft' AS category", "int(id % 4 + 1) AS severity"
    )
    return materialize(enrich_reports(reports_df, analyses_df))


def test_clustering_shuffles_unique_locations_once_and_preaggregates_hot_locations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.operators.skew.HOT_KEY_ROWS", 1_000)
    incidents_df = make_skewed_location_df(spark)
    combined_store, per_job_store = (
        FolderStore(spark, f"{tmp_path}/{name}") for name in ("together", "alone")
    )
    with workload(spark) as metrics:
        job_reports = refresh_all(incidents_df, combined_store, NOW)
    assert metrics.shuffled_rows < 1.5 * NUM_REPORTS
    assert job_reports == [
        run_job(job, incidents_df, per_job_store, NOW) for job in JOBS
    ]
    assert all(
        sorted(combined_store.read(job.table).collect())
        == sorted(per_job_store.read(job.table).collect())
        for job in JOBS
    )
