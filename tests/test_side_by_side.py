"""Tests that jobs computed concurrently still publish as if they ran sequentially."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pytest

from blotter.jobs import refresh
from blotter.jobs.refresh import TEMPORAL, JobReport, RefreshError, refresh_all
from blotter.queries.delivery import export_results
from blotter.sources.stores import FolderStore
from tests.made_up import (
    NOW,
    analysis,
    incidents,
    make_single_cluster_tables,
    report,
    write_tables,
)

TABLES = ("first", "second", "third")


def test_concurrent_jobs_stop_publishing_after_first_failure(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    barrier = Barrier(len(TABLES), timeout=120)

    def succeed(aggregates, run_time):
        barrier.wait()
        return TEMPORAL.analyze(aggregates, run_time)

    def fail(aggregates, run_time):
        barrier.wait()
        raise ConnectionError("Made up for the test")

    jobs = [
        replace(TEMPORAL, table=table, analyze=analyze)
        for table, analyze in zip(TABLES, (succeed, fail, succeed))
    ]
    with pytest.raises(RefreshError) as exc_info:
        refresh_all(
            incidents(spark, [report(1)], [analysis(1)]),
            store,
            NOW,
            jobs,
            side_by_side=True,
        )
    assert (exc_info.value.table, exc_info.value.finished) == (
        "second",
        [JobReport("first", 1, 1, 1)],
    )
    assert list(map(store.exists, TABLES)) == [True, False, False]


def test_export_runs_jobs_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(len(refresh.JOBS), timeout=120)
    original_compute = refresh._compute

    def compute_after_barrier(*args):
        barrier.wait()
        return original_compute(*args)

    monkeypatch.setattr(refresh, "_compute", compute_after_barrier)
    export_df = export_results(
        spark, write_tables(tmp_path, **make_single_cluster_tables())
    )
    assert (
        export_df.select("incident_count", "last_updated").collect() == [(12, NOW)] * 6
    )
