"""Tests for streaming jobs as the run time changes: each micro-batch must match a full recompute at that time."""

from __future__ import annotations

import random
import re
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.jobs.refresh import TEMPORAL, get_table_state
from blotter.operators import incremental
from blotter.queries.refresh_sql import inputs_after_feeds_sql, result_tables_sql
from blotter.sources.replay import read_feed
from blotter.sources.stores import CatalogStore, FolderStore
from blotter.sources.tables import SnapshotTable
from blotter.streaming.clock import BatchJournal, as_clock
from blotter.streaming.correlations import CorrelationUpdater
from blotter.streaming.hotspots import HotspotUpdater
from blotter.streaming.inputs import IncrementalInputs
from blotter.streaming.live import LiveRefresh
from blotter.streaming.refresh import StreamingRefresh, StreamingSlots
from tests.comparison import assert_same_rows, run_sql
from tests.limits import settings
from tests.made_up import (
    NOW,
    SCHEMAS,
    MICROSECOND,
    analysis,
    make_arrow_table,
    change,
    make_input_df,
    message,
    make_edge_case_tables,
    report,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
FEEDS = ("report_changes", "analysis_messages")
THEFT_PAYLOAD = '{"category": "theft", "severity": 3}'


class AppendableSource:
    """Append-only input tables. Each append is also written as a Parquet file to the table's feed directory."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = count()
        self.rows = {name: [] for name in ("reports", "report_analysis", *FEEDS)}
        for name in self.rows:
            (folder / name).mkdir()

    def add(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            self.rows[name] += rows
            pq.write_table(
                make_arrow_table(name, rows),
                self.folder / name / f"{next(self.files)}.parquet",
            )

    def static(self) -> list:
        return [
            make_input_df(self.spark, name, self.rows[name])
            for name in ("reports", "report_analysis")
        ]

    def feeds(self, *names: str) -> list:
        return [
            read_feed(self.spark, str(self.folder / name), SCHEMAS[name])
            for name in names or FEEDS
        ]

    def assert_gives(self, job, sql: str) -> None:
        actual = job.result().toArrow()
        expected = run_sql(
            sql,
            self.folder,
            **{name: make_arrow_table(name, rows) for name, rows in self.rows.items()},
        )
        assert_same_rows(actual, expected.select(actual.column_names))


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def source(spark, tmp_path):
    return AppendableSource(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def wait_until(condition, query, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def test_slots_match_batch_as_source_grows_and_clock_advances_or_rewinds(
    source, folder
):
    tables = make_edge_case_tables(seed=3, size=400)
    reports = tables["reports"]
    analyses = tables["report_analysis"]
    for run_time, new_rows, expect_full_recompute in [
        (NOW, {"reports": reports[:300], "report_analysis": analyses[::2]}, True),
        (NOW + 7 * DAY, {"report_analysis": analyses[1::4]}, False),
        (NOW + 60 * DAY + 3 * HOUR, {}, False),
        (NOW + 67 * DAY, {"reports": reports[300:]}, True),
        (NOW + 83 * DAY - MICROSECOND, {"report_analysis": analyses[3::4]}, False),
        (NOW - 9 * DAY, {}, True),
        (NOW + 400 * DAY, {}, False),
    ]:
        source.add(**new_rows)
        job = StreamingSlots(
            source.static()[0], folder, run_time, reports_per_range=100
        )
        job.start(*source.feeds("report_analysis")).awaitTermination()
        source.assert_gives(job, result_tables_sql(str(run_time))[1])
        assert (
            job.journal.step(job.slots.latest().number, None).is_afresh
            == expect_full_recompute
        )
    assert job.result().count() == 0


@pytest.mark.parametrize(
    ("upkeep", "table"), [(HotspotUpdater, 0), (CorrelationUpdater, 2)]
)
def test_clusters_match_batch_as_feeds_clock_and_source_change(
    source, folder, monkeypatch, upkeep, table
):
    monkeypatch.setattr(IncrementalInputs, "compact_every", 2)
    tables = make_edge_case_tables(seed=4, size=700)
    rng = random.Random(4)
    reports, changes, messages = (tables[name] for name in ("reports", *FEEDS))
    # Scattered reports would only create many small partitions, so move them into one area spanning several.
    for row in (*reports, *changes):
        if row["latitude"] is not None and abs(row["latitude"]) > 0.4:
            row_rng = random.Random(row.get("change_id", rng.random()))
            row |= {
                name: report(0, row_rng.uniform(0.1, 0.3))["latitude"]
                for name in ("latitude", "longitude")
            }
    source.add(reports=reports[:650], report_analysis=tables["report_analysis"])
    for run_time, new_rows in [
        (NOW, {"report_changes": changes[:100]}),
        (NOW, {"report_changes": changes[100:108], "analysis_messages": messages[:5]}),
        (
            NOW + 7 * DAY,
            {"report_changes": changes[108:], "analysis_messages": messages[3:]},
        ),
        (NOW + 23 * DAY + 3 * HOUR, {}),
        (NOW + 24 * DAY, {"reports": reports[650:]}),
        (NOW + 400 * DAY, {}),
    ]:
        source.add(**new_rows)
        job = upkeep(*source.static(), folder, run_time, rows_per_sheet=1)
        job.start(*source.feeds()).awaitTermination()
        source.assert_gives(
            job, result_tables_sql(str(run_time), *inputs_after_feeds_sql())[table]
        )
    assert job.result().count() == job.members.read().count() == 0


def test_batch_reads_and_reclusters_only_affected_category_and_area(
    source, folder, monkeypatch
):
    points = [
        (category, lng)
        for category in ("theft", "fraud")
        for lng in (0.5, 0.6, 40.5)
        for _ in range(3)
    ]
    source.add(
        reports=[report(id, 1.5, lng) for id, (_, lng) in enumerate(points)],
        report_analysis=[
            analysis(id, category) for id, (category, _) in enumerate(points)
        ],
        analysis_messages=[message(1, THEFT_PAYLOAD, report_id=99)],
    )
    job = CorrelationUpdater(*source.static(), folder, NOW, rows_per_sheet=9)
    job.start(*source.feeds()).awaitTermination()
    assert [
        (row.incident_count, row.is_likely_organized) for row in job.result().collect()
    ] == [(3, False)] * 6

    dbscan_inputs = []
    read_dfs = []
    original_dbscan = incremental.dbscan
    original_read = job.members.read
    monkeypatch.setattr(
        incremental,
        "dbscan",
        lambda *a, **k: dbscan_inputs.append(a[0].collect())
        or original_dbscan(*a, **k),
    )
    monkeypatch.setattr(
        job.members,
        "read",
        lambda *a, **k: read_dfs.append(original_read(*a, **k)) or read_dfs[-1],
    )
    source.add(report_changes=[change(1, 99, 1.5, 0.55)])
    job.start(*source.feeds()).awaitTermination()
    assert [sorted(row.report_id for row in rows) for rows in dbscan_inputs] == [
        [0, 1, 2, 3, 4, 5, 99]
    ]
    assert read_dfs and all(df.filter("longitude > 40").isEmpty() for df in read_dfs)
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        read_dfs[-1]._jdf.queryExecution().executedPlan().toString(),
    )
    assert partition_filters and all(
        "sheet" in predicate for predicate in partition_filters
    )
    flagged_df = (
        job.result()
        .filter("is_likely_organized")
        .select("cluster_id", "incident_count")
    )
    assert flagged_df.collect() == [("theft_0", 7)] and job.result().count() == 5


def test_minimum_incident_thresholds_are_reevaluated_after_updates(source, folder):
    analyses = [analysis(id, "theft" if id < 5 else "fraud") for id in range(9)]
    source.add(reports=[report(id) for id in range(11)], report_analysis=analyses)
    job = CorrelationUpdater(*source.static(), folder, NOW)

    def run_and_get_cluster_ids(**new_rows) -> list[str]:
        source.add(**new_rows)
        job.start(*source.feeds()).awaitTermination()
        return sorted(row.cluster_id for row in job.result().collect())

    assert run_and_get_cluster_ids() == []
    assert run_and_get_cluster_ids(
        analysis_messages=[message(1, '{"category": "arson"}', report_id=9)]
    ) == ["theft_0"]
    fraud_message = message(2, '{"category": "fraud"}', report_id=10)
    theft_delete = change(1, 0, change_type="delete")
    assert run_and_get_cluster_ids(
        analysis_messages=[fraud_message], report_changes=[theft_delete]
    ) == ["fraud_0"]


def test_partially_failed_batch_is_retried_with_original_run_time(
    source, folder, monkeypatch
):
    ages = [29 * DAY] * 5 + [20 * DAY] * 5 + [DAY] * 5
    source.add(
        reports=[
            report(id, 0, id // 5, created_at=NOW - age) for id, age in enumerate(ages)
        ]
    )

    def run(run_time: datetime) -> HotspotUpdater:
        job = HotspotUpdater(*source.static(), folder, run_time)
        job.start(*source.feeds()).awaitTermination()
        return job

    run(NOW)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(SnapshotTable, "replace", lambda *_: 1 / 0)
        run(NOW + 2 * DAY)
    job = run(NOW + 15 * DAY)
    assert [job.published.read(before_batch).count() for before_batch in (1, 2, 3)] == [
        3,
        2,
        1,
    ]


def test_journal_rejects_different_checkpoint_and_defaults_to_system_time(
    spark, folder
):
    journal = BatchJournal(spark, folder, None)
    assert abs(journal.step(3, "basis").run_time - as_clock(spark, None)()) < HOUR
    assert journal.step(3, "basis") == journal.step(3, "another")
    with pytest.raises(RuntimeError, match="another checkpoint"):
        journal.step(0, "basis")


def test_idle_refresh_expires_reports_and_picks_up_late_analyses(
    spark, tmp_path, source, folder
):
    store = FolderStore(spark, f"{tmp_path}/store")
    now = [NOW]
    source.add(reports=[report(1, created_at=NOW - 89 * DAY), report(2)])
    store.replace(
        "report_analysis",
        make_input_df(spark, "report_analysis", map(analysis, (1, 2))),
    )
    job = StreamingRefresh(store, store, folder, lambda: now[0], [TEMPORAL])
    query = job.start(*source.feeds("reports"), every="1 second")
    try:
        wait_until(lambda: get_table_state(store, TEMPORAL) == (2, 2, NOW), query)
        store.replace(
            "report_analysis",
            make_input_df(spark, "report_analysis", map(analysis, (1, 2, 2, 2))),
        )
        now[0] += DAY
        wait_until(lambda: get_table_state(store, TEMPORAL) == (1, 3, NOW + DAY), query)
    finally:
        query.stop()


def test_live_refresh_triggers_without_new_data_and_defers_future_rows(
    spark, tmp_path, source, folder
):
    store = CatalogStore(spark, tmp_path.name)
    now = [NOW]
    store.ensure_database(f"{tmp_path}/tables")
    future_message = message(1, THEFT_PAYLOAD, report_id=2, received_at=NOW + DAY)
    source.add(
        reports=[report(1, created_at=NOW - 88 * DAY)],
        report_analysis=[analysis(1)],
        report_changes=[
            change(1, 2),
            change(2, 2, change_type="delete", received_at=NOW + 2 * DAY + MICROSECOND),
        ],
        analysis_messages=[future_message, future_message, message(2, "cut off")],
    )
    job = LiveRefresh(*source.static(), store, folder, lambda: now[0], [TEMPORAL])
    query = job.start(*source.feeds(), every="1 second")
    try:
        for days, expected_count in enumerate((1, 2, 1)):
            now[0] = NOW + days * DAY
            wait_until(
                lambda: get_table_state(store, TEMPORAL)
                == (expected_count, expected_count, now[0]),
                query,
            )
    finally:
        query.stop()

    # Deleting the last report leaves no result, so the table is not overwritten. A late insert restores the report.
    now[0] = NOW + 3 * DAY
    job.start(*source.feeds(), every=None).awaitTermination()
    assert get_table_state(store, TEMPORAL) == (1, 1, NOW + 2 * DAY)
    source.add(report_changes=[change(3, 2, received_at=NOW - DAY)])
    job.start(*source.feeds(), every=None).awaitTermination()
    assert get_table_state(store, TEMPORAL) == (1, 1, NOW + 3 * DAY)
    assert job.inputs.quarantine().select("payload", "reason").collect() == [
        ("cut off", "bad_json")
    ]
