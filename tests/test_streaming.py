"""Tests for the streaming jobs, which are restarted after every micro-batch and forced to replay it."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.jobs.refresh import TEMPORAL, get_table_state
from blotter.sources.replay import read_feed
from blotter.sources.stores import FolderStore
from blotter.sources.tables import KeyedTable
from blotter.streaming.cells import CellBursts, CellWindows
from blotter.streaming.hotspots import HotspotAlerts, HotspotUpdater
from blotter.streaming.ingest import AnalysisIngest, ReportAnalysisJoin, ReportUpsert
from blotter.streaming.refresh import StreamingRefresh, StreamingSlots
from tests.limits import settings
from tests.made_up import (
    NOW,
    RECENT_TIME,
    SCHEMAS,
    MICROSECOND,
    analysis,
    make_arrow_table,
    change,
    make_input_df,
    incidents,
    message,
    make_single_cluster_tables,
    report,
)

HOUR = timedelta(hours=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job on a new micro-batch, then replay it to simulate a crash between the sink write and the checkpoint commit."""

    def run_batch(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            (feed_dir := tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
            )
        streams = [
            read_feed(spark, str(tmp_path / table), SCHEMAS[table])
            for table in rows_by_table
        ]
        job.start(*streams).awaitTermination()
        commits_dir = Path(job.folder, "checkpoint", "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for commit_file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / commit_file).unlink(missing_ok=True)
        replay_query = job.start(*streams)
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == last_batch_id

    return run_batch


def count_last_batch_rows(table: KeyedTable) -> int:
    """Count the upserts and deletes written by the table's latest batch."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.latest().folder).rglob("*.parquet")
    )


def test_ingest_deduplicates_messages(spark, folder, deliver):
    job = AnalysisIngest(spark, folder)
    valid = message(1, '{"severity": 2}')
    invalid = message(2, "[]")
    deliver(job, analysis_messages=[valid, valid, invalid])
    deliver(job, analysis_messages=[invalid, message(3), valid])
    actual_df = job.result().select("message_id", "outcome", "severity")
    assert sorted(actual_df.collect()) == [
        (1, "accepted", 2),
        (2, "bad_json", None),
        (3, "accepted", None),
    ]
    assert job.quarantine.read().select("payload", "reason").collect() == [
        ("[]", "bad_json")
    ]


def test_stale_change_does_not_overwrite_or_undelete_report(spark, folder, deliver):
    job = ReportUpsert(spark, folder)
    deliver(
        job,
        report_changes=[
            change(5, 1, change_type="delete"),
            change(6, 2, lat=6),
            change(1, 3),
        ],
    )
    deliver(
        job, report_changes=[change(2, 1), change(3, 2, lat=3), change(7, 3, lat=None)]
    )
    actual_df = job.result().select(
        "report_id", "last_change_id", "is_deleted", "latitude"
    )
    assert sorted(actual_df.collect()) == [
        (1, 5, True, None),
        (2, 6, False, 6),
        (3, 7, False, None),
    ]


def test_inserts_and_messages_join_in_either_arrival_order(spark, folder, deliver):
    job = ReportAnalysisJoin(spark, folder)
    inserts = [change(id, id, change_type="insert") for id in (1, 2, 3)]
    earliest = NOW - timedelta(minutes=1)
    latest = NOW + 6 * HOUR
    early_messages = [
        message(1, report_id=2, received_at=earliest),
        message(2, report_id=3, received_at=earliest - MICROSECOND),
    ]
    late_messages = [
        message(3, received_at=latest),
        message(4, received_at=latest + MICROSECOND),
    ]
    deliver(job, report_changes=inserts[:1], analysis_messages=early_messages)
    assert job.settle().collect() == [(1, None, 1, None)]
    deliver(
        job, report_changes=inserts, analysis_messages=early_messages + late_messages
    )
    for _ in range(2):
        assert sorted(job.settle().collect()) == [
            (1, 3, 1, 21_600),
            (2, 1, 2, -60),
            (3, None, 3, None),
        ]
    assert job.log.read().count() == 3 + 2
    assert (job.unmatched.latest().number, count_last_batch_rows(job.unmatched)) == (
        1,
        2,
    )


def test_future_dated_report_does_not_evict_open_windows(spark, folder, deliver):
    job = CellWindows(spark, folder)
    deliver(
        job,
        reports=[
            *map(report, range(4)),
            report(9, created_at=NOW + timedelta(days=100)),
        ],
    )
    assert job.result().collect() == []
    deliver(job, reports=[report(4, created_at=RECENT_TIME + 2 * HOUR)])
    actual = sorted(job.result().collect())
    assert [(row.window_start.hour, row.report_count) for row in actual] == [
        (18, 5),
        (0, 5),
        (6, 5),
    ]


def test_late_report_merges_two_bursts(spark, folder, deliver):
    job = CellBursts(spark, folder)
    deliver(
        job,
        reports=[
            report(hour, created_at=RECENT_TIME + hour * HOUR)
            for hour in (0, 1, 2, 4, 5, 6, 9)
        ],
    )
    assert job.result().count() == 2
    deliver(
        job,
        reports=[
            report(3, created_at=RECENT_TIME + 3 * HOUR),
            report(7, created_at=RECENT_TIME + 7 * HOUR + MICROSECOND),
        ],
    )
    assert job.result().collect() == [
        (100, 200, RECENT_TIME, RECENT_TIME + 6 * HOUR, 7)
    ]


def test_new_report_rewrites_only_affected_burst(spark, folder, deliver):
    job = CellBursts(spark, folder)
    thursday = NOW + 24 * HOUR
    earlier_reports = [report(i, created_at=NOW - 2 * i * HOUR) for i in range(200)]
    deliver(
        job,
        reports=[
            *earlier_reports,
            report(1, created_at=thursday - HOUR),
            report(2, created_at=thursday),
        ],
    )
    deliver(job, reports=[report(3, created_at=thursday - 2 * HOUR)])
    assert count_last_batch_rows(job.runs) == 2
    assert job.result().collect() == [(100, 200, thursday - 2 * HOUR, thursday, 3)]


def test_slots_aggregate_each_batch_exactly_once(spark, folder, deliver):
    job = StreamingSlots(
        make_input_df(spark, "reports", map(report, range(1, 80, 2))),
        folder,
        NOW,
        reports_per_range=10,
    )
    deliver(job, report_analysis=[analysis(1, severity=5)] * 2)
    deliver(job, report_analysis=[analysis(1, severity=2), analysis(2)])
    assert job.result().collect() == [(1, 10, "theft", 3, 4, "critical")]
    assert len(job.lookup.partitions()) >= 4


def test_refresh_uses_accumulated_reports_and_current_analyses(
    spark, tmp_path, folder, deliver
):
    store = FolderStore(spark, f"{tmp_path}/store")
    job = StreamingRefresh(store, store, folder, lambda: NOW, [TEMPORAL])
    store.replace(
        "report_analysis", make_input_df(spark, "report_analysis", [analysis(1)])
    )
    deliver(job, reports=[report(1), report(2)])
    assert get_table_state(store, TEMPORAL).incident_total == 1
    store.replace(
        "report_analysis",
        make_input_df(spark, "report_analysis", map(analysis, (1, 2, 3))),
    )
    stale_report = report(3, report_status="pending", updated_at=RECENT_TIME)
    deliver(
        job, reports=[report(1), stale_report, report(3, updated_at=NOW), stale_report]
    )
    assert get_table_state(store, TEMPORAL).incident_total == 3


def test_alerts_are_emitted_once_and_never_retracted(spark, folder, deliver):
    job = HotspotAlerts(
        incidents(spark, *make_single_cluster_tables().values()), folder
    )
    change_in_hotspot = change(1, 50, lng=2.009)
    deliver(
        job,
        report_changes=[
            change_in_hotspot,
            change(2, 51, lng=2.011),
            change(3, 52, report_status="pending"),
        ],
    )
    deliver(
        job, report_changes=[change_in_hotspot, change(4, 50, change_type="delete")]
    )
    assert job.result().collect() == [(1, 50, NOW, 0, "theft")]


def test_hotspots_merge_split_and_dissolve(spark, folder, deliver):
    longitudes = [0] * 5 + [0.016] * 5 + [50] * 5
    reports_df = make_input_df(
        spark, "reports", [report(id, 0, lng) for id, lng in enumerate(longitudes)]
    )
    job = HotspotUpdater(
        reports_df, make_input_df(spark, "report_analysis", []), folder, NOW
    )

    def apply_and_get_sizes(*changes):
        deliver(job, report_changes=changes)
        return [row.incident_count for row in sorted(job.result().collect())]

    assert apply_and_get_sizes(change(1, 99, 0, 30)) == [5, 5, 5]
    assert apply_and_get_sizes(change(3, 99, 0, 0.008)) == [11, 5]
    # Only the moved report and the five members of the hotspot it merged into an older one are rewritten.
    assert count_last_batch_rows(job.members) == 2 + 5
    assert apply_and_get_sizes(
        change(4, 99, change_type="delete"), change(2, 99, 0, 0.008), change(5, 0, None)
    ) == [5, 5]
    assert dict(job.members.read().groupBy("root_id").count().collect()) == {
        None: 4,
        5: 5,
        10: 5,
    }
