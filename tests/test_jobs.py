"""Tests for the outputs, metrics and idempotency of the batch jobs."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from blotter.jobs import history, ingest, validation
from blotter.jobs.incident_store import IncidentStore, project_incidents
from blotter.jobs.refresh import TEMPORAL, run_job
from blotter.plans.sketches import estimate_distinct_locations
from blotter.queries import ingest as ingest_queries
from blotter.sources.stores import FolderStore
from blotter.sources.tables import RangePartitionedTable
from tests.made_up import (
    NOW,
    RECENT_TIME,
    analysis,
    change,
    make_input_df,
    incidents,
    message,
    make_single_cluster_tables,
    report,
    write_tables,
)

DAY, WEEK = timedelta(days=1), timedelta(weeks=1)


@pytest.fixture
def target(spark, tmp_path):
    return FolderStore(spark, f"{tmp_path}/target")


def files_by_folder(path) -> dict[str, list[str]]:
    return {
        partition_dir.name: sorted(file.name for file in partition_dir.iterdir())
        for partition_dir in Path(path).glob("*=*")
    }


def test_merge_changes_is_idempotent(spark, target):
    reports_df = make_input_df(
        spark, "reports", [report(1, description="kept words"), report(2), report(3)]
    )
    feed = [
        change(2, 1, lat=None),
        change(1, 1, lat=5),
        change(3, 2, change_type="delete"),
        change(4, 4),
    ]
    changes_df = make_input_df(
        spark, "report_changes", [*feed, feed[0], change(5, 9, change_type="delete")]
    )

    merged_df, counts = ingest.merge_changes(reports_df, changes_df, target)
    actual = sorted(
        merged_df.select("id", "latitude", "description", "action").collect()
    )
    assert actual == [
        (1, None, "kept words", "updated"),
        (3, 1, None, "kept"),
        (4, 1, None, "inserted"),
    ]
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1}
    stored_rows = sorted(target.read("reports").collect())
    ingest.merge_changes(reports_df, changes_df, target)
    assert sorted(target.read("reports").collect()) == stored_rows


def test_merge_rewrites_only_changed_key_ranges(spark, target, monkeypatch):
    reports_df = make_input_df(spark, "reports", map(report, range(400)))
    table = RangePartitionedTable(spark, target.path("reports"))

    def merge_and_list_files(*feed):
        ingest.merge_changes(
            reports_df, make_input_df(spark, "report_changes", feed), target
        )
        return set(table.files())

    small_feed = change(2, 7, lat=9), change(3, 8, change_type="delete")
    old_files = merge_and_list_files(change(1, 1_000))
    new_files = merge_and_list_files(*small_feed)
    assert (
        len(old_files) == 8
        and len(old_files - new_files) == len(new_files - old_files) == 1
    )
    assert table.superseded() == [
        f"{table.path}/{file}" for file in old_files - new_files
    ]
    assert (
        merge_and_list_files(*small_feed) == new_files
        and len(list(Path(table.path).iterdir())) == 2
    )

    monkeypatch.setattr("blotter.sources.tables.write_note", Mock(side_effect=OSError))
    with pytest.raises(OSError):
        merge_and_list_files(change(4, 300, change_type="delete"))
    latitude_by_id = dict(target.read("reports").select("id", "latitude").collect())
    assert latitude_by_id == {
        id: 9 if id == 7 else 1 for id in (*range(400), 1_000) if id != 8
    }


def test_csv_upsert_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, target
):
    # Synthetic CSV lines, one of which is intentionally malformed.
    lines = [
        f"1,5,5,,first,{NOW + DAY}",
        f"1,6,6,,second,{NOW + DAY}",
        "2,7,7,,stale,",
        "3,,,,,",
        "x,,,,,",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "intake.csv").write_text("\n".join(lines))
    source = write_tables(
        tmp_path / "source", reports=[report(1, updated_at=NOW), report(2)]
    )

    def upsert():
        result_df = ingest_queries.upsert_report_export(
            spark, source, target.root, f"{tmp_path}/csv"
        )
        return sorted(result_df.select("id", "report_status", "action").collect())

    assert upsert() == [
        (1, "second", "updated"),
        (2, "complete", "kept"),
        (3, None, "inserted"),
    ]
    assert upsert() == [
        (1, "second", "kept"),
        (2, "complete", "kept"),
        (3, None, "kept"),
    ]
    assert target.read("export_quarantine").collect() == [
        (5, "intake.csv", "x,,,,,", "bad_id")
    ]
    assert sorted(target.read("export_counts").collect()) == [
        ("intake.csv", "bad_id", 1),
        ("intake.csv", "loaded", 4),
    ]
    assert target.read("exported_reports").count() == 4


def test_append_messages_deduplicates_redelivered_messages(spark, target):
    analyses_df = make_input_df(spark, "report_analysis", [analysis(1)] * 2)
    first_batch = [message(1), message(1), message(2, "{")]
    for batch in (first_batch, [*first_batch, message(3)]):
        ingest.append_messages(
            analyses_df, make_input_df(spark, "analysis_messages", batch), target
        )
    assert Counter(
        row.message_id for row in target.read("report_analysis").collect()
    ) == {None: 2, 1: 1, 3: 1}
    assert target.read("message_quarantine").collect() == [(2, 1, NOW, "{", "bad_json")]


def test_validation_routes_each_report_to_exactly_one_table(spark, target):
    reports = [
        report(1, 90, -180),
        report(2, 91, None, report_status=" COMPLETE"),
        report(3, 0, 0),
    ]
    violations_df, counts = validation.validate_reports(
        make_input_df(spark, "reports", reports), target, NOW
    )
    assert [row.id for row in target.read("clean_reports").collect()] == [1]
    quarantined = dict(target.read("report_quarantine").select("id", "rules").collect())
    assert quarantined == {
        2: "half_location,out_of_range,status_spelling",
        3: "zero_location",
    }
    assert (
        Counter(counts) == Counter(row.rule for row in violations_df.collect())
        and violations_df.count() == 4
    )


def test_cleaning_and_validation_report_metrics(spark):
    reports_df = make_input_df(
        spark,
        "reports",
        [report(1, description="a"), report(2, description="a"), report(3, 0, 0)],
    )
    analyses_df = make_input_df(
        spark, "report_analysis", [analysis(1), analysis(1, "fraud", 5)]
    )
    cleaned_df, removed_counts = validation.clean_incidents(
        reports_df, analyses_df, NOW
    )
    assert cleaned_df.select("report_id", "category").collect() == [(1, "fraud")]
    assert removed_counts == {
        "invalid_reports": 1,
        "resubmitted_reports": 1,
        "superseded_analyses": 1,
    }
    issue_counts = validation.validate_analyses(reports_df, analyses_df).figures
    assert Counter(issue_counts) == Counter(missing=2, several=1, conflicting=1)


def test_apply_changes_rewrites_only_changed_date_partitions(spark, tmp_path, target):
    created_at_by_id = {
        1: RECENT_TIME,
        2: RECENT_TIME + DAY,
        3: RECENT_TIME + 2 * DAY,
        4: NOW - 88 * DAY,
    }
    reports_df = make_input_df(
        spark,
        "reports",
        [
            report(id, created_at=created_at)
            for id, created_at in created_at_by_id.items()
        ],
    )
    analyses_df = make_input_df(
        spark, "report_analysis", [analysis(id) for id in (1, 2, 2, 5)]
    )
    feed = [
        change(1, 1),
        change(2, 2, lat=9, created_at=created_at_by_id[2]),
        change(3, 3, change_type="delete"),
    ]
    changes_df = make_input_df(
        spark, "report_changes", [*feed, change(4, 5, created_at=NOW)]
    )
    store = IncidentStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        store.rebuild(reports_df, analyses_df, NOW)
    files_before = files_by_folder(store.table.path)

    def apply_changes():
        return [
            row.action
            for row in sorted(
                store.apply_changes(changes_df, analyses_df, NOW + WEEK).collect()
            )
        ]

    assert apply_changes() == [
        "dropped",
        "untouched",
        "rewritten",
        "dropped",
        "created",
    ]
    files_after = files_by_folder(store.table.path)
    assert {
        name[-5:] for name in files_after if files_after[name] != files_before.get(name)
    } == {"01-23", "01-31"}
    assert sorted(store.table.read().select("report_id", "latitude").collect()) == [
        (1, 1),
        (2, 9),
        (2, 9),
        (5, 1),
    ]
    assert (
        apply_changes() == ["untouched"] * 3
        and files_by_folder(store.table.path) == files_after
    )
    assert run_job(TEMPORAL, store.tallies(), target, NOW + WEEK).loaded == 4
    assert sorted(FolderStore(spark, str(tmp_path)).read("store").collect()) == sorted(
        store.table.read().collect()
    )


def test_project_incidents_emits_one_row_per_analysis_for_skewed_report(
    spark, at_any_size
):
    analyses_df = make_input_df(
        spark, "report_analysis", [analysis(1)] * 90 + [analysis(2)]
    )
    assert (
        project_incidents(
            make_input_df(spark, "reports", map(report, (1, 2))), analyses_df, NOW
        ).count()
        == 91
    )


def test_hotspot_backfill_resumes_and_reprocesses_individual_runs(spark, tmp_path):
    path = str(tmp_path)
    incidents_df = incidents(spark, *make_single_cluster_tables().values())
    history.backfill_hotspots(incidents_df, [NOW - WEEK], path)
    files_before = files_by_folder(path)
    resumed_df = history.backfill_hotspots(incidents_df, [NOW - WEEK, NOW], path)
    assert sorted(row.run_time for row in resumed_df.collect()) == [NOW - WEEK, NOW]
    reprocessed_df = history.backfill_hotspots(
        incidents(spark, []), [NOW], path, redo=True
    )
    assert [row.run_time for row in reprocessed_df.collect()] == [NOW - WEEK]
    assert all(
        files_by_folder(path)[name] == files for name, files in files_before.items()
    )


def test_slot_backfill_overwrites_only_requested_runs(spark, tmp_path):
    def backfill(size, *run_ids):
        runs_df = make_input_df(
            spark,
            "refresh_runs",
            [{"run_id": run_id, "started_at": NOW} for run_id in run_ids],
        )
        slots_df = history.backfill_slots(
            incidents(spark, *make_single_cluster_tables(size).values()),
            runs_df,
            str(tmp_path),
        )
        return sorted(slots_df.select("run_id", "incident_count").collect())

    assert backfill(4, 1, 2) == [(1, 4), (2, 4)]
    assert backfill(6, 2) == [(1, 4), (2, 6)]
    assert backfill(0, 1) == [(2, 6)]


def test_reuses_sketches_from_earlier_days(spark, target):
    def estimate(since, *reports):
        incidents_df = incidents(
            spark, reports, [analysis(row["id"]) for row in reports]
        )
        sketches_df = history.update_location_sketches(
            incidents_df, target, since.date()
        )
        return estimate_distinct_locations(sketches_df, NOW.date(), [30]).collect()

    today = NOW - DAY / 2
    assert estimate(
        NOW - 30 * DAY, report(1), report(2, 5, 5), report(3, created_at=today)
    ) == [(30, "theft", 3, 2)]
    assert estimate(
        today, report(3, created_at=today), report(4, 6, 6, created_at=today)
    ) == [(30, "theft", 4, 3)]


def test_merge_slots_skips_write_when_unchanged(spark, target):
    def merge(size):
        changes_df = history.merge_slots(
            incidents(spark, *make_single_cluster_tables(size).values()), target, NOW
        ).rows
        return changes_df.select("action", "escalated").first()

    assert [merge(size) for size in (2, 3, 3, 0)] == [
        ("insert", True),
        ("update", True),
        *[("none", False)] * 2,
    ]
    assert len(list(Path(target.path(TEMPORAL.table)).glob("*/"))) == 2
    assert target.read(TEMPORAL.table).select(
        "incident_count", "risk_level"
    ).collect() == [(3, "high")]
