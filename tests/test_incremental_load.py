"""Tests that each incremental load matches a full rebuild while ingesting and writing only what is needed."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from blotter.jobs.incident_store import IncidentStore, project_incidents
from blotter.queries.ingest import incremental_incident_load
from blotter.sources.tables import PartitionedTable
from tests.made_up import (
    NOW,
    analysis,
    make_input_df,
    make_single_cluster_tables,
    report,
    write_tables,
)

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
EARLIER = NOW - 3 * HOUR


@pytest.fixture
def store(spark, tmp_path):
    return IncidentStore(spark, f"{tmp_path}/incidents")


@pytest.fixture
def load(spark, store):
    """Provide a function that runs a load and checks the store against a full rebuild.

    The function returns the ingested report count and the action for each changed partition, keyed by day of January.
    """

    def load_and_verify(reports, analyses, load_time):
        input_dfs = make_input_df(spark, "reports", reports), make_input_df(
            spark, "report_analysis", analyses
        )
        partitions_df, metrics = store.load(*input_dfs, load_time)
        assert Counter(store.table.read().collect()) == Counter(
            project_incidents(*input_dfs, load_time).collect()
        )
        actions = {
            row.incident_date.day: row.action
            for row in partitions_df.collect()
            if row.action != "untouched"
        }
        return metrics["reports_taken"], actions

    return load_and_verify


def make_report_on_day(id: int, day: int, **overrides: object) -> dict:
    return report(
        id, **{"created_at": NOW.replace(day=day), "updated_at": EARLIER, **overrides}
    )


def make_initial_rows() -> tuple[list[dict], list[dict]]:
    """Build four reports on each of the first five days, and an analysis for every report but the first."""
    return [make_report_on_day(id, 1 + id // 4) for id in range(20)], [
        analysis(id, analyzed_at=EARLIER) for id in range(1, 20)
    ]


def files(store: IncidentStore) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(store.table.path).rglob("*")
        if file.is_file()
    }


def test_ingests_only_rows_newer_than_watermarks(store, load, at_any_size):
    reports, analyses = make_initial_rows()
    reports += [
        make_report_on_day(id, 1, created_at=NOW - 90 * DAY + id * HOUR / 10)
        for id in (30, 90)
    ]
    analyses += [analysis(50, analyzed_at=NOW)] * 2
    assert load(reports, analyses, NOW)[0] is None
    assert (store.marks().updated_at, store.marks().analyzed_at) == (
        EARLIER.isoformat(),
        NOW.isoformat(),
    )
    files_before = files(store)
    update_time = NOW + HOUR

    # Cover a report that arrives after its analyses, one that moves to another date partition,
    # and a first analysis that replaces a default row.
    reports[4] = make_report_on_day(4, 9, updated_at=update_time)
    reports.append(make_report_on_day(50, 8, updated_at=update_time))
    analyses.append(analysis(0, analyzed_at=update_time))
    assert load(reports, analyses, NOW + 6 * HOUR) == (
        3,
        {1: "rewritten", 2: "rewritten", 8: "created", 9: "created"},
    )
    untouched_files = {
        file: mtime
        for file, mtime in files_before.items()
        if file.parent.name[-5:] in ("01-03", "01-04", "01-05")
    }
    assert len(untouched_files) >= 3 and untouched_files.items() <= files(store).items()
    assert load(reports, analyses, NOW + DAY) == (0, {2: "dropped"})


def test_repeated_load_modifies_no_files(store, load):
    reports, analyses = make_initial_rows()
    reports += [
        make_report_on_day(30, 7, updated_at=None),
        make_report_on_day(31, 7, updated_at=NOW + 50 * DAY),
    ]
    analyses += [analysis(1), analysis(2, analyzed_at=NOW + 50 * DAY)]
    load(reports, analyses, NOW)
    files_before = files(store)
    assert load(reports, analyses, NOW) == (4, {})
    assert (
        files(store) == files_before and store.marks().updated_at == EARLIER.isoformat()
    )


def test_digests_detect_changes_older_than_watermarks(load):
    reports, analyses = make_initial_rows()
    load(reports, [*analyses, analysis(19)], NOW)
    assert load(reports, analyses, NOW) == (1, {5: "rewritten"})
    analyses = [*analyses[:-1], analysis(0, analyzed_at=EARLIER)]
    assert load(reports, analyses, NOW) == (2, {1: "rewritten", 5: "rewritten"})
    reports = [
        *reports[:4],
        *reports[5:8],
        make_report_on_day(8, 3, lat=7),
        *reports[9:],
        make_report_on_day(40, 9),
    ]
    assert load(reports, analyses, NOW) == (
        4 + 4 + 1,
        {2: "rewritten", 3: "rewritten", 9: "created"},
    )


def test_next_load_recovers_from_interrupted_load(store, load, monkeypatch):
    reports, analyses = make_initial_rows()
    load(reports, analyses, NOW)
    reports += [
        make_report_on_day(30, 1, updated_at=NOW),
        make_report_on_day(31, 2, updated_at=NOW),
    ]
    original_replace = PartitionedTable.replace

    def fail_after_partial_write(table, df, dates):
        original_replace(table, df.filter("day(incident_date) = 1"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(PartitionedTable, "replace", fail_after_partial_write)
        load(reports, analyses, NOW + HOUR)
    assert store.marks() is None
    assert load(reports, analyses, NOW + HOUR) == (None, {2: "rewritten"})


def test_source_without_watermark_columns_falls_back_to_full_comparison(spark, store):
    for count in (3, 5):
        reports_df, analyses_df = (
            make_input_df(spark, name, rows)
            for name, rows in make_single_cluster_tables(count).items()
        )
        store.load(reports_df.drop("updated_at"), analyses_df.drop("analyzed_at"), NOW)
        assert store.table.read().count() == count


def test_catch_up_never_rolls_store_back_to_earlier_load_time(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", **make_single_cluster_tables(updated_at=NOW - DAY)
    )
    first_run, second_run = (
        incremental_incident_load(spark, source, f"{tmp_path}/target").collect()
        for _ in range(2)
    )
    assert [(row.load_time.day, row.action) for row in sorted(first_run)] == [
        (30, "created"),
        (31, "rewritten"),
    ]
    assert [(row.load_time.day, row.action) for row in second_run] == [
        (31, "untouched")
    ]
