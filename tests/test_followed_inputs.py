"""Tests for the read cost and edge cases of applying change feeds to the input tables. All rows are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from blotter.jobs import bucketed_inputs
from blotter.queries.streams import live_refresh
from blotter.sources.buckets import KeyLookup
from blotter.streaming.inputs import IncrementalInputs, union_feed_events
from blotter.streaming.live import LiveRefresh
from tests.made_up import (
    NOW,
    analysis,
    change,
    make_input_df,
    message,
    make_single_cluster_tables,
    report,
    write_tables,
)
from tests.workload import workload

NUM_REPORTS = 3_000
FRAUD_PAYLOAD = '{"category": "fraud", "severity": 2}'


def make_incremental_inputs(
    spark, state_dir, reports, analyses, changes, messages
) -> IncrementalInputs:
    inputs = IncrementalInputs(
        make_input_df(spark, "reports", reports),
        make_input_df(spark, "report_analysis", analyses),
        str(state_dir),
    )
    inputs.prepare()
    inputs.record(
        union_feed_events(
            make_input_df(spark, "report_changes", changes),
            make_input_df(spark, "analysis_messages", messages),
        ),
        0,
    )
    return inputs


def test_stored_reports_are_scanned_once_without_shuffle(
    spark, tmp_path, at_any_size, monkeypatch
):
    monkeypatch.setattr("blotter.sources.buckets.LISTED_KEYS", 0)
    ids = range(NUM_REPORTS)
    feeds = ([change(1, 1)], [message(1, FRAUD_PAYLOAD, report_id=2)])
    inputs = make_incremental_inputs(
        spark, tmp_path, map(report, ids), map(analysis, ids), *feeds
    )
    with workload(spark) as metrics:
        assert len(inputs.incidents(inputs.events()).collect()) == NUM_REPORTS + 1
    assert metrics.read_rows < 3.1 * NUM_REPORTS and metrics.shuffled_rows < 20


def test_handles_duplicates_nulls_and_empty_feeds(spark, tmp_path, at_any_size):
    inputs = make_incremental_inputs(
        spark,
        tmp_path,
        reports=[
            *map(report, (1, 1, 2, 2, 3, 4, None)),
            report(5, report_status="pending"),
        ],
        analyses=[*map(analysis, (1, 2, 2, 4, 5, None)), analysis(6, None)],
        changes=[change(id, id, 7) for id in (2, 2, 5, 6)]
        + [change(4, 4, change_type="delete"), change(9, None, 8)],
        messages=[
            message(id or 0, FRAUD_PAYLOAD, report_id=id)
            for id in (1, 1, 2, 3, 4, 99, None)
        ]
        + [message(7, None)],
    )

    def collect_incidents(events_df) -> Counter:
        return Counter(
            inputs.incidents(events_df)
            .select("report_id", "latitude", "category", "incident_count")
            .collect()
        )

    unchanged_rows = [(1, 1, "theft", 1), (1, 1, "theft", 1), (None, 1, "other", 1)]
    newly_analyzed_rows = [(1, 1, "fraud", 1), (1, 1, "fraud", 1), (3, 1, "fraud", 1)]
    upserted_rows = [
        (2, 7, "theft", 2),
        (2, 7, "fraud", 1),
        (5, 7, "theft", 1),
        (6, 7, "other", 1),
        (None, 8, "other", 1),
    ]
    superseded_rows = [
        (2, 1, "theft", 2),
        (2, 1, "theft", 2),
        (3, 1, "other", 1),
        (4, 1, "theft", 1),
    ]
    assert collect_incidents(inputs.events()) == Counter(
        unchanged_rows + newly_analyzed_rows + upserted_rows
    )
    assert collect_incidents(
        inputs.events(received_by=NOW - timedelta(days=1))
    ) == Counter(unchanged_rows + superseded_rows)


def test_live_refresh_fingerprints_static_tables_once_per_call(
    spark, tmp_path, monkeypatch
):
    fingerprint_calls = []
    refresh_calls = []
    original_fingerprint = bucketed_inputs.fingerprint
    monkeypatch.setattr(
        bucketed_inputs,
        "fingerprint",
        lambda df: fingerprint_calls.append(df) or original_fingerprint(df),
    )
    monkeypatch.setattr(
        LiveRefresh, "refresh", lambda _, run_time: refresh_calls.append(run_time)
    )
    source = write_tables(tmp_path / "source", **make_single_cluster_tables())
    for call_count in (1, 2):
        live_refresh(spark, source, f"{tmp_path}/target")
        assert (len(fingerprint_calls), len(refresh_calls)) == (
            2 * call_count,
            3 * call_count,
        )


def test_states_before_and_after_batch_share_one_event_log_scan(
    spark, tmp_path, at_any_size
):
    changes = [change(id, id, 7) for id in range(2, NUM_REPORTS)] + [change(0, None)]
    reports = map(report, (0, 0, 1, 1, None))
    first_message = message(1, FRAUD_PAYLOAD, report_id=2)
    inputs = make_incremental_inputs(
        spark,
        tmp_path,
        reports,
        [analysis(1), analysis(None)],
        changes,
        [first_message],
    )
    changes = [
        change(1, 2, 9),
        change(NUM_REPORTS, 1, 8),
        change(NUM_REPORTS, 1, 8),
        change(NUM_REPORTS + 1, None),
    ]
    messages = [
        first_message,
        message(2, FRAUD_PAYLOAD, report_id=0),
        message(3, None, report_id=1),
    ]
    batch_df = union_feed_events(
        make_input_df(spark, "report_changes", changes),
        make_input_df(spark, "analysis_messages", messages),
    )
    key_lookup = KeyLookup(batch_df.select("report_id"))
    with workload(spark) as metrics:
        states = inputs.incidents_of(key_lookup, inputs.events(), batch_df)
        columns = ("report_id", "latitude", "category", "incident_count")
        before, after = (
            sorted(state_df.select(*columns).collect()) for state_df in states
        )
    assert before == [(0, 1, "other", 1)] * 2 + [(1, 1, "theft", 1)] * 2 + [
        (2, 7, "fraud", 1)
    ]
    assert after == [(0, 1, "fraud", 1)] * 2 + [(1, 8, "theft", 1), (2, 7, "fraud", 1)]
    assert metrics.read_rows < 1.1 * NUM_REPORTS
