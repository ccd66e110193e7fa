"""Tests for sliding windows aggregated from persisted panes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.plans.incidents import CELL, with_cell
from blotter.schemas import create_local_df
from blotter.sources.replay import replay_as_stream
from blotter.streaming.cells import CellWindows

FEED_SCHEMA = {
    "id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "created_at": "timestamp_ntz",
    "report_status": "string",
}


@pytest.mark.parametrize(
    ("length", "slide"), [("24 hours", "6 hours"), ("10 hours", "4 hours")]
)
def test_streaming_windows_match_batch_without_stateful_operators(
    spark, tmp_path, monkeypatch, length, slide
):
    monkeypatch.setattr(CellWindows, "compact_every", 2)
    rng = random.Random(0)
    offsets = [
        timedelta(hours=rng.randint(-150, 150), microseconds=-rng.randrange(2))
        for _ in range(200)
    ]
    rows = [
        (i, float(i % 3), 0.0, datetime(1970, 1, 1) + offset, "complete")
        for i, offset in enumerate(offsets)
    ]
    reports_df = create_local_df(spark, FEED_SCHEMA, rows)
    job = CellWindows(spark, f"{tmp_path}/job", length, slide)
    query = job.start(
        replay_as_stream(reports_df.coalesce(1), f"{tmp_path}/feed", FEED_SCHEMA)
    )
    query.awaitTermination()

    windows = with_cell(reports_df).groupBy(
        F.window("created_at", length, slide), *CELL
    )
    high_volume_df = windows.agg(
        F.count("*").alias("reports"), F.max("created_at").alias("last_at")
    ).filter("reports >= 5")
    expected = high_volume_df.select(
        "window.start", *CELL, "reports", "last_at"
    ).collect()
    assert expected and sorted(job.result().collect()) == sorted(expected)
    assert len(query.recentProgress) >= 3 and not any(
        progress.stateOperators for progress in query.recentProgress
    )
