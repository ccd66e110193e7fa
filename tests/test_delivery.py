"""Tests for file exports and the public release of aggregated counts."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter import cli
from blotter.jobs.refresh import JOBS, RefreshError
from blotter.jobs.release import DisclosureError, publish_release
from blotter.plans.release import generalize_counts, daily_counts
from blotter.queries.delivery import export_results
from blotter.sources.stores import open_store
from tests.made_up import (
    NOW,
    MICROSECOND,
    analysis,
    make_input_df,
    report,
    write_tables,
)

ONE_RUN = [timedelta()]


def read_exports_without_spark(table_dir: Path) -> tuple[list[dict], list[dict]]:
    """Return an exported table's Parquet and JSON rows, read without Spark or blotter."""
    files = json.loads((table_dir / "current.json").read_text())["files"]
    lines = [
        line
        for file in files["json"]
        for line in (table_dir / file).read_bytes().splitlines()
    ]
    json_rows = [json.loads(line, parse_float=Decimal) for line in lines]
    return (
        [
            row
            for file in files["parquet"]
            for row in pq.read_table(table_dir / file).to_pylist()
        ],
        [
            row | {"last_updated": datetime.fromisoformat(row["last_updated"])}
            for row in json_rows
        ],
    )


def test_parquet_and_json_exports_preserve_columns_and_values(spark, tmp_path):
    categories = {"", "null", " Theft ", "é", "é", 'two\n"lines"'}
    reports = [report(id, 0.00000001, -179.99999999) for id in range(5)]
    analyses = [analysis(id, category) for id in range(5) for category in categories]
    source = write_tables(tmp_path / "in", reports=reports, report_analysis=analyses)
    path_args = ["--source", source, "--target", str(tmp_path)]
    assert (
        cli.main(["export", *path_args, "--run-time", (NOW + MICROSECOND).isoformat()])
        == 0
    )

    for job in JOBS:
        parquet_rows, json_rows = read_exports_without_spark(tmp_path / job.table)
        assert (
            parquet_rows == json_rows
            and list(json_rows[0]) == list(job.schema)
            and json_rows[0]["last_updated"] == NOW + MICROSECOND
        )
    assert {(row["category"], row["center_lat"]) for row in json_rows} == {
        (name, Decimal("1e-8")) for name in categories
    }


@pytest.fixture
def daily(spark):
    """Return daily counts with five reports per generalization level, plus four in a month with no other reports."""
    sunday = datetime(2024, 1, 28)
    latitudes_and_times = [
        *[(-0.001, sunday)] * 5,
        *((-0.001, sunday + timedelta(days=day)) for day in range(2, 7)),
        *((-0.01 * step, sunday) for step in range(2, 7)),
        *((-0.1 * step, sunday) for step in range(2, 7)),
        *[(-0.95, sunday + timedelta(days=4))] * 4,
    ]
    reports = [
        report(id, lat, 2, created_at=time)
        for id, (lat, time) in enumerate(latitudes_and_times)
    ]
    return daily_counts(
        make_input_df(spark, "reports", reports),
        make_input_df(spark, "report_analysis", [analysis(23, None)] * 9),
    )


def test_each_level_releases_only_reports_suppressed_at_finer_levels(
    spark, tmp_path, daily
):
    released_df, metrics = publish_release(
        generalize_counts(daily), open_store(spark, tmp_path)
    )
    assert sorted(map(tuple, released_df.collect())) == [
        (level, Decimal(south), 2, date(2024, 1, day), "other", 5)
        for level, south, day in (
            (1, "-0.01", 28),
            (2, "-0.01", 28),
            (3, "-0.1", 28),
            (4, "-1", 1),
        )
    ]
    assert metrics == {
        "level_1": 5,
        "level_2": 5,
        "level_3": 5,
        "level_4": 5,
        "withheld": 4,
    }


def test_rejects_release_with_group_below_minimum_size(spark, tmp_path, daily):
    with pytest.raises(DisclosureError):
        publish_release(
            generalize_counts(daily, min_reports=4), open_store(spark, tmp_path)
        )
    assert not any(tmp_path.iterdir())
