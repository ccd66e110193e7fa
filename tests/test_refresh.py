from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from blotter import cli
from blotter.jobs.refresh import (
    HOTSPOTS,
    JOBS,
    TEMPORAL,
    RefreshError,
    refresh_all,
    resume_refresh,
    get_table_state,
)
from blotter.queries.common import RUN_TIME_VARIABLE
from blotter.sources.jdbc import URL_ENV_VAR
from blotter.sources.stores import FolderStore
from tests.limits import settings
from tests.made_up import (
    NOW,
    analysis,
    make_arrow_table,
    change,
    incidents,
    make_single_cluster_tables,
    report,
    write_tables,
)

LATER = NOW + timedelta(hours=6)


@pytest.fixture
def target(spark, tmp_path):
    return FolderStore(spark, f"{tmp_path}/results")


@pytest.fixture
def series(spark):
    return incidents(spark, *make_single_cluster_tables().values())


def test_jobs_report_counts_and_skip_overwrite_without_result(series, target, caplog):
    with caplog.at_level(logging.INFO, "blotter"):
        assert refresh_all(series, target, NOW) == [
            (job.table, 12, 1, 12) for job in JOBS
        ]
    assert "hotspot_analysis: loaded 12 incidents, saved 1 rows" in caplog.text
    assert [target.read(job.table).dtypes for job in JOBS] == [
        list(job.schema.items()) for job in JOBS
    ]

    much_later = NOW + timedelta(days=70)
    assert [job.saved for job in refresh_all(series, target, much_later)] == [0, 1, 0]
    assert [get_table_state(target, job) for job in JOBS] == [
        (1, 12, NOW),
        (1, 12, much_later),
        (1, 12, NOW),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_job_and_leaves_table_unchanged(
    spark, series, target, ansi
):
    refresh_all(series, target, NOW, [TEMPORAL])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        RefreshError
    ) as exc_info:
        refresh_all(
            incidents(spark, [report(1)], [analysis(1, severity=1000)]),
            target,
            LATER,
            [TEMPORAL],
        )
    assert "avg_severity overflows decimal(5,2)" in str(exc_info.value.__cause__)
    assert get_table_state(target, TEMPORAL) == (1, 12, NOW)


def test_cli_resume_requires_run_time(monkeypatch, capsys):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    with pytest.raises(SystemExit):
        cli.main(["refresh", "--source", "anywhere", "--resume"])
    assert "--resume needs the --run-time" in capsys.readouterr().err


def test_cli_redo_flag_reruns_backfill(tmp_path, target):
    def run_backfill(size, *options):
        path_args = [
            "--source",
            write_tables(tmp_path / f"{size}", **make_single_cluster_tables(size)),
            "--target",
            target.root,
        ]
        assert cli.main(["run", "hotspot_backfill", *path_args, *options]) == 0
        return {row.incident_count for row in target.read("hotspot_history").collect()}

    assert [run_backfill(5), run_backfill(7, "--redo")] == [{5}, {7}]


def test_cli_requires_source(monkeypatch, capsys):
    for env_var in (cli.SOURCE_ENV_VAR, URL_ENV_VAR):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["refresh"])
    assert (
        exc_info.value.code == 2
        and "no source is configured" in capsys.readouterr().err
    )


def test_cli_refreshes_selected_jobs_and_defaults_target_to_source(
    spark, tmp_path, monkeypatch
):
    store = FolderStore(spark, write_tables(tmp_path, **make_single_cluster_tables(3)))
    monkeypatch.setenv(cli.SOURCE_ENV_VAR, store.root)
    job_args = ["--only", HOTSPOTS.table, "--hotspot-min-samples", "3"]
    assert cli.main(["refresh", "--run-time", "2024-01-31", *job_args]) == 0
    assert [get_table_state(store, job).row_count for job in JOBS] == [1, 0, 0]


def test_cli_exits_nonzero_when_job_fails(spark, tmp_path):
    source = write_tables(
        tmp_path, reports=[report(1)], report_analysis=[analysis(1, severity=1000)]
    )
    assert (
        cli.main(
            [
                "refresh",
                "--source",
                source,
                "--run-time",
                "2024-01-31",
                "--only",
                TEMPORAL.table,
            ]
        )
        == 1
    )


def test_cli_logs_missing_table_name(spark, tmp_path, caplog):
    assert cli.main(["refresh", "--source", str(tmp_path)]) == 2
    assert "There is no table reports" in caplog.text


def test_cli_converts_tz_aware_run_time_to_report_time_zone(spark, tmp_path):
    store = FolderStore(spark, write_tables(tmp_path, **make_single_cluster_tables()))
    time_args = ["--run-time", "2024-01-31T03:00Z", "--time-zone", "Etc/GMT-3"]
    assert (
        cli.main(
            ["refresh", "--source", store.root, "--only", TEMPORAL.table, *time_args]
        )
        == 0
    )
    assert get_table_state(store, TEMPORAL).last_updated == LATER


def test_cli_lists_runs_and_saves_queries(tmp_path, target, capsys):
    assert (
        cli.main(["list"]) == 0
        and "temporal_rollup: Dashboard totals" in capsys.readouterr().out
    )
    path_args = [
        "--source",
        write_tables(tmp_path, **make_single_cluster_tables()),
        "--save-to",
        target.root,
    ]
    assert (
        cli.main(["run", "temporal_rollup", "--run-time", "2024-01-31", *path_args])
        == 0
    )
    assert target.read("temporal_rollup").count() == 8


def test_cli_watch_consumes_report_feed(tmp_path, target):
    tables = make_single_cluster_tables()
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table("reports", tables["reports"]), feed_dir / "first.parquet"
    )
    source = write_tables(
        tmp_path / "source", report_analysis=tables["report_analysis"]
    )
    path_args = [
        "--source",
        source,
        "--target",
        target.root,
        "--feed",
        str(feed_dir),
        "--state",
        f"{tmp_path}/state",
    ]
    assert (
        cli.main(
            [
                "watch",
                "--once",
                "--run-time",
                "2024-01-31",
                *path_args,
                "--only",
                TEMPORAL.table,
            ]
        )
        == 0
    )
    assert get_table_state(target, TEMPORAL) == (1, 12, NOW)


def test_cli_live_consumes_change_and_message_feeds(tmp_path, target):
    source = write_tables(tmp_path / "source", **make_single_cluster_tables())
    feed_args = []
    for option in ("changes", "messages"):
        (tmp_path / option).mkdir()
        feed_args += [f"--{option}", str(tmp_path / option)]
    pq.write_table(
        make_arrow_table("report_changes", [change(1, 1, change_type="delete")]),
        tmp_path / "changes/1.parquet",
    )
    path_args = [
        "--source",
        source,
        "--target",
        target.root,
        *feed_args,
        "--state",
        f"{tmp_path}/state",
    ]
    assert (
        cli.main(
            [
                "live",
                "--once",
                "--run-time",
                "2024-01-31",
                *path_args,
                "--only",
                TEMPORAL.table,
            ]
        )
        == 0
    )
    assert get_table_state(target, TEMPORAL) == (1, 11, NOW)


def test_cli_loads_incident_store(tmp_path, target):
    source = write_tables(tmp_path / "source", **make_single_cluster_tables())
    assert (
        cli.main(
            [
                "load",
                "--source",
                source,
                "--target",
                target.root,
                "--run-time",
                "2024-01-31",
            ]
        )
        == 0
    )
    assert target.read("incidents").count() == 12
