"""Command-line interface. See `python -m blotter --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import refresh
from blotter.jobs.incident_store import IncidentStore
from blotter.plans import correlations, hotspots, temporal
from blotter.plans.correlations import CorrelationSettings
from blotter.queries import catalog
from blotter.queries.common import (
    RUN_TIME_VARIABLE,
    read_tables,
    get_target_folder_store,
)
from blotter.schemas import ANALYSIS_MESSAGES, REPORT_CHANGES, REPORTS, SchemaError
from blotter.session import build_session
from blotter.sources.deliveries import ExportStore
from blotter.sources.jdbc import URL_ENV_VAR
from blotter.sources.replay import read_feed
from blotter.sources.stores import open_store
from blotter.streaming.live import LiveRefresh
from blotter.streaming.refresh import StreamingRefresh
from blotter.workspace import ConfigurationError

log = logging.getLogger("blotter")

SOURCE_ENV_VAR = "BLOTTER_SOURCE"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if not options.source:
        parser.error(
            f"no source is configured: pass --source, or set {SOURCE_ENV_VAR} or {URL_ENV_VAR}"
        )
    if getattr(options, "resume", False) and not options.run_time:
        parser.error("--resume needs the --run-time of the refresh that stopped")
    if options.command == "export" and not options.target:
        parser.error("export needs the --target folder that other programs read")
    if options.command == "load" and not options.target:
        parser.error("load needs the --target folder that holds the incident store")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = {
        "spark.sql.session.timeZone": options.time_zone.key,
        **dict(options.conf),
    }
    try:
        options.handler(
            SparkSession.getActiveSession() or build_session(settings=spark_conf),
            options,
        )
    except (ConfigurationError, FileNotFoundError, SchemaError) as error:
        log.error("%s", error)
        return 2
    except refresh.RefreshError as error:
        log.exception("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    incidents = refresh.read_incidents(open_store(spark, options.source))
    refresh_fn = refresh.resume_refresh if options.resume else refresh.refresh_all
    run_time = _resolve_run_time(options)
    log.info("refreshing with --run-time %s", run_time.isoformat())
    refresh_fn(
        incidents,
        open_store(spark, options.target or options.source),
        run_time,
        _select_jobs(options),
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    incidents = refresh.read_incidents(open_store(spark, options.source))
    target = ExportStore(spark, get_target_folder_store(spark, options.target).root)
    refresh.refresh_all(
        incidents, target, _resolve_run_time(options), _select_jobs(options)
    )


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    source = open_store(spark, options.source)
    target = open_store(spark, options.target or options.source)
    job = StreamingRefresh(
        source,
        target,
        options.state,
        lambda: _resolve_run_time(options),
        _select_jobs(options),
    )
    job.start(
        read_feed(spark, options.feed, REPORTS), None if options.once else options.every
    ).awaitTermination()


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _read_inputs(spark, options)
    target = open_store(spark, options.target or options.source)
    job = LiveRefresh(
        *inputs,
        target,
        options.state,
        lambda: _resolve_run_time(options),
        _select_jobs(options),
    )
    feeds = ((options.changes, REPORT_CHANGES), (options.messages, ANALYSIS_MESSAGES))
    streams = (
        read_feed(spark, folder, schema, options.files_per_batch)
        for folder, schema in feeds
    )
    job.start(
        *streams, every=None if options.once else options.every
    ).awaitTermination()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = IncidentStore(
        spark, get_target_folder_store(spark, options.target).path("incidents")
    )
    store.load(*_read_inputs(spark, options), _resolve_run_time(options))


def _read_inputs(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    return read_tables(spark, options.source, "reports", "report_analysis")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    query: Callable[..., DataFrame] = catalog()[options.name]
    kwargs = {name: getattr(options, name) for name in ("target", "csv_folder", "redo")}
    kwargs["run_time"] = _resolve_run_time(options)
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        options.source,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )
    if options.save_to:
        open_store(spark, options.save_to).replace(options.name, result)
    else:
        result.show(truncate=40)


def _select_jobs(options: argparse.Namespace) -> list[refresh.Job]:
    settings = CorrelationSettings(
        eps=options.correlation_eps, min_samples=options.correlation_min_samples
    )
    jobs = (
        refresh.build_hotspot_job(
            options.hotspot_days, options.hotspot_eps, options.hotspot_min_samples
        ),
        refresh.build_temporal_job(options.temporal_days),
        refresh.build_correlation_job(options.correlation_days, settings),
    )
    return [job for job in jobs if not options.only or job.table in options.only]


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    """Return `--run-time`, or the current time, as a naive datetime in the reports' time zone."""
    run_time = options.run_time or datetime.now(options.time_zone)
    return (
        run_time.astimezone(options.time_zone).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    default_source = os.environ.get(SOURCE_ENV_VAR) or os.environ.get(URL_ENV_VAR)
    common_args.add_argument(
        "--source",
        default=default_source,
        help="a folder, catalog:<database> or a database URL",
    )
    common_args.add_argument(
        "--target",
        help="where tables are written; a refresh writes to its source by default",
    )
    env_run_time = os.environ.get(RUN_TIME_VARIABLE)
    common_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=env_run_time,
        help="when lookbacks end; or now",
    )
    common_args.add_argument(
        "--time-zone",
        type=ZoneInfo,
        default="UTC",
        help="the zone of weekdays and hours",
    )
    common_args.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument(
        "--only",
        nargs="+",
        choices=[job.table for job in refresh.JOBS],
        help="run just these jobs",
    )
    for name, default in {
        "--hotspot-days": hotspots.LOOKBACK_DAYS,
        "--hotspot-eps": hotspots.EPS,
        "--hotspot-min-samples": hotspots.MIN_SAMPLES,
        "--temporal-days": temporal.LOOKBACK_DAYS,
        "--correlation-days": correlations.LOOKBACK_DAYS,
        "--correlation-eps": correlations.DEFAULTS.eps,
        "--correlation-min-samples": correlations.DEFAULTS.min_samples,
    }.items():
        job_args.add_argument(
            name, type=type(default), default=default, help=f"default: {default}"
        )

    parser = argparse.ArgumentParser(
        prog="blotter", description="Incident analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries that `run` offers")

    refresh_cmd = commands.add_parser(
        "refresh",
        parents=[common_args, job_args],
        help="publish the three result tables",
    )
    refresh_cmd.add_argument(
        "--resume",
        action="store_true",
        help="skip tables that already carry the run time",
    )
    refresh_cmd.set_defaults(handler=_refresh)

    export_cmd = commands.add_parser(
        "export",
        parents=[common_args, job_args],
        help="deliver them as Parquet and JSON Lines",
    )
    export_cmd.set_defaults(handler=_run_export)

    load_cmd = commands.add_parser(
        "load",
        parents=[common_args],
        help="catch the incident store up with the source",
    )
    load_cmd.set_defaults(handler=_run_load)

    stream_args = argparse.ArgumentParser(
        add_help=False, parents=[common_args, job_args]
    )
    stream_args.add_argument(
        "--state",
        required=True,
        help="the shared folder for the checkpoint and what has arrived",
    )
    stream_args.add_argument(
        "--every", default="6 hours", help="how often to refresh; default: 6 hours"
    )
    stream_args.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )

    watch_cmd = commands.add_parser(
        "watch", parents=[stream_args], help="keep refreshing while reports arrive"
    )
    watch_cmd.add_argument(
        "--feed",
        required=True,
        help="the folder that Parquet files of reports arrive in",
    )
    watch_cmd.set_defaults(handler=_run_watch)

    live_cmd = commands.add_parser(
        "live",
        parents=[stream_args],
        help="keep refreshing the source's tables under both feeds",
    )
    live_cmd.add_argument(
        "--changes",
        required=True,
        help="the folder that Parquet files of report changes arrive in",
    )
    live_cmd.add_argument(
        "--messages",
        required=True,
        help="the folder that Parquet files of analysis messages arrive in",
    )
    live_cmd.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        help="how many files to take in at a time",
    )
    live_cmd.set_defaults(handler=_run_live)

    run_cmd = commands.add_parser("run", parents=[common_args], help="run one query")
    run_cmd.add_argument("name", choices=list(catalog()), metavar="NAME")
    run_cmd.add_argument(
        "--csv-folder",
        help="for the export loaders: read these files and not report_export_lines",
    )
    run_cmd.add_argument(
        "--redo",
        action="store_true",
        help="for the hotspot backfill: compute stored runs again",
    )
    run_cmd.add_argument(
        "--save-to",
        help="write the result there under the query's name; default: show its first rows",
    )
    run_cmd.set_defaults(handler=_run)
    return parser
