"""Shared defaults and input loaders for the entry points."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.refresh import read_incidents
from blotter.plans.correlations import correlation_input
from blotter.plans.hotspots import hotspot_input
from blotter.plans.temporal import temporal_input
from blotter.sources.stores import FolderStore, Store, open_store
from blotter.workspace import ConfigurationError, new_scratch_path

WEEK = timedelta(weeks=1)

# Environment variables that override the current time, for scheduled runs or runs against an old table snapshot.
RUN_TIME_VARIABLE = "BLOTTER_RUN_TIME"
FEED_END_VARIABLE = "BLOTTER_FEED_END_TIME"

Query = Callable[..., DataFrame]


def current_time(spark: SparkSession) -> datetime:
    """Return `BLOTTER_RUN_TIME` if set, otherwise the current time in the session time zone."""
    override = os.environ.get(RUN_TIME_VARIABLE)
    return (
        datetime.fromisoformat(override)
        if override
        else spark.sql("SELECT localtimestamp()").first()[0]
    )


def feed_end_time(spark: SparkSession) -> datetime:
    """Return the end time of the change feeds: `BLOTTER_FEED_END_TIME` if set, otherwise `current_time`."""
    override = os.environ.get(FEED_END_VARIABLE)
    return datetime.fromisoformat(override) if override else current_time(spark)


def with_default_run_time(
    clock: Callable[[SparkSession], datetime] = current_time,
) -> Callable[[Query], Query]:
    """Decorate an entry point so that a missing `run_time` defaults to `clock`, evaluated once per call."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(*args: object, **kwargs: object) -> DataFrame:
            bound_args = inspect.signature(query).bind(*args, **kwargs).arguments
            return query(
                **{
                    **bound_args,
                    "run_time": bound_args.get("run_time")
                    or clock(bound_args["spark"]),
                }
            )

        return wrapper

    return decorator


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `source`."""
    return list(map(open_store(spark, source).read, names))


def load_all_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Load all incidents from `source`, without a lookback filter."""
    return read_incidents(open_store(spark, source))


def load_refresh_incidents(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    """Load the incidents needed by any of the hotspot, temporal and correlation jobs."""
    return read_incidents(open_store(spark, source), run_time)


def load_hotspot_incidents(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    """Load the input incidents for the hotspot job."""
    return hotspot_input(load_all_incidents(spark, source), run_time)


def load_temporal_incidents(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    """Load the input incidents for the temporal job."""
    return temporal_input(load_all_incidents(spark, source), run_time)


def load_correlation_incidents(
    spark: SparkSession, source: str, run_time: datetime
) -> DataFrame:
    """Load the input incidents for the correlation job."""
    return correlation_input(load_all_incidents(spark, source), run_time)


def get_target_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store at `target`, defaulting to a new scratch folder."""
    return open_store(spark, target or new_scratch_path(spark, "tables"))


def get_target_folder_store(spark: SparkSession, target: str | None) -> FolderStore:
    """Like `get_target_store`, but require a folder, for jobs that write partitions, models or streaming checkpoints."""
    store = get_target_store(spark, target)
    if not isinstance(store, FolderStore):
        raise ConfigurationError("The target of this job must be a folder")
    return store
