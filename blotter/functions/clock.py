"""Time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, column

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def timestamp(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal. A plain `lit` would apply the Python process's time zone."""
    if moment.tzinfo:
        raise ValueError(
            f"Give {moment} without a zone, on the clock that the reports' times are on"
        )
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return `duration` as an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(time) - 1


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(time)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return F.floor(_exact_seconds(start, end)).cast("bigint")


def time_span_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods from `start` to `end`. `datediff` would count date boundaries."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the microseconds since the epoch, in wall-clock time."""
    return (_exact_seconds(timestamp(EPOCH), time) * 1_000_000).cast("bigint")


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of `duration` that contains `time`."""
    return F.floor(seconds_between(timestamp(EPOCH), time) / duration.total_seconds())


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18,6)")
