"""Sessionization: group events into sessions separated by more than a given inactivity gap.

Events in the same gap-sized time bucket always share a session, so they are pre-aggregated into a *span* before the
shuffle. The number of rows per key is then bounded by the time range, regardless of how many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.clock import period_index


def aggregate_event_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key and `period` with `first_at`, `last_at`, `event_count` and any extra aggregates."""
    return events.groupBy(*keys, period_index(time_col, gap).alias("period")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("event_count"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add a `session` number per key. Spans may overlap, so the input can include previously merged sessions."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("first_at") - max_previous_end <= F.lit(gap), 0
    ).otherwise(1)
    return spans.withColumn("session", is_new_session).withColumn(
        "session", F.sum("session").over(window)
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge the spans into one row per session."""
    sessions = with_session(spans, keys, gap).groupBy(*keys, "session")
    return sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
    ).drop("session")
