"""Helpers for starting streaming jobs.

None of the jobs use a watermark. Reports can arrive weeks late or be dated months ahead, and the batch jobs count them
all, so a watermark would drop valid rows. Every sink is keyed by batch ID, which makes replays idempotent. A query's
number of state partitions is fixed by `spark.sql.shuffle.partitions` when it first starts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(Protocol):
    """A job that stores its checkpoint and tables in `folder` and receives its input streams through `start`."""

    folder: str
    start: Callable[..., StreamingQuery]


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query, triggered at the interval `every` (e.g. "6 hours") or else with `availableNow`.

    The checkpoint is stored in `folder` alongside the job's tables, since neither is usable without the other.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
