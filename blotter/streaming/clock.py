"""Processing-time utilities: heartbeat streams that trigger empty batches, and a journal of batch run times."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_metadata, write_note

Clock = Callable[[], datetime]


def as_clock(spark: SparkSession, time: Clock | datetime | None) -> Clock:
    """Convert `time` to a clock. A datetime gives a fixed clock; None gives wall-clock time in the session time zone."""
    if time is None:
        return lambda: spark.sql("SELECT localtimestamp()").first()[0]
    return time if callable(time) else lambda: time


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create an empty stream whose offset advances on every trigger, or once in an `availableNow` run.

    The offset does not advance while the job is stopped, so missed triggers are not backfilled.
    """
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .filter(F.lit(False))
        .select()
    )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger without adding rows. Spark otherwise skips triggers with no input."""
    return stream.unionByName(
        create_heartbeat_stream(stream.sparkSession), allowMissingColumns=True
    )


class BatchContext(NamedTuple):
    """Metadata for one micro-batch of a stateful job."""

    batch_id: int
    run_time: datetime
    built_at: int
    """ID of the latest batch, up to and including this one, that rebuilds the state from scratch."""
    previous: BatchContext | None = None

    @property
    def is_afresh(self) -> bool:
        """Whether this batch rebuilds the state from scratch."""
        return self.built_at == self.batch_id


class BatchJournal:
    """Persists each batch's run time before the batch writes any output, so that replays are deterministic.

    State is updated incrementally as the clock advances. It is rebuilt if the clock moves backwards or if the
    *signature* of the static tables and settings it depends on changes.
    """

    def __init__(self, spark: SparkSession, folder: str, time: Clock | datetime | None):
        self.spark = spark
        self.clock = as_clock(spark, time)
        self._note = f"{folder}/_journal.json"

    def step(self, batch_id: int, signature: object) -> BatchContext:
        """Get or create the context for a batch. Repeated calls for the same batch return the same context."""
        entries = read_metadata(self.spark, self._note) or []
        last_entry = entries[-1] if entries else None
        if last_entry and last_entry["batch_id"] > batch_id:
            raise RuntimeError(
                f"{self._note} is already past batch {batch_id}, so it belongs to another checkpoint"
            )
        if not last_entry or last_entry["batch_id"] < batch_id:
            run_time = self.clock()
            can_reuse_state = (
                last_entry
                and last_entry["basis"] == repr(signature)
                and datetime.fromisoformat(last_entry["run_time"]) <= run_time
            )
            entry = {
                "batch_id": batch_id,
                "run_time": run_time.isoformat(),
                "basis": repr(signature),
            }
            entries = [
                *entries[-1:],
                {
                    **entry,
                    "built_at": last_entry["built_at"] if can_reuse_state else batch_id,
                },
            ]
            write_note(self.spark, self._note, entries)
        context = None
        for entry in entries:
            context = BatchContext(
                entry["batch_id"],
                datetime.fromisoformat(entry["run_time"]),
                entry["built_at"],
                context,
            )
        return context
