"""Long-running service that refreshes the three result tables on a schedule from incrementally updated inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs.refresh import JOBS, Job, JobReport, refresh_all
from blotter.sources.stores import Store
from blotter.streaming.clock import Clock, as_clock, create_heartbeat_stream
from blotter.streaming.inputs import IncrementalInputs, union_feed_events
from blotter.streaming.runner import start_foreach_batch


class LiveRefresh:
    """Ingests the available events from both feeds on each trigger and publishes the result tables to `target`.

    A refresh includes exactly the events received by its run time. Events with a later timestamp stay in the log until
    then, and late arrivals are included on the next trigger. `time` supplies the run time and defaults to the wall clock.
    """

    def __init__(
        self,
        reports: DataFrame,
        analysis: DataFrame,
        target: Store,
        folder: str,
        time: Clock | datetime | None = None,
        jobs: Sequence[Job] = JOBS,
    ):
        self.target = target
        self.folder = folder
        self.clock = as_clock(target.spark, time)
        self.jobs = jobs
        self.inputs = IncrementalInputs(reports, analysis, folder)

    def start(
        self, changes: DataFrame, messages: DataFrame, every: str | None = "6 hours"
    ) -> StreamingQuery:
        """Start or resume the query, refreshing immediately and then at each interval, even without new data.

        If `every` is None, stop after the first refresh. Refreshes missed during downtime are not backfilled.
        """
        self.inputs.prepare()
        return self.resume(changes, messages, every)

    def resume(
        self, changes: DataFrame, messages: DataFrame, every: str | None = "6 hours"
    ) -> StreamingQuery:
        """Like `start`, but reuse the existing snapshot without rescanning the static tables for changes."""
        events = union_feed_events(changes, messages)

        def ingest_and_refresh(_batch_df: DataFrame, _batch_id: int) -> None:
            run_time = self.clock()
            # Ingest in a separate query so that any backlog is drained in bounded batches before the refresh.
            ingest_query = start_foreach_batch(
                events, self.inputs.record, f"{self.folder}/intake"
            )
            try:
                ingest_query.awaitTermination()
            finally:
                ingest_query.stop()
            self.refresh(run_time)

        return start_foreach_batch(
            create_heartbeat_stream(self.target.spark),
            ingest_and_refresh,
            self.folder,
            every,
        )

    def refresh(self, run_time: datetime) -> list[JobReport]:
        """Publish the tables as of `run_time` from the ingested events. A job with no result leaves its table as is."""
        incidents = self.inputs.incidents(self.inputs.events(received_by=run_time))
        return refresh_all(
            incidents, self.target, run_time, self.jobs, side_by_side=True
        )
