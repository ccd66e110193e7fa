"""Collect input and shuffle metrics for the Spark jobs run by a test."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Metrics summed over all stages, populated only after the `with` block exits."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    read_rows: int = 0


@contextmanager
def workload(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Collect metrics for the Spark jobs run inside the `with` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = list(
        map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    )
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.shuffled_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    metrics.read_rows = sum(attempt.inputRecords() for attempt in attempts)
