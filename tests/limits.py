"""Context managers that temporarily override Spark settings and size thresholds in tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values and restore the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def lowered_limits(spark: SparkSession, edges_per_task: int = 150) -> Iterator[None]:
    """Force large-scale code paths: over-capacity boxes, hot keys, partitioned sorts, many passes and no broadcasts."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        },
    ):
        patch.setattr("blotter.workspace.BROADCAST_BYTES", 0)
        patch.setattr("blotter.operators.boxes.BOX_CAPACITY", 6)
        patch.setattr("blotter.operators.cell_graph.IMMEDIATE_COMPARISONS", 0)
        patch.setattr("blotter.operators.components.EDGES_PER_TASK", edges_per_task)
        patch.setattr("blotter.operators.nearest.BLOCK_POINTS", 32)
        patch.setattr("blotter.operators.nearest.BROADCAST_ROWS", 16)
        patch.setattr("blotter.operators.ordering.ROWS_IN_ONE_SLICE", 2)
        patch.setattr("blotter.operators.skew.HOT_KEY_ROWS", 40)
        patch.setattr("blotter.operators.tiles.TILE_ROWS", 10)
        patch.setattr("blotter.sources.buckets.LISTED_KEYS", 0)
        yield
