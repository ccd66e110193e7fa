"""Tests for the executor memory usage and side effects of Python UDFs."""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    BATCH_SETTING,
    map_batches,
    map_groups,
    map_texts,
    release_memory,
)

MB = 2**20
NUM_TEXTS = 2_000


@pytest.fixture
def long_texts(spark) -> DataFrame:
    """Return 20 MB of text in a single partition, in a new session that has not run any UDF."""
    return (
        spark.newSession()
        .range(NUM_TEXTS, numPartitions=1)
        .selectExpr("rpad(string(id), 10000, 'x') AS text")
    )


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_fragmented_free_memory_to_os():
    blocks = [bytearray(b"x") * 50_000 for _ in range(2_000)]
    blocks = blocks[::20]
    rss_before = resident_bytes()
    release_memory()
    assert rss_before - resident_bytes() > 64 * MB


def test_arrow_batch_size_is_bounded_for_long_texts(long_texts):
    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"held": pa.repeat(batch.nbytes, len(batch))})
            for batch in batches
        )

    batch_bytes = map_texts(
        long_texts,
        lambda texts: pa.repeat(texts.get_total_buffer_size(), len(texts)),
        "bigint",
    )
    for sizes in (
        long_texts.select(batch_bytes.alias("held")),
        map_batches(long_texts, measure_batches, "held bigint"),
    ):
        row_count, max_bytes = sizes.select(F.count("*"), F.max("held")).first()
        assert row_count == NUM_TEXTS and max_bytes <= 4 * MB


def test_group_larger_than_batch_is_not_split(long_texts):
    with_length = long_texts.withColumn("length", F.length("text"))
    counts = map_groups(
        with_length,
        "length",
        lambda group: pa.table({"texts": [len(group)]}),
        "texts bigint",
    )
    assert counts.collect() == [(NUM_TEXTS,)]


def test_preserves_configured_session_batch_limit(long_texts):
    long_texts.sparkSession.conf.set(BATCH_SETTING, "32m")
    map_texts(long_texts, lambda texts: texts, "string")
    assert long_texts.sparkSession.conf.get(BATCH_SETTING) == "32m"
