"""Tests for how a stored table is split into micro-batches when replayed as a stream."""

from __future__ import annotations

import pytest

from blotter.sources.replay import replay_as_stream
from blotter.streaming.runner import start_foreach_batch


@pytest.mark.parametrize(("files", "expected"), [(4, [10] * 4), (8, [30, 30, 20])])
def test_remainder_files_do_not_add_extra_batch(spark, tmp_path, files, expected):
    stream_df = replay_as_stream(
        spark.range(10 * files, numPartitions=files),
        f"{tmp_path}/feed",
        {"id": "bigint"},
    )
    batch_sizes = []
    start_foreach_batch(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path),
    ).awaitTermination()
    assert batch_sizes == expected
