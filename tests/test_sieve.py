"""Tests for sparse joins, which avoid shuffling unmatched rows."""

from __future__ import annotations

import pytest

from blotter.jobs import ingest
from blotter.operators.sieve import sparse_join
from blotter.schemas import create_local_df
from blotter.sources.stores import FolderStore
from tests.made_up import make_input_df, report
from tests.workload import workload


@pytest.mark.parametrize(
    ("how", "words"), [("inner", 1_000), ("left", 1_000), ("left", 1)]
)
def test_sparse_join_matches_regular_join_even_with_saturated_filter(
    spark, as_if_large, monkeypatch, how, words
):
    monkeypatch.setattr("blotter.operators.sieve.MOST_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 400 - 9, 7) AS key", "id AS own")
    lookup_df = spark.range(90).selectExpr(
        "nullif(int(id % 70 * 7), 14) AS key", "id AS other"
    )
    actual_df = sparse_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_upsert_of_export_too_large_to_broadcast_shuffles_unmatched_reports_once(
    spark, as_if_large, tmp_path
):
    reports_df = make_input_df(
        spark, "reports", [report(report_id) for report_id in range(5_000)]
    )
    lines = [
        (report_id, "a.csv", f"{report_id},1,2,,complete,2030-01-01 00:00:00")
        for report_id in range(4_990, 5_010)
    ]
    lines = create_local_df(
        spark,
        {"line_id": "bigint", "file_name": "string", "line_text": "string"},
        lines,
    )
    with workload(spark) as metrics:
        upserted_df = ingest.upsert_export(
            reports_df, lines, FolderStore(spark, str(tmp_path))
        ).rows
        action_counts = dict(upserted_df.groupBy("action").count().collect())
    assert (
        action_counts == {"kept": 4_990, "updated": 10, "inserted": 10}
        and metrics.shuffled_rows < 6_000
    )
