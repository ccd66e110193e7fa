"""Tests for the initial change feed merge, which copies the source reports to the target."""

from __future__ import annotations

import random

import pytest

from blotter.jobs import ingest
from blotter.sources.stores import FolderStore
from blotter.sources.tables import RangePartitionedTable
from tests.made_up import change, make_input_df, report, write_tables
from tests.workload import workload


@pytest.mark.parametrize("in_order", [True, False])
def test_reports_are_shuffled_only_when_unsorted(
    spark, tmp_path, monkeypatch, in_order
):
    monkeypatch.setattr(RangePartitionedTable, "rows_per_file", 400)
    nearly_sorted_ids = sorted(
        range(4_000), key=lambda id: id + 1_500 * (id % 100 == 99)
    )
    ids = (
        nearly_sorted_ids
        if in_order
        else random.Random(0).sample(nearly_sorted_ids, len(nearly_sorted_ids))
    )
    reports_df = FolderStore(
        spark, write_tables(tmp_path / "source", reports=list(map(report, ids)))
    ).read("reports")
    target = FolderStore(spark, f"{tmp_path}/target")
    table = RangePartitionedTable(spark, target.path("reports"))

    feed = [change(1, 7, lat=9), change(2, 8, change_type="delete"), change(3, 4_000)]
    with workload(spark) as metrics:
        ingest.merge_changes(
            reports_df, make_input_df(spark, "report_changes", feed), target
        )
    assert (metrics.shuffled_rows < len(ids) / 10) == in_order
    stored_rows = sorted(table.read().select("id", "latitude").collect())
    assert stored_rows == [(id, 9 if id == 7 else 1) for id in range(4_001) if id != 8]

    contiguous_changes = [change(id, id, lat=5) for id in range(2_100, 2_150)]
    ingest.merge_changes(
        reports_df, make_input_df(spark, "report_changes", contiguous_changes), target
    )
    assert 1 <= len(table.superseded()) <= 2 and table.read().filter(
        "latitude = 5"
    ).count() == len(contiguous_changes)
