"""Tests for the rollup by weekday, hour and category."""

from __future__ import annotations

import re

from blotter.plans.incidents import AGGREGATE_COLUMNS
from blotter.plans.temporal_views import rollup_slots
from blotter.schemas import create_local_df
from tests.made_up import NOW


def test_rollup_counts_distinct_reports_without_grouping_by_report_id(spark, capsys):
    schema = {
        "report_id": "bigint",
        "category": "string",
        "created_at": "timestamp_ntz",
        **dict.fromkeys(AGGREGATE_COLUMNS, "int"),
    }
    analyses = [(1, "theft"), (1, "fraud"), (1, "theft"), (2, "theft")]
    rollup_df = rollup_slots(
        create_local_df(
            spark, schema, [(*analysis, NOW, 1, 2, 2) for analysis in analyses]
        )
    )
    rows = rollup_df.collect()
    assert len(rows) == 12
    counts = {(row.category, row.incident_count, row.report_count) for row in rows}
    assert counts == {("theft", 3, 2), ("fraud", 1, 1), (None, 4, 2)}
    rollup_df.explain("formatted")
    assert not re.search(r"Keys \[\d+\]: .*report_id", capsys.readouterr().out)
