"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from blotter.jobs.incident_store import IncidentStore
from blotter.plans.incidents import filter_lookback
from blotter.plans.temporal import weekly_slot_stats
from blotter.queries import catalog
from blotter.queries.common import load_hotspot_incidents, load_temporal_incidents
from blotter.sources.stores import FolderStore
from blotter.streaming.refresh import StreamingRefresh
from tests.made_up import NOW, make_input_df, report


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, source, plan_of, monkeypatch):
    """Return a function that collects a query's final plan and the plans of all its intermediate checkpoints."""
    df_class, plans = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    return lambda name: "\n".join([plan_of(catalog()[name](spark, source)), *plans])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source, plan_of):
    plan = plan_of(load_hotspot_incidents(spark, source, NOW))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    for expected in (
        "GreaterThan(created_at,2024-01-01T00:00)",
        "In(report_status",
        "IsNotNull(latitude)",
    ):
        assert expected in pushed_filters
    assert not re.search("description|updated_at|analyzed_at", plan)


def test_temporal_job_uses_one_inner_join_and_one_shuffle_with_partial_aggregation(
    spark, source, plan_of
):
    plan = plan_of(weekly_slot_stats(load_temporal_incidents(spark, source, NOW)))
    assert re.findall(r"Join type: (\w+)", plan) == ["Inner"]
    assert (
        plan.count("hashpartitioning") == 1
        and "partial_sum" in plan
        and "latitude" not in plan
    )


@pytest.mark.parametrize("name", ["hotspot_members", "core_points", "k_distance"])
def test_distance_queries_use_only_equi_joins_and_no_row_at_a_time_udfs(
    all_plans_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", all_plans_of(name)
    )


@pytest.mark.parametrize("name", ["neighbor_pairs", "map_sample"])
def test_top_k_limit_is_applied_before_shuffle(all_plans_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", all_plans_of(name))


def test_lookback_prunes_incident_store_date_partitions(spark, tmp_path, plan_of):
    store = IncidentStore(spark, str(tmp_path))
    store.rebuild(
        make_input_df(spark, "reports", [report(1)]),
        make_input_df(spark, "report_analysis", []),
        NOW,
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-01",
        plan_of(filter_lookback(store.tallies(), 30, NOW)),
    )


def test_streaming_refresh_prunes_month_partitions_in_every_full_row_scan(
    spark, tmp_path, plan_of
):
    store = FolderStore(spark, str(tmp_path))
    job = StreamingRefresh(store, store, str(tmp_path), lambda: NOW)
    for batch_id in range(3):
        job.arrived.upsert(
            make_input_df(spark, "reports", [report(batch_id)]).selectExpr(
                "*", "202401 AS month"
            ),
            batch_id,
        )
    plan = plan_of(job.recent_reports(NOW))
    wide_scans = [
        node for node in plan.split("\n\n") if re.search("ReadSchema: .*latitude", node)
    ]
    assert len(wide_scans) == 3 and all(
        re.search(r"PartitionFilters: .*>= 202311", scan) for scan in wide_scans
    )
    assert "LeftAnti" in plan
