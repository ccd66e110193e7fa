"""Test that bucketed inputs return the same rows as unbucketed inputs without being shuffled."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from blotter.jobs.bucketed_inputs import BucketedInputs
from blotter.plans.incidents import enrich_reports
from blotter.sources.buckets import BucketSpec, KeyLookup, read_bucketed, write_bucketed
from tests.made_up import analysis, make_input_df, make_edge_case_tables, report


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_exchange_and_matches_unbucketed_join(spark, tmp_path):
    tables = make_edge_case_tables(seed=2, size=300)
    reports_df, analyses_df = (
        make_input_df(spark, name, tables[name])
        for name in ("reports", "report_analysis")
    )
    BucketedInputs(spark, str(tmp_path), rows_per_bucket=40).sync(
        reports_df, analyses_df
    )
    inputs = BucketedInputs(spark.newSession(), str(tmp_path))
    plan = get_executed_plan(inputs.incidents())
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan
        and plan.count("Bucketed: true") == 2
    )

    def count_incidents(aggregated_df: DataFrame) -> Counter:
        exploded_df = aggregated_df.selectExpr(
            "*", "explode(sequence(1, incident_count))"
        )
        return Counter(
            exploded_df.drop("incident_count", "severity_sum", "col").collect()
        )

    assert count_incidents(inputs.incidents()) == count_incidents(
        enrich_reports(reports_df, analyses_df)
    )
    assert (
        inputs.tables[1].read().count()
        == analyses_df.drop("analyzed_at").distinct().count()
    )
    assert spark.catalog.listTables(pattern="passing_*") == []


def test_sync_rewrites_only_changed_input_unless_rebucketing_is_needed(spark, tmp_path):
    inputs = BucketedInputs(spark, str(tmp_path), rows_per_bucket=1)

    def sync_and_get_versions(num_reports: int, num_analyses: int) -> list[int]:
        int_key_df = make_input_df(
            spark, "report_analysis", map(analysis, range(num_analyses))
        )
        int_key_df = int_key_df.withColumn(
            "report_id", int_key_df["report_id"].cast("int")
        )
        inputs.sync(
            make_input_df(spark, "reports", map(report, range(num_reports))), int_key_df
        )
        assert inputs.incidents().filter("categorized").count() == min(
            num_reports, num_analyses
        )
        assert "Exchange" not in get_executed_plan(inputs.incidents())
        return [table.latest().number for table in inputs.tables]

    with pytest.raises(FileNotFoundError):
        inputs.incidents()
    sizes = [(10, 5), (10, 5), (10, 6), (21, 6)]
    assert [sync_and_get_versions(*size) for size in sizes] == [
        [0, 0],
        [0, 0],
        [0, 1],
        [1, 2],
    ]


def test_small_key_lookup_prunes_buckets(spark, tmp_path):
    path = f"{tmp_path}/it's here"
    write_bucketed(spark.range(1_000), path, BucketSpec("id", 16))
    bucketed_df = read_bucketed(spark, path)
    small_lookup = KeyLookup(spark.range(7, 8))
    large_lookup = KeyLookup(spark.range(400, 2_000))
    assert re.search(
        "SelectedBucketsCount: 1 out of 16",
        get_executed_plan(small_lookup.rows_of(bucketed_df, "id").distinct()),
    )
    assert [
        lookup.rows_of(bucketed_df, "id").count()
        for lookup in (small_lookup, large_lookup, KeyLookup(spark.range(0)))
    ] == [1, 600, 0]
    assert [
        lookup.other_rows_of(bucketed_df, "id").count()
        for lookup in (small_lookup, large_lookup)
    ] == [999, 400]


def test_union_of_bucketed_tables_aggregates_correctly(spark, tmp_path):
    for name in "ab":
        write_bucketed(spark.range(20), f"{tmp_path}/{name}", BucketSpec("id", 3))
    union_df = read_bucketed(spark, f"{tmp_path}/a").union(
        read_bucketed(spark, f"{tmp_path}/b")
    )
    assert sorted(union_df.groupBy("id").count().collect()) == [
        (id, 2) for id in range(20)
    ]
