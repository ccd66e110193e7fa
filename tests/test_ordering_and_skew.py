from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators.ordering import sort_rows, with_row_id
from blotter.operators.skew import (
    find_hot_keys,
    remembered_hot_keys,
    repeat_rows,
    salted_join,
)
from blotter.workspace import fits_broadcast, materialize


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which more than half the rows have key 0 and some have a null key."""
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id < 350 THEN 0 WHEN id > 380 THEN id div 10 END AS key"
    )


def test_sort_rows_matches_window_functions(skewed, at_any_size):
    actual = (
        sort_rows(skewed, [F.desc("id")], ["key"])
        .with_position("position")
        .with_rank("rank", start=1)
        .with_running_total("total", F.col("id"))
        .with_previous("previous", "id")
        .with_next("next", "id")
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected = skewed.select(
        "*",
        F.row_number().over(Window.orderBy("key", F.desc("id"))) - 1,
        *(
            expr.over(window)
            for expr in (
                F.row_number(),
                F.sum("id"),
                F.lag(F.struct("id")),
                F.lead(F.struct("id")),
            )
        ),
    )
    assert actual.to_frame().orderBy("id").collect() == expected.orderBy("id").collect()


def test_large_group_is_sorted_across_multiple_tasks(skewed, as_if_large):
    assert sort_rows(skewed.filter("key = 0"), ["id"], ["key"]).slices > 1


def test_with_row_id_handles_empty_input(skewed):
    assert with_row_id(skewed.filter("false"), ["id"], "number").collect() == []


def test_detects_hot_keys(skewed, as_if_large):
    assert skewed.filter(find_hot_keys(skewed, ["key"])).select(
        "key"
    ).distinct().collect() == [(0,)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, at_any_size, how):
    lookup_df = materialize(
        spark.range(100).selectExpr("id div 2 AS key", "id AS value")
    )
    actual = salted_join(skewed, lookup_df, ["key"], how, condition="value != id")
    expected = skewed.join(
        lookup_df.withColumnRenamed("key", "other"),
        F.expr("key = other AND value != id"),
        how,
    )
    assert (
        actual.orderBy("id", "value").collect()
        == expected.drop("other").orderBy("id", "value").collect()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = salted_join(skewed, spark.range(60).selectExpr("id AS key"), ["key"])
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("key") == 0).alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 0.7 * 350


def test_expensive_rows_are_repartitioned_even_when_lookup_is_broadcast(spark):
    df = materialize(spark.range(4_000, numPartitions=1).selectExpr("id", "0L AS key"))
    joined_df = salted_join(
        df, materialize(spark.range(1).toDF("key")), ["key"], cost=50
    )
    assert (
        max(
            partition["count"]
            for partition in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4_000 / 6
    )


def test_hot_keys_are_cached_until_table_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "blotter.operators.skew.find_hot_keys",
        mock_find_hot_keys := Mock(return_value=None),
    )
    for version in (1, 2):
        spark.range(3).write.mode("append").parquet(str(tmp_path))
        for _ in range(2):
            remembered_hot_keys(spark.read.parquet(str(tmp_path)), ["id"])
        assert mock_find_hot_keys.call_count == version


def test_repeat_rows_produces_exact_counts(spark, at_any_size):
    counts_df = spark.createDataFrame(
        [(1, 1), (2, 40), (3, 41), (4, 80), (5, 203)], "id int, times bigint"
    )
    assert (
        sorted(repeat_rows(counts_df, "times").groupBy("id").count().collect())
        == counts_df.collect()
    )


def test_broadcast_requires_small_measured_size(spark):
    small_df = spark.range(20)
    assert not fits_broadcast(small_df)
    assert fits_broadcast(materialize(small_df))
    assert not fits_broadcast(
        materialize(
            small_df.selectExpr("array(struct(repeat('x', 1000000))) AS nested")
        )
    )
