"""Tests that shards are complete, sorted and balanced for any key distribution."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter.llm.sharding import ShardLimits, assign_shards, write_document_shards
from tests.llm.made_up import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)

KEY_EXPRESSIONS = {
    "distinct": "id * 1000",
    "one key in a third of the rows": "if(id % 3 = 0, 7, xxhash64(id))",
    "one key in all rows": "7",
    "null in half of the rows": "if(id % 2 = 0, NULL, id)",
}


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


@pytest.mark.parametrize("key", KEY_EXPRESSIONS.values(), ids=KEY_EXPRESSIONS)
def test_shards_are_balanced_key_ranges(spark, key):
    df = spark.range(20_000).selectExpr(
        "id", f"bigint({key}) AS k", "if(id < 2000, 200, 1 + id % 9) AS bytes"
    )
    limits = ShardLimits(task_size=20_000)
    sharded_df = assign_shards(
        with_clashing_columns(df), 7, F.col("k"), F.col("bytes"), F.col("id"), limits
    )
    sharded_pdf = sharded_df.toPandas().sort_values(["shard", "slot"])

    assert sorted(sharded_pdf["id"]) == list(range(20_000)) and set(
        sharded_pdf["key"]
    ) == {"key"}
    assert_contiguous_slots(sharded_pdf)
    assert sharded_pdf["k"].fillna(-1).is_monotonic_increasing
    shard_sizes = sharded_pdf.groupby("shard")["bytes"].sum()
    assert list(shard_sizes.index) == list(range(7))
    assert (
        shard_sizes - shard_sizes.mean()
    ).abs().max() <= 2 * limits.tolerance * shard_sizes.mean()


def test_duplicate_texts_are_assigned_to_same_shard(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 1) for _ in range(600)] * 4
    written_df = write_document_shards(
        documents(spark, enumerate(texts)), str(tmp_path / "shards"), 8
    )
    assert written_df.select("text", "shard").distinct().count() == len(set(texts))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(8)
    ]


@pytest.mark.parametrize("copies", [100, 1_500])
def test_shards_match_exact_range_partitioning_without_splitting_groups(
    spark, tmp_path, copies
):
    rng = random.Random(2)
    texts = [prose(rng, 1) for _ in range(3_000)] + [
        "Made up for the test. " * 4
    ] * copies
    written_df = write_document_shards(
        documents(spark, enumerate(texts)), str(tmp_path / "shards"), 8
    )
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())
    groups = written_df.groupBy(F.xxhash64("text").alias("key"), "shard").agg(
        F.sum(F.length("text") + 1).alias("size")
    )
    groups = groups.toPandas().set_index("key", verify_integrity=True).sort_index()

    num_shards = 8
    largest_key = groups["size"].idxmax()
    if groups["size"][largest_key] > groups["size"].sum() / 8:
        assert list(groups.query("shard == 7").index) == [largest_key]
        groups, num_shards = groups.drop(largest_key), 7
    midpoints = (
        (groups["size"].cumsum() - groups["size"] / 2)
        / groups["size"].sum()
        * num_shards
    )
    tolerance = ShardLimits().tolerance
    assert (
        groups["shard"]
        .between((midpoints - tolerance) // 1, (midpoints + tolerance) // 1)
        .all()
    )


def test_key_exceeding_task_size_spans_multiple_tasks_in_one_shard(spark):
    df = spark.range(10_000).selectExpr(
        "id", "if(id BETWEEN 4900 AND 5120, 5000, id) AS k"
    )
    sharded_df = assign_shards(
        df, 2, F.col("k"), F.lit(1), F.col("id"), ShardLimits(task_size=100)
    )
    hot_key_pdf = (
        sharded_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("k == 5000")
    )
    assert hot_key_pdf["shard"].nunique() == 1 and hot_key_pdf["task"].nunique() > 1


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    df = spark.range(3_000)
    columns = (F.xxhash64("id"), F.col("id") % 50, F.col("id"))
    assert bag(assign_shards(df, 5, *columns)) == bag(
        assign_shards(df.repartition(13), 5, *columns)
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "same")] * 50, []],
    ids=["odd", "repeated", "empty"],
)
def test_writes_all_rows_of_edge_case_tables(spark, tmp_path, rows):
    docs_df = documents(spark, rows)
    written_df = write_document_shards(docs_df, str(tmp_path / "shards"), 8)
    assert bag(written_df.drop("shard", "slot")) == bag(docs_df.drop("shard", "slot"))
    assert_contiguous_slots(written_df.select("shard", "slot").toPandas())
