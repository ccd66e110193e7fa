"""Test that a catalog table stays readable by name whether a write succeeds, fails or is interrupted."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from blotter.schemas import create_local_df
from blotter.sources.catalog import get_table_metadata
from blotter.sources.files import path_exists
from blotter.sources.stores import CatalogStore


@pytest.fixture
def store(spark, tmp_path):
    store = CatalogStore(spark, f"test_{uuid.uuid4().hex}")
    store.ensure_database(f"{tmp_path}/the team's tables")
    return store


def test_failed_write_preserves_existing_rows(spark, store):
    spark.sql(f"CREATE TABLE {store.database}.totals (amount TINYINT) USING parquet")
    store.replace("totals", spark.range(3).toDF("amount"))
    # The DataFrame itself evaluates without error. The larger values only overflow TINYINT at write time.
    with pytest.raises((PySparkException, Py4JJavaError), match="OVERFLOW"):
        store.replace("totals", spark.range(200).toDF("amount"))
    assert sorted(store.read("totals").collect()) == [(0,), (1,), (2,)]


def test_failed_initial_write_does_not_create_table(spark, store):
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        store.replace(
            "totals",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS amount"),
        )
    assert spark.catalog.listTables(store.database) == []


def test_replace_preserves_reader_snapshot_and_table_definition(spark, store):
    table = f"{store.database}.totals"
    spark.sql(
        f"CREATE TABLE {table} (name STRING, amount INT) USING orc COMMENT 'Made up for the test'"
    )
    store.replace("totals", spark.sql("SELECT 1 AS amount, 'a' AS name"))
    snapshot_df = store.read("totals")
    store.replace("totals", snapshot_df.selectExpr("name", "amount + 1 AS amount"))
    assert (snapshot_df.collect(), spark.newSession().table(table).collect()) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert (
        get_table_metadata(spark, table).items()
        >= {"provider": "orc", "comment": "Made up for the test"}.items()
    )
    assert [spark.read.orc(path).collect() for path in store.superseded("totals")] == [
        [("a", 1)]
    ]
    assert [entry.name for entry in spark.catalog.listTables(store.database)] == [
        "totals"
    ]


def test_replace_overwrites_all_partitions(spark, store):
    spark.sql(
        f"CREATE TABLE {store.database}.totals (amount INT, name STRING) USING parquet PARTITIONED BY (name)"
    )
    for name in "ab":
        store.replace("totals", spark.sql(f"SELECT '{name}' AS name, 1 AS amount"))
    assert store.read("totals").collect() == [(1, "b")]


@pytest.fixture
def halves(spark, store) -> str:
    """Create a managed table with amounts 0 to 3 in two partitions and return its name."""
    table = f"{store.database}.totals"
    spark.sql(
        f"CREATE TABLE {table} (amount TINYINT, half INT) USING parquet PARTITIONED BY (half)"
    )
    make_amounts_df(spark, 0, 4).write.insertInto(table)
    return table


def make_amounts_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id AS amount", "int(id % 2) AS half")


def test_failed_write_preserves_all_partitions(spark, store, halves):
    with pytest.raises((PySparkException, Py4JJavaError), match="OVERFLOW"):
        store.replace("totals", make_amounts_df(spark, 0, 200))
    assert sorted(store.read("totals").collect()) == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_dropped_partition_retains_data_files(spark, store, halves):
    file_paths = [
        path
        for (path,) in store.read("totals")
        .selectExpr("url_decode(input_file_name())")
        .collect()
    ]
    store.replace("totals", make_amounts_df(spark, 7, 8))
    assert store.read("totals").collect() == [(7, 1)]
    assert spark.sql(f"SHOW PARTITIONS {halves}").collect() == [("half=1",)]
    assert all(path_exists(spark, path) for path in file_paths)


def test_interrupted_location_swap_keeps_partitions_and_directories_intact(
    spark, store, halves, monkeypatch
):
    store.replace("totals", make_amounts_df(spark, 10, 14))
    original_sql = spark.sql

    def failing_sql(statement: str):
        if "= '1') SET LOCATION" in statement:
            raise ConnectionError("Made up for the test")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", failing_sql)
        store.replace("totals", make_amounts_df(spark, 20, 24))
    assert sorted(row.amount for row in store.read("totals").collect()) == [
        11,
        13,
        20,
        22,
    ]
    assert store.superseded("totals") == []
    store.replace("totals", make_amounts_df(spark, 20, 24))
    assert sorted(row.amount for row in store.read("totals").collect()) == [
        20,
        21,
        22,
        23,
    ]
    assert len(store.superseded("totals")) == 2


def test_partition_values_support_nulls_and_special_characters(spark, store):
    schema = {"amount": "int", "name": "string", "day": "date"}
    create_local_df(spark, schema).write.partitionBy("name", "day").saveAsTable(
        f"{store.database}.totals"
    )
    names = (None, "null", "a/b=c", "it's 100%", "a\\b")
    days = (None, date(2024, 1, 31))
    for amount in range(3):
        rows = [(amount, name, day) for name in names[amount:] for day in days]
        store.replace("totals", create_local_df(spark, schema, rows))
        assert Counter(map(tuple, store.read("totals").collect())) == Counter(rows)
