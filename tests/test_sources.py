from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from blotter.plans.incidents import completed_reports, filter_lookback
from blotter.schemas import REPORTS
from blotter.sources.exports import read_export_lines
from blotter.sources.jdbc import URL_ENV_VAR, JdbcStore, embedded_database
from blotter.sources.replay import replay_as_stream
from blotter.sources.stores import open_store, publish_if_nonempty
from blotter.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from blotter.streaming.runner import start_foreach_batch
from blotter.workspace import (
    ConfigurationError,
    new_scratch_path,
    materialize,
    get_shared_folder,
)
from tests.limits import settings
from tests.made_up import NOW, make_input_df, report


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "name string, amount int"
    ).coalesce(2)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield JdbcStore(spark, url)


@pytest.fixture(params=["folder", "catalog", "database"])
def store(request, spark, tmp_path):
    if request.param == "catalog":
        spark.sql(f"CREATE DATABASE {tmp_path.name} LOCATION '{tmp_path}'")
        return open_store(spark, f"catalog:{tmp_path.name}")
    return (
        request.getfixturevalue("database")
        if request.param == "database"
        else open_store(spark, tmp_path)
    )


def inject_failure(df):
    return df.selectExpr(
        "name", "if(amount > 1, raise_error('lost'), amount) AS amount"
    )


def test_store_keeps_snapshot_after_empty_or_failed_write(store, pairs):
    assert publish_if_nonempty(pairs(), store, "totals") == 0
    assert not store.exists("totals")
    publish_if_nonempty(pairs(("old", 1)), store, "totals")
    assert publish_if_nonempty(pairs(("new", 1), (None, None)), store, "totals") == 2
    publish_if_nonempty(pairs(), store, "totals")
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        store.replace("totals", inject_failure(pairs(("a", 1), ("b", 2))))
    assert set(store.read("totals").collect()) == {("new", 1), (None, None)}


def test_previous_snapshot_stays_readable_after_replace(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(("a", 1)))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("name", "amount + 1 AS amount"))
    assert (previous_df.collect(), table.read().collect()) == ([("a", 1)], [("a", 2)])
    assert table.superseded() == [
        str(folder) for folder in tmp_path.glob("v00000000-*")
    ]


def test_external_reader_can_locate_and_read_current_snapshot(spark, tmp_path, pairs):
    for amount in (1, 2):
        open_store(spark, tmp_path).replace("totals", pairs(("a", amount)))
    current_folder = json.loads((tmp_path / "totals" / "_current.json").read_text())[
        "folder"
    ]
    assert pq.read_table(tmp_path / "totals" / current_folder).to_pylist() == [
        {"name": "a", "amount": 2}
    ]


def test_append_is_idempotent_even_after_failed_attempt(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path))
    df = pairs(("a", 1), ("b", 2))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.append(inject_failure(df), 0)
    assert not table.exists()
    for batch_id in (0, 0, 1):
        table.append(df, batch_id)
    assert table.read().count() == 4
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.append(df, 0)


def test_keyed_table_merges_changes_across_compactions(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["name"])
    table.rewrite_every = 2
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1)), 0)
    table.upsert(pairs(("a", None), ("c", 2)), 1, removed=pairs(("b", 0), ("c", 0)))
    table.upsert(pairs(("d", 3)), 2)
    table.upsert(pairs(("b", 4)), 3, removed=pairs(("d", 0)))
    assert dict(table.read().collect()) == {"a": None, "b": 4, "c": 2}
    assert dict(table.read(before=3).collect()) == {"a": None, "c": 2, "d": 3}
    assert [Path(folder).name[:14] for folder in table.superseded()] == [
        "change00000001",
        "change00000000",
    ]


def test_keyed_table_handles_empty_batches_and_keys_changing_partition(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), ["name"], partition_column="amount")
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [], [("a", 2), ("b", 2)], [("a", 3)]]
    ):
        table.upsert(pairs(*rows), batch_id)
    assert sorted(table.read().collect()) == [("a", 3), ("b", 2)]
    assert table.read().filter("amount < 3").collect() == [("b", 2)]


def test_partitions_are_overwritten_dropped_and_recreated_independently(
    spark, tmp_path, pairs
):
    table = PartitionedTable(
        spark, str(tmp_path), {"name": "string", "amount": "int"}, "name"
    )
    assert table.read().collect() == []
    table.replace(pairs(("a", 1), ("b:c", 1), ("d", 1)))
    table.replace(pairs(("a", 2)), ["a", "b:c"])
    assert sorted(table.read().collect()) == [("a", 2), ("d", 1)]
    assert [Path(folder).exists() for folder in table.superseded()] == [True]
    table.replace_all(pairs(("b:c", 3)))
    assert (table.read().collect(), table.partitions()) == ([("b:c", 3)], {"b:c"})


def test_jdbc_round_trips_values_and_compares_strings_exactly(spark, database):
    rows = [
        report(
            2**40,
            -99.99999999,
            1e-8,
            created_at=datetime(2024, 1, 1, 0, 0, 0, 1),
            description="🔥 dégâts " * 9000,
        ),
        report(2, created_at=datetime(2024, 1, 1)),
        report(3, None, None, report_status="complete "),
        report(4, created_at=None, report_status=None),
    ]
    reports_df = make_input_df(spark, "reports", rows + rows[-1:])
    database.replace("reports", reports_df)
    assert database.read("reports").dtypes == reports_df.dtypes
    assert (
        database.read("reports").orderBy("id").collect()
        == reports_df.orderBy("id").collect()
    )
    assert database.read("reports").rdd.getNumPartitions() > 1
    recent_df = filter_lookback(completed_reports(database.read("reports")), 30, NOW)
    assert [row.report_id for row in recent_df.collect()] == [2**40]


def test_jdbc_read_pushes_down_value_filter(spark, database):
    statuses = ["complete", "completed", "completed twice", "it's", "pending", None]
    database.replace(
        "reports",
        make_input_df(
            spark, "reports", (report(1, report_status=status) for status in statuses)
        ),
    )
    filtered_df = database.read(
        "reports", among={"report_status": ["complete", "completed", "it's"]}
    )
    assert sorted(row.report_status for row in filtered_df.collect()) == [
        "complete",
        "completed",
        "it's",
    ]


def test_jdbc_read_partitions_by_timestamp_when_keys_are_strings(spark, database):
    timestamps = [
        None,
        *(NOW + timedelta(hours=hours, microseconds=1) for hours in range(40)),
    ]
    df = spark.createDataFrame(
        [(f"r{id}", timestamp) for id, timestamp in enumerate(timestamps)],
        "id string, sent timestamp_ntz",
    )
    database.replace("reports", df)
    assert sorted(database.read("reports").collect()) == sorted(df.collect())
    assert (
        database.read("reports").selectExpr("spark_partition_id()").distinct().count()
        == database.connections
    )


def test_jdbc_replace_generates_surrogate_keys_and_preserves_table_definition(
    spark, database
):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "id int, name string")
    for _ in range(2):
        database.replace("result", df, surrogate_key="id")
    assert sorted(database.read("result").collect()) == [(3, "a"), (4, "b")]


def test_jdbc_replace_keeps_existing_rows_when_insert_is_rejected(
    spark, database, pairs
):
    database.replace("totals", pairs(("old", 1)))
    with pytest.raises(Py4JJavaError):
        database.replace(
            "totals",
            spark.createDataFrame([("new", 2**40)], "name string, amount bigint"),
        )
    assert database.read("totals").collect() == [("old", 1)]


def test_jdbc_task_retry_does_not_duplicate_rows(database, pairs, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    database.replace("totals", pairs(("a", 1)))
    assert database.read("totals").collect() == [("a", 1)]


@pytest.mark.parametrize("scheme", ["postgresql", "postgres", "postgresql+psycopg2"])
def test_connection_string_is_parsed_into_jdbc_options(spark, scheme):
    # The host and credentials are dummy values.
    options = open_store(
        spark, f"{scheme}://ann:p%40ss@db.invalid:5432/incidents?sslmode=require"
    ).options
    url = "jdbc:postgresql://db.invalid:5432/incidents?sslmode=require"
    assert options == {"url": url, "user": "ann", "password": "p@ss"}


def test_missing_store_location_raises_configuration_error(spark, monkeypatch):
    monkeypatch.delenv(URL_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError):
        JdbcStore.from_configuration(spark)
    with pytest.raises(ConfigurationError):
        open_store(spark, "")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert any(Path(checkpoint_dir).glob("*/rdd-*")) and materialized_df.count() == 3
    assert Path(new_scratch_path(spark, "trial")).parent == Path(checkpoint_dir)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_spark)


def test_export_lines_are_numbered_in_file_order_regardless_of_input_splits(
    spark, tmp_path
):
    files = {
        "b.csv": ["", "last"],
        "a.csv": [f"line {number}" for number in range(200)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = sorted(read_export_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in actual] == [
        (name, line) for name in sorted(files) for line in files[name]
    ]


@pytest.mark.parametrize("size", [4, 100])
def test_replay_delivers_each_row_exactly_once_in_multiple_batches(
    spark, tmp_path, size
):
    stream = replay_as_stream(
        make_input_df(spark, "reports", map(report, range(size))).coalesce(1),
        f"{tmp_path}/feed",
        REPORTS,
    )
    batches = []
    start_foreach_batch(
        stream, lambda batch_df, _: batches.append(batch_df.collect()), str(tmp_path)
    ).awaitTermination()
    assert len(batches) >= 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(size))


def test_repeated_replay_delivers_only_new_rows_and_fails_on_missing_rows(
    spark, tmp_path
):
    def replay_reports(*ids):
        stream = replay_as_stream(
            make_input_df(spark, "reports", map(report, ids)),
            f"{tmp_path}/feed",
            REPORTS,
        )
        rows = []
        start_foreach_batch(
            stream, lambda batch_df, _: rows.extend(batch_df.collect()), str(tmp_path)
        ).awaitTermination()
        return sorted(row.id for row in rows)

    assert [replay_reports(1, 2), replay_reports(2, 1), replay_reports(1, 2, 2, 3)] == [
        [1, 2],
        [],
        [2, 3],
    ]
    with pytest.raises(ConfigurationError, match="changed or gone"):
        replay_reports(2, 2, 3, 4)
