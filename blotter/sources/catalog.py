"""Manage the locations of catalog tables. These operations never move or delete data files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from blotter.sources.files import resolve_hadoop_path

# Placeholder for a null value in a partition name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of `folder`. A catalog would resolve a relative path against the warehouse."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


def location_sql(spark: SparkSession, folder: str) -> str:
    """Return the `LOCATION` clause for `folder`."""
    return f"LOCATION {_quote_literal(absolute_path(spark, folder))}"


def get_table_metadata(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, including `provider`, `location` and `partition_columns` where available."""
    try:
        return json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0]
        )
    except AnalysisException as error:
        # V2 tables from a catalog plugin do not support this command. They manage their own files.
        if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        return {}


def list_partitions(spark: SparkSession, table: str) -> set[str]:
    """Return the partitions tracked by the catalog as Hive-style names, e.g. `year=2024/kind=theft`."""
    metadata = get_table_metadata(spark, table)
    if (
        not metadata.get("partition_columns")
        or metadata.get("partition_provider") != "Catalog"
    ):
        return set()
    return {name for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def list_table_locations(spark: SparkSession, table: str) -> list[str]:
    """Return the locations of a table and all its partitions."""
    partition_refs = (
        f"{table} {_partition_sql(name)}" for name in list_partitions(spark, table)
    )
    return [
        get_table_metadata(spark, ref).get("location", "")
        for ref in (table, *partition_refs)
    ]


def set_table_location(
    spark: SparkSession, table: str, folder: str, partitions: set[str]
) -> None:
    """Point `table` at the fully written `folder`, which contains the given `partitions`.

    The update is atomic per partition only. While it runs, or if it is interrupted, each partition is either entirely
    old or entirely new.
    """
    existing_partitions = list_partitions(spark, table)

    def partition_location_sql(name: str) -> str:
        return location_sql(spark, f"{folder}/{name}")

    # Dropping a managed partition deletes its folder, so obsolete partitions are first pointed at an empty location.
    for name in sorted(existing_partitions):
        spark.sql(
            f"ALTER TABLE {table} {_partition_sql(name)} SET {partition_location_sql(name)}"
        )
        if name not in partitions:
            spark.sql(f"ALTER TABLE {table} DROP {_partition_sql(name)}")
    if add_clauses := [
        f"{_partition_sql(name)} {partition_location_sql(name)}"
        for name in sorted(partitions - existing_partitions)
    ]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
    spark.sql(f"ALTER TABLE {table} SET {location_sql(spark, folder)}")


@contextmanager
def passing_table(spark: SparkSession, database: str | None = None) -> Iterator[str]:
    """Yield a unique name for a temporary external table. The table is dropped on exit, but its files are kept."""
    name = ".".join(filter(None, (database, f"passing_{uuid.uuid4().hex}")))
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _partition_sql(name: str) -> str:
    def format_assignment(column: str, value: str) -> str:
        return f"`{column.replace('`', '``')}` = {'NULL' if value == _NULL_PARTITION else _quote_literal(value)}"

    column_value_pairs = (
        map(unquote, segment.split("=", 1)) for segment in name.split("/")
    )
    return f"PARTITION ({', '.join(format_assignment(*pair) for pair in column_value_pairs)})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
