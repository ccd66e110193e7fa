"""A common interface for named tables in a folder, a Spark catalog or a relational database."""

from __future__ import annotations

import os
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.catalog import (
    get_table_metadata,
    location_sql,
    list_table_locations,
    list_partitions,
    passing_table,
    set_table_location,
)
from blotter.sources.files import list_folder, path_exists
from blotter.sources.jdbc import JdbcStore, is_database_url
from blotter.sources.tables import (
    AppendTable,
    PartitionedTable,
    RangePartitionedTable,
    SnapshotTable,
)
from blotter.workspace import ConfigurationError, materialize, materialize_with_count

CATALOG_SCHEME = "catalog:"
# Plain file formats, whose tables consist only of the data files in their folder.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class Store(Protocol):
    """A storage backend that jobs read inputs from and publish results to."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read the table."""

    def replace(
        self, name: str, rows: DataFrame, surrogate_key: str | None = None
    ) -> None:
        """Overwrite the table with `rows`, creating it if needed. A database generates `surrogate_key` itself."""


class FolderStore:
    """Parquet tables under a root folder. Reads `<name>.parquet` or `<name>/`, and writes atomic snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's output folder."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table was written by this library or exists as `<name>.parquet`."""
        return self._written(name) is not None or path_exists(
            self.spark, f"{self.path(name)}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version written by this library, falling back to plain Parquet data of the same name."""
        if table := self._written(name):
            return table.read()
        for path in (f"{self.path(name)}.parquet", self.path(name)):
            if path_exists(self.spark, path):
                return self.spark.read.parquet(path)
        raise FileNotFoundError(f"There is no table {name} in {self.root}")

    def replace(
        self, name: str, rows: DataFrame, surrogate_key: str | None = None
    ) -> None:
        """Write a new snapshot, or rewrite all files if the table is range-partitioned."""
        range_table = RangePartitionedTable(self.spark, self.path(name))
        (
            range_table
            if range_table.exists()
            else SnapshotTable(self.spark, self.path(name))
        ).replace(rows)

    def _written(
        self, name: str
    ) -> RangePartitionedTable | SnapshotTable | AppendTable | PartitionedTable | None:
        if not path_exists(self.spark, path := self.path(name)):
            return None
        tables = (
            table_cls(self.spark, path)
            for table_cls in (RangePartitionedTable, SnapshotTable, AppendTable)
        )
        return next(
            (table for table in tables if table.exists()), None
        ) or PartitionedTable.open(self.spark, path)


class CatalogStore:
    """A store backed by a Spark catalog database, whose tables stay readable by name while they are replaced.

    Spark's overwrite of a file-based table deletes the old files first. This store writes to a new folder instead,
    then switches the table location in a single catalog update. A session that has already read the table sees the
    old rows until it runs `REFRESH TABLE`. A partitioned table is also written in full, then switched one partition
    at a time. Tables in other formats are overwritten in place, with whatever atomicity their format provides.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def ensure_database(self, folder: str) -> None:
        """Create the database at `folder` if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {location_sql(self.spark, folder)}"
        )

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """Read the table."""
        return self.spark.table(f"{self.database}.{name}")

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Create the table in the session's default format if it does not exist."""
        if not self.exists(name):
            self.spark.catalog.createTable(f"{self.database}.{name}", schema=schema)

    def replace(
        self, name: str, rows: DataFrame, surrogate_key: str | None = None
    ) -> None:
        """Overwrite the table, matching columns by name and keeping its definition.

        A new table becomes visible only once it is fully written.
        """
        spark = self.spark
        table = f"{self.database}.{name}"
        folder = f"{self._versions(name)}/v-{uuid.uuid4().hex}"
        if not self.exists(name):
            rows.write.option("path", folder).saveAsTable(table)
            return
        rows = rows.select(*self.read(name).columns)
        metadata = get_table_metadata(spark, table)
        if metadata.get("provider", "").lower() not in FILE_FORMATS:
            materialize(rows).write.insertInto(table, overwrite=True)
            return
        with passing_table(spark, self.database) as staging_table:
            spark.sql(
                f"CREATE TABLE {staging_table} LIKE {table} {location_sql(spark, folder)}"
            )
            rows.write.insertInto(staging_table)
            partitions = list_partitions(spark, staging_table)
        set_table_location(spark, table, folder, partitions)

    def superseded(self, name: str) -> list[str]:
        """Return the folders of old versions and failed writes, which a retention policy may delete."""
        locations = (
            list_table_locations(self.spark, f"{self.database}.{name}")
            if self.exists(name)
            else []
        )
        root = self._versions(name)
        active_segments = {segment for path in locations for segment in path.split("/")}
        return [
            f"{root}/{version}"
            for version in list_folder(self.spark, root)
            if version not in active_segments
        ]

    def _versions(self, name: str) -> str:
        return f"{self.spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/{name}.versions"


def open_store(spark: SparkSession, location: str | os.PathLike | None) -> Store:
    """Return the store for `location`: a database URL, `catalog:<database>` or a folder."""
    if not location:
        raise ConfigurationError(
            "No location is configured: give a folder, catalog:<database> or a database URL"
        )
    location = os.fspath(location)
    if is_database_url(location):
        return JdbcStore(spark, location)
    if location.startswith(CATALOG_SCHEME):
        return CatalogStore(spark, location.removeprefix(CATALOG_SCHEME))
    return FolderStore(spark, location)


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table from the store at `location`."""
    return open_store(spark, location).read(table)


def publish_if_nonempty(
    rows: DataFrame, target: Store, name: str, surrogate_key: str | None = None
) -> int:
    """Overwrite the table with `rows` and return the row count. If `rows` is empty, keep the previous snapshot.

    The rows are materialized first, so a failure while computing them leaves the target untouched.
    """
    rows, row_count = materialize_with_count(rows)
    if row_count:
        target.replace(name, rows, surrogate_key)
    return row_count
