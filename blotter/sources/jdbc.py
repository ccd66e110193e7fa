"""JDBC tables with parallel reads and transactional overwrites."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from datetime import datetime
from functools import partial
from itertools import pairwise
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from blotter.workspace import ConfigurationError, materialize_with_count

URL_CONF_KEY = "spark.blotter.database.url"
URL_ENV_VAR = "BLOTTER_DATABASE_URL"

MAX_CONNECTIONS = 16
ROWS_PER_REQUEST = 10_000
MAX_STAGING_ATTEMPTS = 3

# A connection string may name a Python driver after the plus sign, which JDBC does not use.
_POSTGRES_SCHEME = re.compile(r"postgres(ql)?(\+\w+)?://")
_PARTITION_COLUMN_TYPES = (IntegralType, TimestampNTZType, TimestampType)
# Spark types that have a different name in standard SQL.
_SQL_TYPES = {"timestamp_ntz": "TIMESTAMP", "double": "DOUBLE PRECISION"}


def is_database_url(location: str) -> bool:
    """Return whether `location` is a JDBC URL or a PostgreSQL connection string."""
    return location.startswith("jdbc:") or bool(_POSTGRES_SCHEME.match(location))


def build_connection_options(url: str) -> dict[str, str]:
    """Build Spark JDBC options. Credentials are split out of a connection string to keep them out of query plans."""
    if not _POSTGRES_SCHEME.match(url):
        return {"url": url}
    parts = urlsplit(_POSTGRES_SCHEME.sub("postgresql://", url, count=1))
    sanitized_url = parts._replace(netloc=parts.netloc.rpartition("@")[2]).geturl()
    credentials = {"user": parts.username, "password": parts.password}
    return {
        "url": f"jdbc:{sanitized_url}",
        **{name: unquote(value) for name, value in credentials.items() if value},
    }


class JdbcStore:
    """A store backed by a relational database. The JDBC driver JAR must be on Spark's classpath."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.options = build_connection_options(url)
        self.connections = min(MAX_CONNECTIONS, spark.sparkContext.defaultParallelism)

    @classmethod
    def from_configuration(cls, spark: SparkSession) -> JdbcStore:
        """Create a store from the database URL in the Spark configuration or the environment."""
        url = spark.conf.get(URL_CONF_KEY, None) or os.environ.get(URL_ENV_VAR)
        if not url:
            raise ConfigurationError(
                f"No database is configured: set {URL_CONF_KEY} or {URL_ENV_VAR}"
            )
        return cls(spark, url)

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            matches = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            )
            while matches.next():
                if matches.getString("TABLE_NAME") == stored_name:
                    return True
            return False

    def read(
        self, name: str, among: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Read the table over parallel connections and lowercase its column names.

        Timestamp, numeric and null filters are pushed down to the database. String comparisons run in Spark, because
        the database's collation may ignore case or trailing spaces. `among` maps string columns to allowed values and
        is pushed down as `IN` predicates. These use the database's collation, so the caller must still filter exactly.
        """
        url = self.options["url"]
        read_options = {
            "fetchsize": str(ROWS_PER_REQUEST),
            "preferTimestampNTZ": "true",
        }
        read_jdbc = partial(
            self.spark.read.jdbc,
            url,
            name,
            properties={**self._credentials(), **read_options},
        )
        in_predicates = [
            self._is_among(column, values) for column, values in (among or {}).items()
        ]
        range_predicates = self._ranges(name, read_jdbc().schema) or ["1 = 1"]
        df = read_jdbc(
            predicates=[
                " AND ".join([f"({predicate})", *in_predicates])
                for predicate in range_predicates
            ]
        )
        return df.select(
            *(
                _block_string_pushdown(field).alias(field.name.lower())
                for field in df.schema
            )
        )

    def ensure_table(
        self, name: str, schema: StructType, surrogate_key: str | None = None
    ) -> None:
        """Create the table if it does not exist."""
        if not self.exists(name):
            column_defs = (
                self._definition(field, generated=field.name == surrogate_key)
                for field in schema
            )
            self._execute(f"CREATE TABLE {name} ({', '.join(column_defs)})")

    def replace(
        self, name: str, rows: DataFrame, surrogate_key: str | None = None
    ) -> None:
        """Load a staging table in parallel, then replace the rows in one transaction, keeping the table definition."""
        columns = ", ".join(
            column for column in rows.columns if column != surrogate_key
        )
        order_by = f" ORDER BY {surrogate_key}" if surrogate_key else ""
        with self._staged(rows) as staging_table:
            self.ensure_table(name, rows.schema, surrogate_key)
            insert_sql = f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}{order_by}"
            self._execute(f"DELETE FROM {name}", insert_sql)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Yield the name of a temporary staging table that contains exactly `rows`.

        A task lost after its commit is rerun and inserts duplicates, so the load is retried on a row count mismatch.
        """
        rows, expected_count = materialize_with_count(rows)
        options = {
            **self.options,
            "batchsize": ROWS_PER_REQUEST,
            "numPartitions": self.connections,
        }
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex}"
            self.ensure_table(staging_table, rows.schema)
            try:
                rows.write.format("jdbc").options(
                    **options, dbtable=staging_table
                ).mode("append").save()
                if self._first_row(f"SELECT COUNT(*) FROM {staging_table}") == [
                    str(expected_count)
                ]:
                    yield staging_table
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows in {MAX_STAGING_ATTEMPTS} attempts"
        )

    def _is_among(self, column: str, values: Sequence[str]) -> str:
        # Derby cannot compare CLOB values, so cast them to its maximum-length VARCHAR.
        column_expr = (
            f"CAST({column} AS VARCHAR(32672))" if self._is_derby() else column
        )
        literals = ("'" + value.replace("'", "''") + "'" for value in values)
        return f"{column_expr} IN ({', '.join(literals)})"

    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def _definition(self, field: StructField, generated: bool) -> str:
        text_type = "CLOB" if self._is_derby() else "TEXT"
        spark_type = field.dataType.simpleString()
        sql_type = {**_SQL_TYPES, "string": text_type}.get(
            spark_type, spark_type.upper()
        )
        return f"{field.name} {sql_type}" + (
            " GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY" if generated else ""
        )

    def _ranges(self, name: str, schema: StructType) -> list[str] | None:
        """Return predicates that partition the table into equal-width ranges of its first integer or timestamp column."""
        key = next(
            (
                field
                for field in schema
                if isinstance(field.dataType, _PARTITION_COLUMN_TYPES)
            ),
            None,
        )
        bounds = (
            self._first_row(f"SELECT MIN({key.name}), MAX({key.name}) FROM {name}")
            if key
            else [None]
        )
        if None in bounds or self.connections == 1:
            return None
        is_integral = isinstance(key.dataType, IntegralType)
        lower, upper = (
            int(bound) if is_integral else datetime.fromisoformat(bound)
            for bound in bounds
        )
        split_points = (
            lower + (upper - lower) * i // self.connections
            for i in range(1, self.connections)
        )
        literals = [
            str(point) if is_integral else f"{{ts '{point:%Y-%m-%d %H:%M:%S}'}}"
            for point in split_points
        ]
        inner_ranges = (
            f"{key.name} >= {start} AND {key.name} < {end}"
            for start, end in pairwise(literals)
        )
        return [
            f"{key.name} < {literals[0]} OR {key.name} IS NULL",
            *inner_ranges,
            f"{key.name} >= {literals[-1]}",
        ]

    def _first_row(self, query: str) -> list[str | None]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getString(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _credentials(self) -> dict[str, str]:
        return {name: value for name, value in self.options.items() if name != "url"}

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _connection(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of an empty in-memory Derby database, temporarily setting it as the session's database.

    It has no server or port and is visible only to this process, so it suits experiments and tests in local mode.
    """
    jvm = spark._jvm
    url = f"jdbc:derby:memory:blotter_{uuid.uuid4().hex}"
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    previous_url = spark.conf.get(URL_CONF_KEY, "")
    spark.conf.set(URL_CONF_KEY, url)
    try:
        yield url
    finally:
        spark.conf.set(URL_CONF_KEY, previous_url)
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _block_string_pushdown(field: StructField) -> Column:
    """Return the field as a column, wrapping strings in a no-op `concat` to prevent predicate pushdown."""
    return (
        F.concat(field.name, F.lit(""))
        if isinstance(field.dataType, StringType)
        else F.col(field.name)
    )
