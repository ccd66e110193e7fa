"""Parquet folders bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle.

Spark only reads bucketing metadata from a catalog. This module stores the bucket spec in a sidecar metadata file and
registers the folder in the catalog just long enough to write or open it. Any session can therefore use the folder,
with or without a metastore.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.catalog import absolute_path, location_sql, passing_table
from blotter.sources.files import read_metadata, write_note
from blotter.workspace import broadcast_if_small, materialize_with_count

BUCKET_METADATA_FILE = "_buckets.json"
# Maximum number of keys to look up with an IN filter, which enables bucket and row group pruning.
LISTED_KEYS = 500


class BucketSpec(NamedTuple):
    """Bucket key and count. Two tables join without a shuffle if their bucket counts and key types match."""

    key: str
    count: int


def write_bucketed(
    rows: DataFrame, folder: str, buckets: BucketSpec, **options: str | int
) -> None:
    """Write one sorted file per bucket to the new `folder`. The metadata file is written last as a commit marker.

    All rows for a key go to one task, so pre-aggregate the data if keys can be heavily skewed.
    """
    spark, (key, num_buckets) = rows.sparkSession, buckets
    with passing_table(spark) as temp_table:
        writer = (
            rows.repartition(num_buckets, key)
            .write.format("parquet")
            .bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.options(path=absolute_path(spark, folder), **options).saveAsTable(
            temp_table
        )
    write_note(
        spark,
        f"{folder}/{BUCKET_METADATA_FILE}",
        {**buckets._asdict(), "columns": rows.schema.toNullable().toDDL()},
    )


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by `write_bucketed`, preserving its bucketing in the query plan."""
    if not (metadata := read_metadata(spark, f"{folder}/{BUCKET_METADATA_FILE}")):
        raise FileNotFoundError(f"No bucketed table has been written to {folder}")
    bucket_clause = f"CLUSTERED BY (`{metadata['key']}`) SORTED BY (`{metadata['key']}`) INTO {metadata['count']} BUCKETS"
    with passing_table(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({metadata['columns']}) USING parquet {bucket_clause} {location_sql(spark, folder)}"
        )
        # Spark 4.1 plans a union of bare bucketed scans as bucketed but executes it as unbucketed, producing incorrect
        # aggregates. A projection over each scan prevents this; the column metadata stops it from being optimized away.
        return spark.table(temp_table).withMetadata(
            metadata["key"], {"buckets": metadata["count"]}
        )


class KeyLookup:
    """Looks up rows in any number of tables by the keys in the single-column DataFrame `keys`."""

    def __init__(self, keys: DataFrame):
        self.keys, self.count = materialize_with_count(keys.distinct().toDF("_wanted"))
        self._listed = (
            [key for (key,) in self.keys.collect()]
            if self.count <= LISTED_KEYS
            else None
        )

    def rows_of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is one of the lookup keys. A table bucketed by `key` is never shuffled."""
        if self._listed is not None:
            return df.filter(F.col(key).isin(self._listed))
        return df.join(
            broadcast_if_small(self.keys), F.col(key) == F.col("_wanted"), "left_semi"
        )

    def other_rows_of(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows that `rows_of` excludes, using an anti join."""
        return df.join(
            broadcast_if_small(self.keys), F.col(key) == F.col("_wanted"), "left_anti"
        )
