"""Parquet tables with retry-safe writes.

Plain `overwrite` clears a folder before writing, so a failure loses the table, and `append` duplicates rows when a
job is retried. These tables send each write to a new numbered subfolder instead, which is committed once Spark writes
its `_SUCCESS` marker. They never delete data: `superseded()` lists the folders that a retention policy may delete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.sieve import split_by_bloom_filter
from blotter.operators.skew import get_shuffle_partitions
from blotter.schemas import Schema, conform_output, to_ddl, create_local_df
from blotter.sources.buckets import (
    BUCKET_METADATA_FILE,
    BucketSpec,
    read_bucketed,
    write_bucketed,
)
from blotter.sources.files import list_folder, path_exists, read_metadata, write_note
from blotter.workspace import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    with_size_bound,
)

# Lower and upper quantiles used to measure an ID range while ignoring outliers.
_BULK_QUANTILES = (0.05, 0.95)


class TableCommit(NamedTuple):
    """A committed write to a table."""

    number: int
    folder: str


class _VersionedTable:
    """Base class for single-writer tables stored as `<prefix><number>-<attempt>` subfolders."""

    prefix: str
    marker = "_SUCCESS"
    partition_columns: Sequence[str] = ()
    rebalance = True

    def __init__(self, spark: SparkSession, path: str, **write_options: str | int):
        self.spark, self.path = spark, path.rstrip("/")
        self.write_options = {
            **write_options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest() is not None

    def latest(self) -> TableCommit | None:
        """Return the latest commit, or None if there is none."""
        return next(self._finished(), None)

    def _write(
        self, rows: DataFrame, version: int | None, buckets: BucketSpec | None = None
    ) -> TableCommit:
        next_version = latest.number + 1 if (latest := self.latest()) else 0
        version = next_version if version is None else version
        if version < next_version - 1:
            raise RuntimeError(
                f"{self.path} is already past batch {version}, so it belongs to another checkpoint"
            )
        if version < next_version:
            # A stateful stream must still compute a replayed batch, or its state would not advance.
            rows.write.format("noop").mode("append").save()
            return latest
        folder = f"{self.path}/{self.prefix}{version:08d}-{uuid.uuid4().hex[:8]}"
        if self.partition_columns and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_columns)
        if buckets:
            write_bucketed(rows, folder, buckets, **self.write_options)
        else:
            rows.write.options(**self.write_options).partitionBy(
                *self.partition_columns
            ).parquet(folder)
        return TableCommit(version, folder)

    def _read(self, commits: Sequence[TableCommit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(*(commit.folder for commit in commits))

    def _finished(self, before: int | None = None) -> Iterator[TableCommit]:
        """Return the commits, newest first, optionally limited to those numbered below `before`."""
        matches = (
            re.fullmatch(rf"{self.prefix}(\d{{8,}})-\w+", name)
            for name in list_folder(self.spark, self.path)
        )
        attempts = sorted(
            (
                TableCommit(int(match[1]), f"{self.path}/{match[0]}")
                for match in matches
                if match
            ),
            reverse=True,
        )
        candidates = (
            attempt for attempt in attempts if before is None or attempt.number < before
        )
        return filter(self._is_finished, candidates)

    def _is_finished(self, commit: TableCommit) -> bool:
        return path_exists(self.spark, f"{commit.folder}/{self.marker}")


class SnapshotTable(_VersionedTable):
    """A table that is overwritten atomically. Readers always see exactly one complete version.

    Each version is a plain Parquet folder. For external readers, `folder` in `_current.json` points to the latest.
    """

    prefix = "v"

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write the next version. Streams pass their batch ID as `version` to make replays idempotent."""
        commit = self._write(rows, version, buckets)
        write_note(
            self.spark,
            f"{self.path}/_current.json",
            {"folder": commit.folder.rpartition("/")[2]},
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below `before`. Later writes do not affect the returned DataFrame."""
        versions = list(islice(self._finished(before), 1))
        if versions and path_exists(
            self.spark, f"{versions[0].folder}/{BUCKET_METADATA_FILE}"
        ):
            return read_bucketed(self.spark, versions[0].folder)
        return self._read(versions)

    def superseded(self) -> list[str]:
        """Return the folders of all but the latest version. A restarted stream may still read the first one."""
        return [commit.folder for commit in self._finished()][1:]


class AppendTable(_VersionedTable):
    """An append-only table with atomic, idempotent batch writes."""

    prefix = "batch"

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` as batch `batch_id`, which defaults to the next batch."""
        self._write(rows, batch_id)

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches, optionally limited to batch IDs in the range [`since`, `before`)."""
        return self._read(
            list(
                takewhile(lambda commit: commit.number >= since, self._finished(before))
            )
        )

    def folders(self) -> list[str]:
        """Return the folders of all committed batches."""
        return [commit.folder for commit in self._finished()]


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each batch writes only its changed rows. Every `rewrite_every` batches, the table is compacted into a new *base*.
    Readers resolve each key's latest change since the base from the key columns alone, so their filters are pushed
    down to every full-row scan, and filters on `partition_column` prune partitions.

    Each write shuffles rows by the partition column. Disable `rebalance` if the rows come straight from a shuffle and
    span few partitions. Enable `sparse_changes` if batches change a small fraction of the rows: readers then measure
    the size of the changed key set first, and avoid shuffling the rest of the base.
    """

    prefix = "change"
    rewrite_every = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_column: str | None = None,
        rebalance: bool = True,
        sparse_changes: bool = False,
        **write_options: str | int,
    ):
        super().__init__(spark, path, **write_options)
        self.rebalance = rebalance
        self.sparse_changes = sparse_changes
        self.keys = list(keys)
        self.partition_columns = [partition_column] if partition_column else []

    def upsert(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then upsert `rows`, which must be unique by key. Batch IDs must increase from 0."""

        def with_change_columns(
            df: DataFrame, sequence_number: int, is_delete: bool
        ) -> DataFrame:
            return df.withColumns(
                {
                    "_step": F.lit(sequence_number).cast("bigint"),
                    "_removed": F.lit(is_delete),
                }
            )

        changes_df = with_change_columns(rows, 2 * batch_id + 1, is_delete=False)
        prior_commits = self._needed(batch_id)
        if not self.exists():
            # An empty partitioned write produces no files to infer the schema from.
            write_note(
                self.spark, f"{self.path}/_schema.json", changes_df.schema.jsonValue()
            )
        if prior_commits and removed is not None:
            tombstones_df = with_change_columns(
                removed.select(*self.keys), 2 * batch_id, is_delete=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if prior_commits and batch_id % self.rewrite_every == 0:
            changes_df = self._newest(
                self._read(prior_commits)
                .select(changes_df.columns)
                .unionByName(changes_df)
            )
        self._write(changes_df, batch_id)

    def read(
        self, before: int | None = None, among: Column | str = "true"
    ) -> DataFrame:
        """Read the current rows, or the rows as they were just before batch `before`.

        `among` is a predicate on key columns. Unlike a filter on the result, it also narrows the scan for changed keys.
        """
        commits = self._needed(before)
        df = self._read(commits[-1:]).filter(among)
        if commits[:-1]:
            changes_df = self._read(commits[:-1]).filter(among)
            changed_keys_df = changes_df.select(
                *(
                    F.col(name).alias(f"_changed_{name}")
                    for name in (*self.keys, "_step")
                )
            )
            changed_keys_df = (
                materialize(changed_keys_df) if self.sparse_changes else changed_keys_df
            )
            keys_match = [
                F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys
            ]
            upserts_df = changes_df.filter("NOT _removed")
            if len(commits) > 2:
                is_later = F.col("_changed__step") > F.col("_step")
                upserts_df = upserts_df.join(
                    broadcast_if_small(changed_keys_df),
                    [*keys_match, is_later],
                    "left_anti",
                )
            if self.sparse_changes and not fits_broadcast(changed_keys_df):
                df, unchanged_df = split_by_bloom_filter(
                    df, with_size_bound(changes_df, changed_keys_df), self.keys
                )
                upserts_df = upserts_df.unionByName(unchanged_df)
            df = df.join(
                broadcast_if_small(changed_keys_df), keys_match, "left_anti"
            ).unionByName(upserts_df)
        return df.drop("_step", "_removed")

    def superseded(self) -> list[str]:
        """Return the folders that are no longer needed to read the table or replay the latest batch."""
        commits = list(self._finished())
        required_commits = self._needed(before=commits[0].number) if commits else []
        return [commit.folder for commit in commits[1 + len(required_commits) :]]

    def _read(self, commits: Sequence[TableCommit]) -> DataFrame:
        if not commits:
            return super()._read(commits)
        schema = StructType.fromJson(
            read_metadata(self.spark, f"{self.path}/_schema.json")
        )
        dfs = (
            self.spark.read.schema(schema).parquet(commit.folder) for commit in commits
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _needed(self, before: int | None = None) -> list[TableCommit]:
        """Return the incremental commits, newest first, followed by their base commit."""
        required_commits = []
        for commit in self._finished(before):
            required_commits.append(commit)
            if commit.number % self.rewrite_every == 0:
                break
        return required_commits

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in changes_df.columns if name not in self.keys]
        latest_df = changes_df.groupBy(*self.keys).agg(
            *(F.max_by(name, "_step").alias(name) for name in value_columns)
        )
        return latest_df.filter("NOT _removed").select(*changes_df.columns)


class RangePartitionedTable(_VersionedTable):
    """A large copy-on-write table with one row per `id`, range-partitioned into files by `id`.

    A merge rewrites only the files that contain a changed ID. It is committed once its folder has a manifest listing
    all files in the new version of the table.
    """

    prefix, marker = "ranges", "_files.json"
    rows_per_file, runs_per_file = 1_000_000, 16

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, maxRecordsPerFile=self.rows_per_file, compression="zstd"
        )

    def files(self) -> list[str]:
        """Return the paths of the table's current Parquet files, relative to its folder."""
        return (
            read_metadata(self.spark, f"{latest.folder}/{self.marker}")
            if (latest := self.latest())
            else []
        )

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._read_files(self.files())

    def replace(self, rows: DataFrame, in_order: DataFrame | None = None) -> None:
        """Overwrite the table with `rows` plus `in_order`, which is written without repartitioning or sorting."""
        self._commit(rows, get_shuffle_partitions(rows), kept=[], in_order=in_order)

    def is_in_order(self, rows: DataFrame) -> bool:
        """Return whether `rows` fill multiple files and are already clustered by ID.

        Rows count as clustered if most runs of consecutive rows span a narrower ID range than a sorted file would.
        A run's span excludes its lowest and highest IDs, since some rows always arrive late. The check takes one pass
        over the IDs. It affects only how many files a merge rewrites, never the merge result.
        """
        run_id = F.floor(
            F.monotonically_increasing_id() / (self.rows_per_file / self.runs_per_file)
        )
        ids_df = rows.select(F.col("id").try_cast("double").alias("id")).withColumn(
            "run", run_id
        )
        runs_df = ids_df.groupBy("run").agg(
            F.expr("count(*) AS size"),
            F.percentile_approx("id", _BULK_QUANTILES, 100).alias("ids"),
        )
        p75_span = F.expr("percentile_approx(ids[1] - ids[0], 0.75)")
        start_quantiles = F.percentile_approx(F.get("ids", 0), _BULK_QUANTILES)
        row_count, run_span, total_span = runs_df.select(
            F.sum("size"), p75_span, start_quantiles[1] - start_quantiles[0]
        ).first()
        return (
            run_span is not None
            and row_count > self.rows_per_file
            and run_span * row_count <= total_span * self.rows_per_file
        )

    def merge(self, ids_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows whose IDs are in `ids_df`, then insert `rows`, whose IDs must all be in `ids_df`."""
        ids_df, id_stats = materialize_with_metrics(
            ids_df.select("id"), low=F.min("id"), high=F.max("id"), count=F.count("*")
        )
        id_files_df = self.read().select(
            "id", F.substring_index("_metadata.file_path", "/", -2).alias("file")
        )
        id_files_df = id_files_df.filter(
            F.col("id").between(id_stats["low"], id_stats["high"])
        )
        matched_df = id_files_df.join(broadcast_if_small(ids_df), "id", "left_semi")
        touched_files = {
            row.file for row in matched_df.select("file").distinct().collect()
        }
        if touched_files:
            rows = (
                self._read_files(touched_files)
                .join(broadcast_if_small(ids_df), "id", "left_anti")
                .unionByName(rows)
            )
        num_partitions = max(
            len(touched_files), id_stats["count"] // self.rows_per_file + 1
        )
        self._commit(
            rows,
            num_partitions,
            kept=[file for file in self.files() if file not in touched_files],
        )

    def superseded(self) -> list[str]:
        """Return the committed files that the current manifest no longer references."""
        committed_files = {
            file for commit in self._finished() for file in self._files_of(commit)
        }
        return [
            f"{self.path}/{file}"
            for file in sorted(committed_files.difference(self.files()))
        ]

    def _is_finished(self, commit: TableCommit) -> bool:
        return read_metadata(self.spark, f"{commit.folder}/{self.marker}") is not None

    def _commit(
        self,
        rows: DataFrame,
        num_partitions: int,
        kept: list[str],
        in_order: DataFrame | None = None,
    ) -> None:
        rows = rows.repartitionByRange(num_partitions, "id").sortWithinPartitions("id")
        commit = self._write(
            rows if in_order is None else in_order.unionByName(rows), None
        )
        write_note(
            self.spark, f"{commit.folder}/{self.marker}", kept + self._files_of(commit)
        )

    def _files_of(self, commit: TableCommit) -> list[str]:
        names = (
            name
            for name in list_folder(self.spark, commit.folder)
            if name.endswith(".parquet")
        )
        return [f"{commit.folder.rpartition('/')[2]}/{name}" for name in sorted(names)]

    def _read_files(self, files: Collection[str]) -> DataFrame:
        return (
            self.spark.read.parquet(*(f"{self.path}/{file}" for file in files))
            if files
            else self._read([])
        )


class PartitionedTable:
    """A Hive-style partitioned Parquet table whose partitions are overwritten or dropped individually.

    Partition values are passed as strings, formatted as Spark writes them. Dropping a partition is a soft delete: it
    is added to a list that `read` skips, and its files remain until a retention policy deletes the `superseded()`
    folders.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, partition_column: str
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = partition_column
        self._drop_list = SnapshotTable(spark, f"{self.path}/_dropped")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PartitionedTable | None:
        """Open the table at `path`, or return None if there is none."""
        layout = read_metadata(spark, f"{path}/_layout.json")
        return (
            cls(spark, path, layout["schema"], layout["partition_column"])
            if layout
            else None
        )

    def partitions(self) -> set[str]:
        """Return the values of all partitions that have not been dropped."""
        return set(self._folders()) - self._dropped()

    def read(self) -> DataFrame:
        """Read the table. Filters on the partition column prune partitions."""
        if not self._folders():
            return create_local_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .select(*self.schema)
        )
        return df.filter(
            ~F.col(self.column).cast("string").isin(sorted(self._dropped()))
        )

    def replace(self, rows: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in `rows` and drop the rest of `partitions`, leaving all others unchanged."""
        if PartitionedTable.open(self.spark, self.path) is None:
            layout = {"schema": dict(self.schema), "partition_column": self.column}
            write_note(self.spark, f"{self.path}/_layout.json", layout)
        observation = Observation()
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = conform_output(rows, self.schema).hint("rebalance", self.column)
        writer = rebalanced_df.observe(
            observation,
            F.collect_set(F.col(self.column).cast("string")).alias("values"),
        ).write
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(self.column).parquet(self.path)

        already_dropped = self._dropped()
        dropped = (
            (already_dropped | set(partitions))
            .difference(observation.get["values"])
            .intersection(self._folders())
        )
        if dropped != already_dropped:
            self._drop_list.replace(
                create_local_df(
                    self.spark, {"value": "string"}, zip(sorted(dropped))
                ).coalesce(1)
            )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, self.partitions())

    def superseded(self) -> list[str]:
        """Return the folders of dropped partitions."""
        dropped = self._dropped()
        return [
            f"{self.path}/{name}"
            for value, name in sorted(self._folders().items())
            if value in dropped
        ]

    def _folders(self) -> dict[str, str]:
        prefix = f"{self.column}="
        names = (
            name
            for name in list_folder(self.spark, self.path)
            if name.startswith(prefix)
        )
        return {unquote(name.removeprefix(prefix)): name for name in names}

    def _dropped(self) -> set[str]:
        # Safe to collect: with one value per partition folder, this is no larger than the directory listing.
        return (
            {row.value for row in self._drop_list.read().collect()}
            if self._drop_list.exists()
            else set()
        )
