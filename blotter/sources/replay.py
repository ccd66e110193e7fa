"""Replay a stored table as a stream, to backfill or test a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import Schema, conform_output, to_ddl
from blotter.sources.digests import fingerprint
from blotter.sources.files import list_folder
from blotter.sources.tables import AppendTable
from blotter.workspace import ConfigurationError, materialize

DEFAULT_NUM_BATCHES = 3


def read_feed(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream with the given `schema`."""
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(
    df: DataFrame, folder: str, schema: Schema, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay `df` as a stream of at least `num_batches` micro-batches, provided it has that many rows.

    The rows are written to `folder` without a shuffle, and a restarted job reuses the same files. Later calls append
    only new rows. They fail if earlier rows have been changed or deleted, since a stream cannot retract rows.
    """
    spark, df, replay_table = (
        df.sparkSession,
        conform_output(df, schema),
        AppendTable(df.sparkSession, folder),
    )
    if not replay_table.exists():
        _write_replay_files(df, folder, num_batches)
    elif fingerprint(df) != fingerprint(replay_table.read()):
        if not replay_table.read().exceptAll(df).isEmpty():
            raise ConfigurationError(
                f"Rows that were replayed from {folder} have changed or gone; use a new target"
            )
        _write_replay_files(
            materialize(df.exceptAll(replay_table.read())), folder, num_batches
        )
    batch_folders = replay_table.folders()
    num_files = sum(
        name.endswith(".parquet")
        for path in batch_folders
        for name in list_folder(spark, path)
    )
    folder_names = ",".join(path.rpartition("/")[2] for path in batch_folders)
    # Rounding down puts the leftover files in an extra batch, so do it only if rounding up gives too few batches.
    files_per_batch = math.ceil(num_files / num_batches)
    files_per_batch = (
        files_per_batch
        if files_per_batch * (num_batches - 1) < num_files
        else num_files // num_batches
    )
    return read_feed(
        spark, f"{folder}/{{{folder_names}}}", schema, max(1, files_per_batch)
    )


def _write_replay_files(df: DataFrame, folder: str, num_batches: int) -> None:
    row_count = df.count()
    # With very few rows, rounding up could produce fewer files than batches.
    rows_per_file = (
        math.ceil(row_count / num_batches) if row_count > num_batches**2 else 1
    )
    AppendTable(df.sparkSession, folder, maxRecordsPerFile=rows_per_file).append(df)
