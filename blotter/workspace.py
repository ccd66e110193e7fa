"""Materialization of intermediate results that survive executor loss, with size statistics.

All data is stored in the shared directory configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from blotter.sources.files import resolve_hadoop_path

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"

# Maximum measured size at which a materialized DataFrame is broadcast.
BROADCAST_BYTES = 16 * 2**20


class ConfigurationError(RuntimeError):
    """Raised when a required setting is missing."""


class SizeStats(NamedTuple):
    """Row count and approximate size in bytes of a materialized DataFrame."""

    rows: int
    bytes: int


_sizes: weakref.WeakKeyDictionary[DataFrame, SizeStats] = weakref.WeakKeyDictionary()
_size_bounds: weakref.WeakKeyDictionary[DataFrame, SizeStats] = (
    weakref.WeakKeyDictionary()
)
_rereadable_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ConfigurationError(
                f"Set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it recursively on exit."""
    folder = new_scratch_path(spark, "scratch")
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to a new Parquet table in `folder` and read it back, for use in iterative self-joins.

    A checkpoint retains Spark's size estimate, which each self-join squares, until query planning takes minutes.
    """
    rows.write.parquet(path := f"{folder}/{uuid.uuid4().hex}")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def mark_rereadable(rows: DataFrame) -> DataFrame:
    """Mark `rows` as cheap to re-read from immutable files, so `materialize` measures them without checkpointing."""
    _rereadable_dfs.add(rows)
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint and truncate the lineage. No-op if already materialized."""
    return rows if rows in _sizes else materialize_with_metrics(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count."""
    materialized = materialize(rows)
    return materialized, _sizes[materialized].rows


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    get_shared_folder(rows.sparkSession)
    row_bytes = " + ".join(
        _bytes(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    size_exprs = (
        F.expr("count(*) AS _rows"),
        F.expr(f"coalesce(sum({row_bytes}), 0) AS _bytes"),
    )
    metric_exprs = [
        *size_exprs,
        *(expr.alias(name) for name, expr in aggregates.items()),
    ]
    if rows in _rereadable_dfs:
        materialized = rows
        metrics = rows.select(metric_exprs).first().asDict()
    else:
        materialized = rows.observe(
            observation := Observation(), *metric_exprs
        ).checkpoint()
        metrics = observation.get
    _sizes[materialized] = SizeStats(metrics.pop("_rows"), metrics.pop("_bytes"))
    return materialized, metrics


def with_size_bound(
    derived: DataFrame, materialized: DataFrame, times: int = 1
) -> DataFrame:
    """Record an upper bound on the size of `derived`: the size of its source, `materialized`, multiplied by `times`."""
    _size_bounds[derived] = SizeStats(*(times * stat for stat in _sizes[materialized]))
    return derived


def get_known_size(rows: DataFrame) -> SizeStats | None:
    """Return the size recorded by `materialize` or `with_size_bound`, or None for any other DataFrame."""
    return _sizes.get(rows) or _size_bounds.get(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` are known to be small enough to broadcast. Spark only estimates a checkpoint's size."""
    return (size := get_known_size(rows)) is not None and size.bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` are small enough; otherwise the join falls back to a shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def _bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of `expr` within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _bytes(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_bytes}), 8L)"
    return "8L"
