"""Size-balanced sharding by range partitioning with sampled splitters.

Keys are sampled with probability proportional to row size, and the sample quantiles split the key space into
ranges. The ranges are then measured exactly, and oversized ones are resampled and split again. A shard consists of
consecutive whole ranges, so the full rows are shuffled only once and a large shard is written by multiple tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import ship_package
from blotter.operators.skew import get_shuffle_partitions
from blotter.workspace import materialize_with_metrics

SAMPLES_PER_SPLIT = 24
# A range that straddles a shard boundary is split into this many parts per iteration.
SPLITS_PER_BOUNDARY = 32
# Rows with the same key are ordered by a hash below this value, so that even a single hot key can be split.
_TIEBREAKER_RANGE = 2**31
# `monotonically_increasing_id` stores the row index within a partition in these low bits.
_ROW_MASK = 2**33 - 1

Splitters = set[tuple[int, int]]


@dataclass(frozen=True)
class ShardLimits:
    """Thresholds that determine when a range must be split."""

    # Maximum amount of data one task should sort and write, in the same units as the row size.
    task_size: int = 128 * 2**20
    # Allowed deviation of a shard boundary from its ideal position, as a fraction of the mean shard size.
    tolerance: float = 0.002
    # Rows with the same key stay in one shard unless they exceed this fraction of the mean shard size.
    largest_group: float = 0.05


KEEP_GROUPS_WHOLE = ShardLimits(largest_group=math.inf)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tiebreaker: Column,
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive zero-based `slot` within it, both ordered by the integer `key`.

    Shards are balanced by total `size`: a boundary deviates from its ideal position by at most the tolerance, or half
    of the row or key group that straddles it. A key too large for one task is split by a hash of `tiebreaker`. Rows
    with the same key and tiebreaker stay together, in arbitrary slot order. Null keys sort first, and sizes that are
    null or below 1 count as 1. Some shards are empty if there are too few rows. The driver collects only one summary
    row and a few sampled keys per range.

    If `limits` prevents splitting a key that exceeds the target shard size, that key gets a dedicated shard at the
    end, out of key order, and the other keys are balanced across the remaining shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = df.select(
        F.coalesce(key.cast("bigint"), F.lit(-(2**63))).alias("key"),
        F.pmod(F.xxhash64(tiebreaker), F.lit(_TIEBREAKER_RANGE)).alias("tie"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        F.struct("*").alias("row"),
    )
    keys, metrics = materialize_with_metrics(keyed.drop("row"), total=F.sum("size"))
    total_size = metrics["total"] or 1
    task_size = min(
        limits.task_size, math.ceil(total_size / get_shuffle_partitions(df))
    )

    splitters: Splitters = set()
    for iteration in count():
        range_keys = keys.withColumn(
            "range", _lookup_by_range(keys, splitters, np.arange(len(splitters) + 1))
        )
        ranges, shard_size = _assign_ranges_to_shards(
            _collect_range_stats(range_keys),
            num_shards,
            limits.largest_group * total_size / num_shards,
        )
        split_counts = _compute_split_counts(
            ranges, shard_size, task_size, limits.tolerance
        )
        if (split_counts <= 1).all():
            break
        splitters |= _sample_splitters(
            range_keys,
            ranges.assign(parts=split_counts)[split_counts > 1],
            seed=iteration,
        )

    tasks = _plan_tasks(ranges, task_size).reindex(
        range(len(splitters) + 1), fill_value=0
    )
    assigned = keyed.withColumns(
        {
            name: _lookup_by_range(keyed, splitters, tasks[name].to_numpy())
            for name in tasks
        }
    )
    partitioned = assigned.repartitionById(
        int(tasks["task"].max()) + 1, F.col("task").cast("int")
    )
    slot = F.col("first_slot") + F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return partitioned.sortWithinPartitions("key", "tie").select(
        *columns, F.col("shard").cast("int"), slot.alias("slot")
    )


def document_size(docs: DataFrame) -> Column:
    """Return the text size in UTF-8 bytes (0 for null), plus one for the document terminator."""
    return F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("bigint") + 1


def write_document_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    limits: ShardLimits = KEEP_GROUPS_WHOLE,
) -> DataFrame:
    """Write `docs` to size-balanced `shard=<number>` partitions in a new `output_dir` and read them back.

    The shard key is a hash of the text, which mixes the sources and keeps identical texts adjacent and in one shard,
    regardless of how many there are. Null, empty and duplicate rows are all written, and texts are never split. Other
    columns pass through, except `shard` and `slot`. Empty input produces an empty result.
    """
    sharded = assign_shards(
        docs,
        num_shards,
        F.xxhash64(docs["text"]),
        document_size(docs),
        docs["doc_id"],
        limits,
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _lookup_by_range(
    keyed: DataFrame, splitters: Splitters, values: np.ndarray
) -> Column:
    """Look up each row's range in `values`. A splitter `(key, tie)` is the inclusive lower bound of a range."""
    ship_package(keyed.sparkSession)
    splitter_keys, splitter_ties = (
        np.array(sorted(splitters), dtype=np.int64).reshape(-1, 2).T
    )
    lookup_table = keyed.sparkSession.sparkContext.broadcast(
        (splitter_keys, splitter_ties, values.astype(np.int64))
    )

    def look_up(keys: pa.Array, ties: pa.Array) -> pa.Array:
        bound_keys, bound_ties, range_values = lookup_table.value

        def pack_key(key: np.ndarray, tie: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(bound_keys, key, "left")
                + np.searchsorted(bound_keys, key, "right")
            ) << 32 | tie

        range_ids = np.searchsorted(
            pack_key(bound_keys, bound_ties),
            pack_key(keys.to_numpy(), ties.to_numpy()),
            "right",
        )
        return pa.array(range_values[range_ids])

    return F.arrow_udf(look_up, "bigint")("key", "tie")


def _collect_range_stats(range_keys: DataFrame) -> pd.DataFrame:
    """Collect the size, row count and bounds of each non-empty range, sorted by range."""
    bounds = (
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in ("key", "tie")
        for agg in ("min", "max")
    )
    stats = range_keys.groupBy("range").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), *bounds
    )
    return stats.toArrow().to_pandas().set_index("range").sort_index()


def _assign_ranges_to_shards(
    ranges: pd.DataFrame, num_shards: int, max_group_size: float
) -> tuple[pd.DataFrame, float]:
    """Assign a `shard` to each range and return the ranges with the target shard size.

    `is_kept_whole` marks ranges holding all or part of a single key that must stay in one shard. They are assigned by
    that key's midpoint, and other ranges by their own. `end` is the cumulative size, excluding dedicated shards.
    """
    single_key_size = ranges["size"].where(ranges["min_key"] == ranges["max_key"], 0)
    key_size = single_key_size.groupby(ranges["min_key"]).transform("sum")
    is_kept_whole = (single_key_size > 0) & (key_size <= max_group_size)

    remaining_size = ranges["size"].sum()
    dedicated_shards = {}
    for key, size in (
        key_size[is_kept_whole]
        .groupby(ranges["min_key"])
        .max()
        .nlargest(num_shards - 1)
        .items()
    ):
        if size * (num_shards - len(dedicated_shards)) > remaining_size:
            remaining_size, dedicated_shards[key] = (
                remaining_size - size,
                num_shards - len(dedicated_shards) - 1,
            )
    shard_size = max(remaining_size, 1) / (num_shards - len(dedicated_shards))
    dedicated_shard = ranges["min_key"].map(dedicated_shards)

    shared_size = ranges["size"].mask(is_kept_whole & dedicated_shard.notna(), 0)
    end = shared_size.cumsum()
    key_end = end.where(is_kept_whole, 0).groupby(ranges["min_key"]).transform("max")
    midpoint = (end - shared_size / 2).mask(is_kept_whole, key_end - key_size / 2)
    shard = (
        (midpoint // shard_size)
        .mask(shared_size == 0, dedicated_shard)
        .astype(np.int64)
    )
    return ranges.assign(is_kept_whole=is_kept_whole, end=end, shard=shard), shard_size


def _compute_split_counts(
    ranges: pd.DataFrame, shard_size: float, task_size: int, tolerance: float
) -> pd.Series:
    """Return the number of parts to split each range into."""
    size = ranges["size"]
    end = ranges["end"]
    slack = tolerance * shard_size
    spans_boundary = (
        (end - size + slack) // shard_size < (end - slack) // shard_size
    ) & ~ranges["is_kept_whole"]
    # Target a quarter of the task size to leave headroom for sampling error.
    split_counts = np.maximum(
        spans_boundary * SPLITS_PER_BOUNDARY,
        (size > task_size) * np.ceil(4 * size / task_size),
    )
    is_splittable = (ranges["min_key"] < ranges["max_key"]) | (
        ranges["min_tie"] < ranges["max_tie"]
    )
    return split_counts.where(is_splittable, 1).astype(np.int64)


def _sample_splitters(
    range_keys: DataFrame, ranges_to_split: pd.DataFrame, seed: int
) -> Splitters:
    """Pick splitters at each range's sampled size-weighted quantiles. Every range is guaranteed to be split."""
    # Each row is sampled with probability `size / spacing` and weighted by the larger of `spacing` and its size.
    spacings = (
        (ranges_to_split["size"] / (ranges_to_split["parts"] * SAMPLES_PER_SPLIT))
        .rename("spacing")
        .reset_index()
    )
    uniform_hash = F.pmod(F.xxhash64("key", "tie", F.lit(seed)), F.lit(2**52)) / 2**52
    sampled = range_keys.join(
        F.broadcast(range_keys.sparkSession.createDataFrame(pa.table(spacings))),
        "range",
    )
    sampled = sampled.where(uniform_hash * F.col("spacing") < F.col("size"))
    weighted = sampled.groupBy("range", "key", "tie").agg(
        F.sum(F.greatest("size", "spacing")).alias("weight")
    )
    samples_by_range = dict(
        list(
            weighted.toArrow().to_pandas().sort_values(["key", "tie"]).groupby("range")
        )
    )

    splitters: Splitters = set()
    for stats in ranges_to_split.itertuples():
        is_single_key = stats.min_key == stats.max_key
        splitters.add((stats.max_key, stats.max_tie if is_single_key else 0))
        if (sample := samples_by_range.get(stats.Index)) is not None:
            cum_weights = sample["weight"].cumsum().to_numpy()
            quantiles = sample.iloc[
                np.searchsorted(
                    cum_weights,
                    cum_weights[-1] * np.arange(1, stats.parts) / stats.parts,
                )
            ]
            if is_single_key:
                splitters.update(
                    zip(quantiles["key"].tolist(), quantiles["tie"].tolist())
                )
            else:
                splitters.update((key, 0) for key in quantiles["key"].tolist())
                # Isolate a hot key that spans several quantiles in its own range.
                splitters.update(
                    (key, _TIEBREAKER_RANGE)
                    for key in quantiles["key"][quantiles["key"].duplicated()].tolist()
                )
    return splitters


def _plan_tasks(ranges: pd.DataFrame, task_size: int) -> pd.DataFrame:
    """Group adjacent ranges into tasks and return each range's `task`, its `shard` and the task's `first_slot`."""
    shard = ranges["shard"]
    sizes_by_shard = ranges.groupby("shard")["size"]
    shard_size = sizes_by_shard.transform("sum")
    task_in_shard = (sizes_by_shard.cumsum() - ranges["size"] / 2) // (
        shard_size / np.ceil(shard_size / task_size)
    )
    task = ((shard.diff() != 0) | (task_in_shard.diff() != 0)).cumsum() - 1
    slot = ranges["rows"].groupby(shard).cumsum() - ranges["rows"]
    return pd.DataFrame(
        {
            "task": task,
            "shard": shard,
            "first_slot": slot.groupby(task).transform("min"),
        }
    )
