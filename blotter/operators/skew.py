"""Data skew handling: balance tasks when a few hot keys account for a large share of the rows."""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import fits_broadcast, get_known_size, materialize

# A key with more than this many rows to process is considered hot and is spread across tasks.
HOT_KEY_ROWS = 100_000
# The heavy-hitter sketch scales with the partition count, so any key it misses has less than one partition's share.
TRACKED_KEYS_PER_PARTITION = 8
# The smallest useful sketch size, and the largest that Spark allows.
FEWEST_TRACKED_KEYS = 1_000
MOST_TRACKED_KEYS = 1_000_000
# Use several salts per partition to reduce imbalance from hash collisions.
SALTS_PER_PARTITION = 4

_hot_key_cache: weakref.WeakKeyDictionary[SparkContext, dict[tuple, Column | None]] = (
    weakref.WeakKeyDictionary()
)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], cost: int = 1) -> Column | None:
    """Return a predicate matching the hot keys of `rows`, or None if there are none.

    This takes one pass over the key columns and shuffles one sketch per task. Each row is weighted by `cost`.
    """
    threshold = HOT_KEY_ROWS // cost
    if (size := get_known_size(rows)) and size.rows <= threshold:
        return None
    sketch_size = min(
        max(
            TRACKED_KEYS_PER_PARTITION * get_shuffle_partitions(rows),
            FEWEST_TRACKED_KEYS,
        ),
        MOST_TRACKED_KEYS,
    )
    hot_keys_expr = f"filter(approx_top_k(key_hash, {sketch_size}, {sketch_size}), key -> key.count > {threshold}).item"
    key_hashes = limit_partitions(rows.select(F.xxhash64(*keys).alias("key_hash")))
    hot_hashes = key_hashes.selectExpr(hot_keys_expr).first()[0]
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def remembered_hot_keys(table: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the cached `find_hot_keys` result for a stored table, rescanning only when its files have changed.

    The result affects only the query plan, so a stale entry can hurt performance but not correctness.
    """
    cache = _hot_key_cache.setdefault(table.sparkSession.sparkContext, {})
    cache_key = (
        table.semanticHash(),
        hash(frozenset(table.inputFiles())),
        *keys,
        HOT_KEY_ROWS,
    )
    if cache_key not in cache:
        cache[cache_key] = find_hot_keys(table, keys)
    return cache[cache_key]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    cost: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of `rows` so that none overloads a single task.

    A `lookup` that is known to be small is broadcast. Otherwise, rows with hot keys are spread across all
    partitions, and only the `lookup` rows for those keys are replicated. The salt is a hash of the whole row, so it
    is deterministic across task retries. Hot key detection takes an extra pass over `rows`, which should therefore
    be read directly from a checkpoint or a file. `cost` is the work per joined row, relative to an ordinary row.
    Spark sizes tasks by bytes, so expensive rows are repartitioned even when a broadcast join needs no shuffle.

    If `tasks` is set, a shuffle join uses that many partitions, and the result keeps the `_salt` column when there
    are hot keys. Grouping by the keys, the salt and any other columns then needs no further shuffle.

    `keys` must have the same types on both sides, and the two sides must not share any other column name.
    """
    if is_broadcast := fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
        if cost > 1 and not (
            (size := get_known_size(rows)) and size.rows * cost <= HOT_KEY_ROWS
        ):
            rows = rows.repartition(get_shuffle_partitions(rows), F.hash(*rows.columns))
    elif (is_hot := find_hot_keys(rows, keys, cost)) is not None:
        num_salts = F.when(
            is_hot, SALTS_PER_PARTITION * get_shuffle_partitions(rows)
        ).otherwise(1)
        rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    if tasks and not is_broadcast:
        rows = rows.repartition(tasks, *keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        [
            *(f"`{key}` = `{alias}`" for key, alias in key_aliases.items()),
            f"({condition})",
        ]
    )
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())
    return joined if tasks else joined.drop("_salt")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times. Rows with very large counts are expanded across multiple tasks."""
    rows = materialize(rows)
    is_small = F.col(count_col) <= HOT_KEY_ROWS
    chunks = (
        rows.filter(~is_small)
        .withColumn(
            "_made",
            F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(HOT_KEY_ROWS))),
        )
        .repartition(get_shuffle_partitions(rows), "_made")
        .withColumn(
            count_col, F.least(F.col(count_col) - F.col("_made"), F.lit(HOT_KEY_ROWS))
        )
    )
    repeated = (
        rows.filter(is_small)
        .unionByName(chunks.drop("_made"))
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col)))
    )
    return repeated.drop(count_col)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` for tasks that each emit a large summary.

    The limit leaves enough partitions for every core, even while the cluster is still scaling up.
    """
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            min(get_shuffle_partitions(rows), 1_000),
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
