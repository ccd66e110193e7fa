"""Tile-partitioned DBSCAN (He et al., MR-DBSCAN, 2011), which shuffles rows once and never shuffles neighbour pairs.

Each tile receives the rows it owns plus a halo: the positions of all other rows within two radii. That is enough to
determine which neighbours of its own rows are core points, so each task clusters its tiles independently. A core point
shared by several tiles links their local clusters, and only these links need distributed connected components.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components, factorize_keys
from blotter.operators.sieve import split_by_bloom_filter
from blotter.operators.skew import salted_join
from blotter.operators.space import Space
from blotter.operators.tile_grid import TileGrid
from blotter.workspace import (
    fits_broadcast,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tile width in radii (at least 4), and the row count above which a tile is *dense*: too large for a single task.
TILE_RADII, TILE_ROWS = 32, 500_000
# Bounds on the average rows per task. The lower bound applies when adding tasks to use idle CPU cores.
MOST_TASK_ROWS, FEWEST_TASK_ROWS = 150_000, 10_000
# Sentinel tile ID shared by all dense tiles.
_DENSE_MARKER = 0


def cluster_by_tiles(
    df: DataFrame,
    space: Space,
    min_samples: int,
    by: Sequence[str],
    key: str,
    weight: str | None,
    cluster_dense_tiles: Callable[[DataFrame], DataFrame],
    keep_noise: bool = True,
) -> DataFrame:
    """Add the `is_core`, `root_id` and `near_roots` columns of `dbscan`, for a `space` of doubles with a `radius`.

    `cluster_dense_tiles` must add the same columns to the rows of all dense tiles, regardless of their number.
    """
    df, row_count = materialize_with_count(df)
    required_cols = {key, weight, *by, *space.names, *space.sources}
    dense_tiles = []
    if row_count > TILE_ROWS:
        tile_counts = (
            _assign_tiles(df, space, by, key, required_cols).groupBy("_tile").count()
        )
        dense_tiles = [
            tile for tile, _ in tile_counts.filter(F.col("count") > TILE_ROWS).collect()
        ]
    tiled = _assign_tiles(df, space, by, key, required_cols, dense_tiles)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(row_count / MOST_TASK_ROWS),
        min(row_count // FEWEST_TASK_ROWS + 1, parallelism),
    )
    sparse_df = (
        tiled.filter(F.col("_tile") != _DENSE_MARKER) if dense_tiles else tiled
    ).repartition(num_partitions, "_tile")
    local_clusters = _cluster_partitions(
        sparse_df, space, min_samples, by, key, weight, keep_noise
    )
    if dense_tiles:
        dense_clusters = cluster_dense_tiles(
            tiled.filter(F.col("_tile") == _DENSE_MARKER)
        )
        should_keep = F.col("is_core") | F.col("_own") & (
            F.col("root_id").isNotNull() | F.lit(keep_noise)
        )
        local_clusters = local_clusters.unionByName(
            dense_clusters.filter(should_keep).drop("_tile", "root_id")
        )

    is_shared_core = F.expr("_shared AND is_core")
    local_clusters, metrics = materialize_with_metrics(
        local_clusters, seams=F.count_if(is_shared_core)
    )
    labelled = local_clusters.filter("_own").drop("_own", "_shared")
    if metrics["seams"]:
        labelled = _merge_tile_clusters(
            labelled, local_clusters.filter(is_shared_core), by, key
        )
    columns = (f"`{name}`" for name in df.columns)
    return labelled.select(
        *columns, "is_core", F.get("near_roots", 0).alias("root_id"), "near_roots"
    )


def _has_valid_position(space: Space, by: Sequence[str]) -> Column:
    finite_checks = [f"abs({name}) < double('inf')" for name in space.names]
    return F.expr(
        " AND ".join([*finite_checks, *(f"{name} IS NOT NULL" for name in by)])
    ).eqNullSafe(True)


def _assign_tiles(
    df: DataFrame,
    space: Space,
    by: Sequence[str],
    key: str,
    required_cols: set,
    dense_tiles: Sequence[int] = (),
) -> DataFrame:
    """Assign each row to a `_tile` and replicate rows near a boundary to the adjacent tiles.

    `_own` marks the primary copy and `_shared` marks rows in several tiles. Replicas populate only `required_cols`.
    """
    axes = space.tiled_axes[:2]
    width = TILE_RADII * space.radius
    tile_coords = {
        f"_{side}_{axis.name}": F.floor(
            F.expr(f"{axis.name} + {offset} * {axis.padded_reach}") / width
        )
        for axis in axes
        for side, offset in (("low", -2), ("own", 0), ("high", 2))
    }
    temp_cols = {
        **tile_coords,
        "_group": F.hash(F.lit(0), *by),
        "_placed": _has_valid_position(space, by),
    }
    with_coords = space.with_axes(df).withColumns(temp_cols)

    def compute_tile_id(sides: Sequence[str]) -> Column:
        # Hash collisions are harmless: the colliding tiles are processed as one.
        tile_id = F.hash(
            "_group", *(f"_{side}_{axis.name}" for axis, side in zip(axes, sides))
        )
        tile_id = F.when(F.col("_placed"), tile_id).otherwise(F.hash(key))
        return (
            F.when(tile_id.isin(dense_tiles), _DENSE_MARKER).otherwise(tile_id)
            if dense_tiles
            else tile_id
        )

    own_tile = compute_tile_id(["own"] * len(axes))
    corner_tiles = map(compute_tile_id, product(("low", "high"), repeat=len(axes)))
    # Most rows are far from any tile boundary and can skip the cost of `array_distinct`.
    is_interior = F.expr(
        " AND ".join(f"_low_{axis.name} = _high_{axis.name}" for axis in axes)
    )
    tiles = F.when(is_interior, F.array(own_tile)).otherwise(
        F.array_distinct(F.array(own_tile, *corner_tiles))
    )
    # The arrays are never empty, but with a plain `posexplode` Spark would evaluate each twice more to check that.
    exploded = with_coords.withColumn("_tiles", tiles).selectExpr(
        "*", "posexplode_outer(_tiles) AS (_copy, _tile)"
    )
    columns = (
        (
            f"`{name}`"
            if name in required_cols
            else f"if(_copy = 0, `{name}`, NULL) AS `{name}`"
        )
        for name in df.columns
    )
    return exploded.selectExpr(
        *columns, "_copy = 0 AS _own", "size(_tiles) > 1 AS _shared", "_tile"
    )


def _cluster_partitions(
    tiled: DataFrame,
    space: Space,
    min_samples: int,
    by: Sequence[str],
    key: str,
    weight: str | None,
    keep_noise: bool,
) -> DataFrame:
    """Return each tile's own rows and the core points in its halo, with tile-local `is_core` and `near_roots`."""
    axis_names = space.names
    radius = space.radius
    temp_cols = ["_tile", "_placed", *space.missing_axes(tiled)]
    tiled = space.with_axes(tiled).withColumn("_placed", _has_valid_position(space, by))

    def attach_labels(
        table: pa.Table, is_core: np.ndarray, rows: np.ndarray, roots: np.ndarray
    ) -> list[pa.RecordBatch]:
        offsets = np.r_[0, np.bincount(rows, minlength=len(table)).cumsum()].astype(
            np.int32
        )
        near_roots = pa.ListArray.from_arrays(
            offsets, table[key].take(roots).combine_chunks()
        )
        should_keep = is_core | table["_own"].to_numpy() & (
            (np.diff(offsets) > 0) | keep_noise
        )
        table = table.drop_columns(temp_cols).append_column(
            "is_core", pa.array(is_core)
        )
        return (
            table.append_column("near_roots", near_roots)
            .filter(should_keep)
            .to_batches(FEWEST_TASK_ROWS)
        )

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        has_position = table["_placed"].to_numpy()
        empty = np.zeros(0, int)
        if len(noise := table.filter(~has_position)):
            yield from attach_labels(noise, np.zeros(len(noise), bool), empty, empty)
        if len(table := table.filter(has_position).sort_by(key)):
            positions = np.array([table[name].to_numpy() for name in axis_names])
            weights = (
                table[weight].fill_null(0).to_numpy() if weight else np.ones(len(table))
            )
            grid = TileGrid(factorize_keys(table, [*by, "_tile"])[1], positions, radius)
            yield from attach_labels(
                table, *grid.clusters(weights.astype(np.int64), min_samples)
            )

    schema_df = tiled.drop(*temp_cols).withColumns(
        {"is_core": F.lit(True), "near_roots": F.array(key)}
    )
    return tiled.mapInArrow(cluster_partition, schema_df.schema.toNullable())


def _merge_tile_clusters(
    labelled: DataFrame, shared_cores: DataFrame, by: Sequence[str], key: str
) -> DataFrame:
    """Merge the tile-local clusters linked by `shared_cores` and replace `near_roots` with the global roots."""
    root_sets = (
        shared_cores.groupBy(key, *by)
        .agg(F.expr("collect_set(near_roots[0]) AS _roots"))
        .filter("size(_roots) > 1")
    )
    edges = root_sets.selectExpr(
        *by, "array_min(_roots) AS src", "explode(_roots) AS dst"
    ).filter("src < dst")
    edges, num_edges = materialize_with_count(edges.distinct())
    if not num_edges:
        return labelled
    roots = connected_components(edges, by, most_edges=num_edges)
    join_keys = ["near_roots", *by]
    multi_root_keys = materialize(
        labelled.filter("size(near_roots) > 1").select(*join_keys).distinct()
    )
    exploded = salted_join(
        multi_root_keys.withColumn("node", F.explode("near_roots")),
        roots,
        ["node", *by],
        "left",
    )
    multi_root_mapping = exploded.groupBy(*join_keys).agg(
        F.expr("sort_array(collect_set(coalesce(root, node))) AS _whole")
    )
    single_root_mapping = roots.selectExpr(
        "array(node) AS near_roots", *by, "array(root) AS _whole"
    )
    root_mapping = materialize(
        single_root_mapping.union(multi_root_mapping).filter("near_roots != _whole")
    )

    def with_global_roots(df: DataFrame) -> DataFrame:
        joined = salted_join(df, root_mapping, join_keys, "left")
        return joined.withColumn("near_roots", F.coalesce("_whole", "near_roots")).drop(
            "_whole"
        )

    if fits_broadcast(root_mapping):
        return with_global_roots(labelled)
    candidates, unchanged = split_by_bloom_filter(labelled, root_mapping, join_keys)
    return with_global_roots(candidates).unionByName(unchanged)
