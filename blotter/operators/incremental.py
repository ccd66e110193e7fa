"""Exact incremental maintenance of DBSCAN labels as rows are added and removed.

A change can promote or demote core points within one radius, which in turn can merge or split clusters within two.
Rows in the same group within two radii of a change are therefore reclustered, along with every row adjacent to a
cluster found there. This region contains all neighbours of its core points, and none of its core points is adjacent
to a core point outside it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.dbscan import dbscan
from blotter.operators.sieve import MOST_WORDS, sparse_join
from blotter.operators.skew import salted_join
from blotter.operators.space import Space
from blotter.workspace import get_known_size, materialize

# Rows are looked up in blocks two radii wide, so the blocks adjacent to a change extend up to this many radii from it.
STIRRED_RADII = 4

_IS_CONTESTED = "size(near_roots) > 1"


def update_clusters(
    labelled: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    space: Space,
    min_samples: int,
    by: Sequence[str] = (),
    around: Callable[[DataFrame], DataFrame] | None = None,
    *,
    key: str = "id",
    weight: str | None = None,
) -> DataFrame:
    """Return labels for the `added` rows and for existing rows whose labels change. All other labels remain valid.

    `labelled` is unnumbered `dbscan` output with the same grouping. `removed` holds the rows to delete from it, and
    must include every row with the same key and group. `added` has the same columns as the original `dbscan` input.

    Pass `around` to avoid a full scan of the stored labels; `labelled` then needs only the rows within
    `STIRRED_RADII` of a change. `around` receives the affected clusters as `(by..., root_id)`, and must return those
    same rows plus at least every row adjacent to these clusters.
    """
    removed, added = (
        rows if get_known_size(rows) else materialize(rows) for rows in (removed, added)
    )
    removed_coords, added_coords = (
        space.with_axes(rows).select(*by, *space.names) for rows in (removed, added)
    )
    bitmap = _build_dirty_block_bitmap(removed_coords.union(added_coords), space, by)
    columns = [*added.columns, "is_core", "near_roots"]
    labels = _with_dirty_flag(labelled.select(columns), bitmap, space, by).select(
        "near_roots", *by, "_stirred"
    )
    labels = materialize(labels.filter(f"_stirred OR {_IS_CONTESTED}").distinct())
    dirty_roots = materialize(
        labels.filter("_stirred")
        .select(*by, F.explode("near_roots").alias("root_id"))
        .distinct()
    )
    if around and (expanded := around(dirty_roots)) is not labelled:
        # The additional rows may introduce more labels that span several clusters.
        labelled = expanded
        labels = materialize(_select_contested_labels(expanded, by).distinct())
    labelled = labelled.select(columns)

    is_dirty_noise = F.expr("_stirred AND size(near_roots) = 0")
    retained = _with_dirty_flag(
        sparse_join(labelled, removed.select(key, *by), [key, *by], "left_anti"),
        bitmap,
        space,
        by,
    )
    retained = salted_join(
        retained,
        _find_stale_labels(labels, dirty_roots, by),
        ["near_roots", *by],
        "left",
    )
    retained = retained.filter(is_dirty_noise | F.col("_stale_roots").isNotNull())
    # A border row may also be adjacent to clusters outside the region; preserve those roots.
    outer_roots = F.array_except("near_roots", "_stale_roots").alias("_outer_roots")
    label = F.struct("is_core", "near_roots")
    region = retained.select(*added.columns, outer_roots, label.alias("_former"))
    region = region.unionByName(added, allowMissingColumns=True)
    return (
        dbscan(region, space, min_samples, by, key=key, weight=weight, label=None)
        .withColumn(
            "near_roots",
            F.expr("sort_array(concat(near_roots, coalesce(_outer_roots, array())))"),
        )
        .withColumn("root_id", F.get("near_roots", 0))
        .filter(~label.eqNullSafe(F.col("_former")))
        .drop("_outer_roots", "_former")
    )


def _select_contested_labels(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    return labels.filter(_IS_CONTESTED).select("near_roots", *by)


def _find_stale_labels(
    labels: DataFrame, roots: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each `near_roots` value that contains any of `roots`, with the matching roots in `_stale_roots`."""
    contested = _select_contested_labels(labels, by)
    matched = salted_join(
        contested.withColumn("root_id", F.explode("near_roots")), roots, roots.columns
    )
    multi_root_labels = matched.groupBy("near_roots", *by).agg(
        F.collect_set("root_id").alias("_stale_roots")
    )
    return materialize(
        multi_root_labels.union(
            roots.select(F.array("root_id"), *by, F.array("root_id"))
        )
    )


def _build_dirty_block_bitmap(
    changes: DataFrame, space: Space, by: Sequence[str]
) -> DataFrame:
    """Build a bitmap of the blocks containing or adjacent to `changes`, covering everything within two radii."""
    block_cols = _block_columns(space)
    dirty_blocks = changes.withColumns(block_cols)
    for name in block_cols:
        dirty_blocks = dirty_blocks.withColumn(
            name, F.explode(F.array(*(F.col(name) + offset for offset in (-1, 0, 1))))
        )
    word, bit = _bitmap_position([*map(F.col, block_cols)], by)
    return materialize(
        dirty_blocks.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )


def _with_dirty_flag(
    rows: DataFrame, bitmap: DataFrame, space: Space, by: Sequence[str]
) -> DataFrame:
    """Add `_stirred`, which is true if the row's block is set in the bitmap from `_build_dirty_block_bitmap`."""
    word, bit = _bitmap_position([*_block_columns(space).values()], by)
    joined = space.with_axes(rows).join(
        F.broadcast(bitmap), word == F.col("_word"), "left"
    )
    is_set = F.col("_bits").bitwiseAND(bit).eqNullSafe(bit)
    return joined.withColumn("_stirred", is_set).drop(
        "_word", "_bits", *space.missing_axes(rows)
    )


def _block_columns(space: Space) -> dict[str, Column]:
    axes = space.tiled_axes
    return {
        f"_block_{axis.name}": F.expr(f"floor({axis.name} / (2 * {axis.padded_reach}))")
        for axis in axes
    }


def _bitmap_position(
    block: Sequence[Column], by: Sequence[str]
) -> tuple[Column, Column]:
    """Return a block's word index and bit mask in a bounded-size bitmap. Each word covers an 8x8 square of blocks.

    Hash collisions between squares only cause false positives: the extra rows are reclustered to the same labels.
    """
    square = [*(F.shiftright(coord, 3) for coord in block[:2]), *block[2:]]
    bit_index = sum(
        (coord.bitwiseAND(7) * stride for coord, stride in zip(block, (1, 8))), F.lit(0)
    )
    # Cast group keys to string, since equal values only hash the same if they have the same type.
    word = F.pmod(
        F.xxhash64(F.lit(0), *(F.col(name).cast("string") for name in by), *square),
        F.lit(MOST_WORDS),
    )
    return word, F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
