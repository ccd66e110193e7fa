"""Find near-duplicate vectors with an epsilon grid order join (Boehm et al., 2001). The result is exact.

Unit vectors with a cosine similarity of at least `c` lie within `epsilon = sqrt(2 - 2c)` of each other, and so do their
projections onto the leading principal axes. Vectors are sorted by group, then by their cell in a grid of that width on
those axes. Two intervals of the sorted sequence are joined recursively by splitting them, and a pair is pruned when its
groups or the bounding boxes of its projections rule out a match. Spark runs the recursion down to blocks of bounded
size, and tasks continue it within each block pair. A *join group* (the `meeting` column) holds all candidate pairs
between two *runs* of consecutive blocks, so a block is shuffled once per partner run rather than once per partner.

Identical vectors are deduplicated first, and a task emits only a count and one edge per vector, so a large group of
duplicates is never expanded into pairs. Pruning efficiency depends on how much variance the leading axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import map_batches, map_groups, positions_in_runs, slices
from blotter.operators.components import connected_components, find_component_roots
from blotter.operators.ordering import with_row_id
from blotter.operators.skew import limit_partitions, salted_join, get_shuffle_partitions
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# PCA uses at most this many leading dimensions. The result stays exact for any orthonormal axes.
MAX_DIMENSIONS = 1024
# Well above the rounding error of a projection, so that pairs at the threshold are never pruned.
_ROUNDING_TOLERANCE = 1e-9
_MAX_BATCH_VALUES = 2**20


@dataclass(frozen=True)
class GridJoinPlan:
    """Tuning parameters for the join. They do not affect the result.

    A block holds `block_values` vector components. Spark splits an interval into `fan_out` parts per level, and tasks
    bisect their intervals down to `leaf_vectors`. A run has up to `run_blocks` blocks, or fewer if that would leave
    tasks idle.
    """

    axes: int = 16
    block_values: int = 2**19
    fan_out: int = 8
    leaf_vectors: int = 256
    run_blocks: int = 16


class _Interval(NamedTuple):
    """A contiguous range of the sorted vectors."""

    places: np.ndarray
    units: np.ndarray
    projections: np.ndarray

    def halves(self) -> list[_Interval]:
        middle = len(self.places) // 2
        return [
            _Interval(*(field[part] for field in self))
            for part in (slice(middle), slice(middle, None))
        ]


class _LinkMatrix(NamedTuple):
    """A boolean adjacency matrix, `linked`, between the vectors at indices `rows` and those at indices `columns`."""

    rows: np.ndarray
    columns: np.ndarray
    linked: np.ndarray


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    by: Sequence[str] = (),
    plan: GridJoinPlan = GridJoinPlan(),
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for every row of `vectors (vec_id, embedding, by...)`.

    Two rows are linked if they have the same `by` values and dimension, and their cosine similarity in double precision
    is at least `min_cosine`. `n_links` counts the other rows linked directly, `component_id` is the smallest id in the
    row's connected component, and `kept` is true if that is the row's own id. A row has no links if a `by` value is
    null, or if its vector is null, empty, zero, or contains a null or non-finite value. Duplicate rows are linked to
    each other. `component_id` is null only if every id in the component is null. Other columns are ignored, and empty
    input returns no rows.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("The cosine must lie strictly between -1 and 1")
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = (
        vectors["embedding"]
        if is_float32
        else vectors["embedding"].cast("array<double>")
    )
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    for name in by:
        is_valid &= vectors[name].isNotNull()
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.xxhash64(*by, F.size(vector)).alias("group"),
        F.when(is_valid, vector).alias("vector"),
    )
    digest = F.struct(
        F.xxhash64("group", "vector").alias("high"),
        F.xxhash64("vector", "group").alias("low"),
    )
    rows = rows.withColumn("digest", digest)

    grouped = rows.filter("vector IS NOT NULL").groupBy("group", "digest")
    nodes = grouped.agg(
        F.any_value("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("id"),
    )
    # The checkpoint below keeps these non-deterministic node ids stable.
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    nodes, metrics = materialize_with_metrics(nodes, width=F.max(F.size("vector")))
    axes = compute_principal_axes(
        nodes, min(metrics["width"] or 1, MAX_DIMENSIONS), plan.axes
    )

    blocks = materialize(
        _build_blocks(nodes, axes, _cosine_to_epsilon(min_cosine), plan)
    )
    pairs = find_candidate_block_pairs(
        blocks.drop("members"),
        axes.shape[1],
        _cosine_to_epsilon(min_cosine),
        plan.fan_out,
    )
    node_links = materialize(_join_blocks(blocks, pairs, axes, min_cosine, plan))
    summaries = materialize(
        _summarize_components(
            nodes.select("node", "digest", "copies", "id"), node_links
        )
    )
    joined = salted_join(rows.select("vec_id", "digest"), summaries, ["digest"], "left")
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(nodes: DataFrame, width: int, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the unit vectors as columns. Moments are summed per partition."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in _split_batches_by_values(batches, width):
            augmented = np.column_stack(
                (_to_unit_vectors(batch["vector"], width), np.ones(len(batch)))
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    partial_sums = map_batches(
        limit_partitions(nodes.select("vector")),
        sum_moments,
        "cell bigint, moment double",
    )
    totals = partial_sums.groupBy("cell").sum("moment").toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance, UPLO="L").eigenvectors[:, ::-1][:, :count]


def find_candidate_block_pairs(
    boxes: DataFrame, axes: int, epsilon: float, fan_out: int
) -> DataFrame:
    """Return each candidate pair `(left, right)` of `boxes (block, first_group, last_group, low, high)` once."""
    leaves, count = materialize_with_count(
        with_row_id(boxes, ["block"], "interval", start=0)
    )
    levels = [leaves]
    while count > fan_out:
        parents = (
            levels[-1]
            .groupBy(F.expr(f"interval DIV {fan_out}").alias("interval"))
            .agg(
                F.min("first_group").alias("first_group"),
                F.max("last_group").alias("last_group"),
                F.array(*(F.min(F.col("low")[axis]) for axis in range(axes))).alias(
                    "low"
                ),
                F.array(*(F.max(F.col("high")[axis]) for axis in range(axes))).alias(
                    "high"
                ),
            )
        )
        levels.append(materialize(parents))
        count = math.ceil(count / fan_out)

    gaps = (
        f"greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0)"
        for axis in range(axes)
    )
    is_candidate = F.expr("b.first_group <= a.last_group") & (
        sum(F.expr(gap) ** 2 for gap in gaps) <= epsilon**2
    )
    pairs = boxes.sparkSession.range(1).selectExpr(
        "struct(id AS `interval`) AS a", "struct(id AS `interval`) AS b"
    )
    for level in reversed(levels):
        for side in "ab":
            first_child = F.col(f"{side}.interval") * fan_out
            children = broadcast_if_small(level).select(
                "interval", F.struct("*").alias(side)
            )
            pairs = pairs.withColumn(
                "interval",
                F.explode(F.sequence(first_child, first_child + fan_out - 1)),
            )
            pairs = pairs.drop(side).join(children, "interval").drop("interval")
        pairs = pairs.filter(
            is_candidate & (F.col("a.interval") <= F.col("b.interval"))
        )
        pairs = materialize(pairs.repartition("a.interval", "b.interval"))
    return pairs.select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))


def _build_blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, plan: GridJoinPlan
) -> DataFrame:
    """Sort the vectors in grid order and split them into blocks with bounding boxes. Block ids follow that order."""

    def assign_grid_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_values(batches, len(axes)):
            cells = np.floor(
                _to_unit_vectors(batch["vector"], len(axes)) @ axes / epsilon
            ).astype(np.int32)
            yield batch.append_column("cell", pa.array(list(cells)))

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = (batch.drop_columns(["cell"]) for batch in batches)
        for block_index, block in enumerate(
            _split_batches_by_values(members, len(axes), plan.block_values)
        ):
            projections = _to_unit_vectors(block["vector"], len(axes)) @ axes
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId() << 32 | block_index],
                    "first_group": block["group"][:1],
                    "last_group": block["group"][-1:],
                    "low": [projections.min(axis=0)],
                    "high": [projections.max(axis=0)],
                    "members": pa.ListArray.from_arrays(
                        [0, len(block)], block.to_struct_array()
                    ),
                }
            )

    nodes = nodes.select("group", "node", "copies", "vector")
    node_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in nodes.dtypes)
    with_cells = map_batches(
        nodes, assign_grid_cells, f"{node_schema}, cell array<int>"
    )
    sorted_nodes = with_cells.repartitionByRange(
        "group", "cell", "node"
    ).sortWithinPartitions("group", "cell", "node")
    box_schema = "block bigint, first_group bigint, last_group bigint, low array<double>, high array<double>"
    return map_batches(
        sorted_nodes,
        split_into_blocks,
        f"{box_schema}, members array<struct<{node_schema}>>",
    )


def assign_blocks_to_join_groups(
    blocks: DataFrame, pairs: DataFrame, run_blocks: int
) -> DataFrame:
    """Return `(meeting, block, partners)`: the blocks each join group needs, and the blocks each is joined with."""
    pairs, pair_count = materialize_with_count(pairs)
    run_length = min(
        max(math.isqrt(pair_count // get_shuffle_partitions(pairs)), 1), run_blocks
    )
    block_positions = with_row_id(blocks.select("block"), ["block"], "place", start=0)
    runs = broadcast_if_small(
        materialize(
            block_positions.selectExpr("block", f"place DIV {run_length} AS run")
        )
    )
    for side in ("left", "right"):
        pairs = pairs.join(runs.toDF(side, f"{side}_run"), side)
    group_key = F.concat_ws("-", "left_run", "right_run")
    pair_blocks = F.array_distinct(F.array("left", "right"))
    grouped = pairs.withColumn("block", F.explode(pair_blocks)).groupBy(
        group_key.alias("meeting"), "block"
    )
    return grouped.agg(
        F.collect_list(F.when(F.col("block") == F.col("left"), F.col("right"))).alias(
            "partners"
        )
    )


def _join_blocks(
    blocks: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    plan: GridJoinPlan,
) -> DataFrame:
    """Return `(node, links, root)` per join group: each node's count of linked rows and its local component root."""

    def process_join_group(join_group: pa.Table) -> pa.Table:
        block_members = dict(
            zip(
                join_group["block"].to_pylist(),
                (members.values for members in join_group["members"]),
            )
        )
        nodes = np.sort(
            np.concatenate(
                [members.field("node").to_numpy() for members in block_members.values()]
            )
        )
        link_counts = np.zeros(len(nodes), dtype=np.int64)
        roots = np.arange(len(nodes))
        for block, partners in zip(block_members, join_group["partners"].to_pylist()):
            for partner in partners:
                sides = [block_members[side] for side in sorted({block, partner})]
                if len(
                    node_links := _join_block_pair(
                        sides, axes, min_cosine, plan.leaf_vectors
                    )
                ):
                    node_idx, root_idx = (
                        np.searchsorted(nodes, node_links[name].to_numpy())
                        for name in ("node", "root")
                    )
                    link_counts[node_idx] += node_links["links"].to_numpy()
                    roots = find_component_roots(
                        len(roots), roots[node_idx], roots[root_idx]
                    )[roots]
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(pa.array(link_counts > 0))

    assignments = materialize(
        assign_blocks_to_join_groups(blocks, pairs, plan.run_blocks)
    )
    assigned_blocks = salted_join(
        assignments,
        blocks.select("block", "members"),
        ["block"],
        cost=plan.leaf_vectors,
    )
    repartitioned = assigned_blocks.repartition(
        get_shuffle_partitions(assigned_blocks), "meeting"
    )
    return map_groups(
        repartitioned,
        "meeting",
        process_join_group,
        "node bigint, links bigint, root bigint",
    )


def _join_block_pair(
    sides: list[pa.StructArray], axes: np.ndarray, min_cosine: float, leaf_size: int
) -> pa.RecordBatch:
    """Self-join one block, or join two blocks with each other."""
    members = pa.RecordBatch.from_struct_array(pa.concat_arrays(sides))
    groups, nodes, copy_counts = (
        members[name].to_numpy() for name in ("group", "node", "copies")
    )
    link_counts = np.zeros(len(members), dtype=np.int64)
    roots = np.arange(len(members))
    left_size = len(sides[0])

    def build_interval(group: int, start: int, end: int) -> _Interval:
        start, end = (
            start + np.searchsorted(groups[start:end], group, side)
            for side in ("left", "right")
        )
        vectors = members["vector"][start:end]
        unit_vectors = _to_unit_vectors(vectors, len(vectors[0]))
        return _Interval(
            np.arange(start, end),
            unit_vectors,
            unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]],
        )

    # The data is sorted, so two different blocks can share only the last group of the earlier block.
    candidate_groups = (
        groups[1:][groups[1:] == groups[:-1]]
        if len(sides) == 1
        else groups[left_size:][:1]
    )
    for group in np.intersect1d(candidate_groups, groups[:left_size]):
        left = build_interval(group, 0, left_size)
        right = (
            left if len(sides) == 1 else build_interval(group, left_size, len(members))
        )
        for rows, columns, linked in _links(left, right, min_cosine, leaf_size):
            link_counts[rows] += linked @ copy_counts[columns]
            link_counts[columns] += copy_counts[rows] @ linked
            src, dst = np.nonzero(linked & (roots[rows, None] != roots[columns]))
            if len(src):
                roots = find_component_roots(
                    len(roots), roots[rows[src]], roots[columns[dst]]
                )[roots]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(pa.array(link_counts > 0))


def _links(
    left: _Interval, right: _Interval, min_cosine: float, leaf_size: int
) -> Iterator[_LinkMatrix]:
    """Yield the links between two intervals, or within one, in small batches and without duplicates."""
    (left_low, left_high), (right_low, right_high) = (
        (side.projections.min(axis=0), side.projections.max(axis=0))
        for side in (left, right)
    )
    if np.linalg.norm(
        np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
    ) > _cosine_to_epsilon(min_cosine):
        return
    if len(left.places) < len(right.places):
        left, right = right, left
    if len(left.places) <= leaf_size:
        yield from _compare_intervals(left, right, min_cosine)
        return
    first, second = left.halves()
    pairs = (
        [(first, first), (first, second), (second, second)]
        if left is right
        else [(first, right), (second, right)]
    )
    for sub_left, sub_right in pairs:
        yield from _links(sub_left, sub_right, min_cosine, leaf_size)


def _compare_intervals(
    left: _Interval, right: _Interval, min_cosine: float
) -> Iterator[_LinkMatrix]:
    """Yield the links between two leaf intervals. Only vectors with a nearby projection are compared in full."""
    squared_norms = [(side.projections**2).sum(axis=1) for side in (left, right)]
    scores = left.projections @ right.projections.T
    scores -= squared_norms[1] / 2
    candidates = (
        scores >= (squared_norms[0][:, None] - _cosine_to_epsilon(min_cosine) ** 2) / 2
    )
    if (candidates := np.triu(candidates, 1) if left is right else candidates).any():
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        linked = candidates[rows][:, columns] & (
            left.units[rows] @ right.units[columns].T >= min_cosine
        )
        yield _LinkMatrix(left.places[rows], right.places[columns], linked)


def _summarize_components(nodes: DataFrame, node_links: DataFrame) -> DataFrame:
    """Return `(digest, n_links, component_id)` for the vectors that have links or exact duplicates."""
    components = connected_components(
        node_links.selectExpr("root AS src", "node AS dst").distinct()
    )
    link_totals = (
        node_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = nodes.join(link_totals, "node", "left").selectExpr(
        "digest",
        "id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    component_ids = materialize(
        linked_nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return salted_join(linked_nodes, component_ids, ["root"]).select(
        "digest", "n_links", "component_id"
    )


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise the vectors in double precision, then truncate or zero-pad them to `width` dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = np.cumsum(lengths) - lengths
    # Scaling by a power of two is exact, and prevents overflow and underflow in the sum of squares.
    values = np.ldexp(
        values,
        np.repeat(-np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1], lengths),
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, offsets)), lengths)
    unit_vectors = np.zeros((len(vectors), width))
    unit_vectors[np.arange(width) < lengths[:, None]] = values[
        positions_in_runs(lengths) < width
    ]
    return unit_vectors


def _split_batches_by_values(
    batches: Iterator[pa.RecordBatch], width: int, max_values: int = _MAX_BATCH_VALUES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `max_values` vector components per batch, counting each vector as at least `width`."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        chunks = [
            rows[part]
            for part in slices(
                np.maximum(rows["vector"].value_lengths().to_numpy(), width), max_values
            )
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _cosine_to_epsilon(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine) + _ROUNDING_TOLERANCE
