"""A spanning tree that encodes the DBSCAN clusters at every radius (Campello, Moulavi and Sander, PAKDD 2013).

A point's *core distance* is the smallest radius at which it is a core point. The *mutual reachability distance* of
two points is the maximum of their distance and their core distances. Cutting the minimum spanning tree under this
distance at any radius yields exactly the clusters of core points at that radius.

The tree is exact even though only a few candidate edges per point are considered (after Yao, 1982). Given an edge
`uv`, the points in the same octant that are closer to `u` all lie within the edge's length of each other. If they
number at least `min_samples` together with `u` and `v`, each is a core point at that radius, and a path through it
can replace the edge.

Most candidate edges lie within one block of the `PointTree`. Each block's task keeps only their minimum spanning
forest, since the heaviest edge of a cycle is in no minimum spanning tree. As a result, little more than one edge per
point is stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.block_search import BlockSearch
from blotter.operators.nearest import PointTree
from blotter.operators.skew import salted_join
from blotter.operators.spanning import minimum_forest_mask, minimum_spanning_forest
from blotter.workspace import materialize, materialize_with_metrics, with_size_bound


def build_reachability_tree(
    points: DataFrame, axes: Sequence[str], min_samples: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tree's vertices `(id, weight, core_distance)` and edges `(length, src, dst, place)`.

    `points` are 2D points from `deduplicate_points`. Both results are empty if the total weight is below `min_samples`.
    """
    tree = PointTree.build(points, axes)
    k = max(min_samples - 2, 1)
    vertices = materialize(
        tree.with_kth_distance(min_samples).withColumnRenamed(
            "k_distance", "core_distance"
        )
    )
    block_results, metrics = materialize_with_metrics(
        _search_blocks(tree, vertices, k), open=F.count("eighth")
    )
    edges = block_results.filter("eighth IS NULL").select(
        "src", "dst", "length", "place"
    )
    if metrics["open"]:
        probes = block_results.filter("eighth IS NOT NULL").select(
            "src", "place", "eighth", "probe.*"
        )
        probe_edges = materialize(tree.nearest_by_direction(probes, k))
        for endpoint in ("src", "dst"):
            core_lookup = with_size_bound(
                vertices.selectExpr(
                    f"id AS {endpoint}", f"core_distance AS {endpoint}_core"
                ),
                vertices,
            )
            probe_edges = salted_join(probe_edges, core_lookup, [endpoint])
        edges = edges.union(
            probe_edges.select(
                "src", "dst", F.greatest("distance", "src_core", "dst_core"), "place"
            )
        )
    return vertices.select("id", "weight", "core_distance"), minimum_spanning_forest(
        edges
    )


def _search_blocks(tree: PointTree, vertices: DataFrame, k: int) -> DataFrame:
    """Return each block's minimum spanning forest, plus a `probe` row for each unresolved point and octant (`eighth`).

    A search is unresolved if the `k` nearest neighbours may lie in another block. The four octants of one half-plane
    are sufficient, since for any two points at least one lies in the other's half-plane.
    """
    axes = tree.axes

    def build_forest_and_probes(block: pa.Table, search: BlockSearch) -> pa.Table:
        candidate_edges, probe_tables = [], []

        def build_output_table(src_indices: np.ndarray, **columns: object) -> pa.Table:
            return pa.table(
                {
                    "src": block["id"].take(src_indices),
                    "place": block["slot"].take(src_indices),
                    **columns,
                }
            )

        for octant in range(4):
            result = search.towards(k, octant)
            candidate_edges.append(
                [
                    values[result.is_settled[result.src]]
                    for values in (result.src, result.dst, result.squared)
                ]
            )
            unresolved = np.flatnonzero(~result.is_settled)
            fields = [
                *(block[axis].take(unresolved).combine_chunks() for axis in axes),
                pa.array(result.bound[unresolved]),
            ]
            probe = pa.StructArray.from_arrays(fields, [*axes, "bound"])
            probe_tables.append(
                build_output_table(
                    unresolved,
                    eighth=np.full(len(unresolved), octant, np.int32),
                    probe=probe,
                )
            )
        src, dst, sq_dist = map(np.concatenate, zip(*candidate_edges))
        core_dist = block["core_distance"].to_numpy()
        id_rank = block["id"].to_numpy().argsort().argsort()
        length = np.maximum(
            np.sqrt(sq_dist), np.maximum(core_dist[src], core_dist[dst])
        )
        edge_keys = np.minimum(id_rank[src], id_rank[dst]) * len(block) + np.maximum(
            id_rank[src], id_rank[dst]
        )
        order = np.lexsort((edge_keys, length))
        selected = order[
            minimum_forest_mask(len(block), np.array([src[order], dst[order]]))
        ]
        forest = build_output_table(
            src[selected], dst=block["id"].take(dst[selected]), length=length[selected]
        )
        return pa.concat_tables(
            [forest, *probe_tables], promote_options="default"
        ).combine_chunks()

    probe_expr = f"struct({', '.join(axes)}, 0D AS bound) AS probe"
    schema_df = vertices.selectExpr(
        "id AS src",
        "slot AS place",
        "id AS dst",
        "0D AS length",
        "0 AS eighth",
        probe_expr,
    )
    return tree.per_block(vertices, build_forest_and_probes, schema_df.schema)
