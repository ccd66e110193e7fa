"""Exact DBSCAN (Ester et al., KDD 1996) as joins and aggregations over a grid (Gan and Tao, SIGMOD 2015).

Cells are small enough that all points in a cell are neighbours. In a *dense* cell, one that reaches `min_samples` on
its own, every point is therefore a core point of the same cluster, so the cell collapses into a single graph node.
Each point in any other cell is a separate node. The geometry bounds the degree of every node, so the graph grows
with the area the data covers rather than quadratically with its density.

With a single Euclidean radius and a single `min_samples`, rows are partitioned into tiles and each task builds its
tile's graph locally. The join-based path then handles only the tiles that are too large for one task.

Labels are independent of row order and partitioning. A cluster is identified by its *root*, the smallest key among
its core rows, and a border row adjacent to several clusters is assigned to the one with the smallest root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.cell_graph import CellGraph
from blotter.operators.components import connected_components, merge_components
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import salted_join
from blotter.operators.space import Space
from blotter.operators.tiles import cluster_by_tiles
from blotter.workspace import broadcast_if_small, materialize, materialize_with_metrics

NOISE = -1

# Edges are sorted in bands of this many cells, so that a contiguous range of edges covers a compact area.
_BAND_CELLS = 64


def dbscan(
    rows: DataFrame,
    space: Space,
    min_samples: int | Sequence[int],
    by: Sequence[str] = (),
    *,
    key: str = "id",
    weight: str | None = None,
    label: str | None = "cluster",
    keep_noise: bool = True,
) -> DataFrame:
    """Cluster `rows`, processing all `by` groups in one job, and return every row with these columns added:

    - `is_core`: whether the total weight of its neighbours, including itself, is at least `min_samples`;
    - `root_id`: the root of its cluster, or null for noise;
    - `near_roots`: the roots of all clusters with a core point among its neighbours, in ascending order;
    - `label`: its cluster number, 0-based within each group in root order, or `NOISE`. Pass `None` to skip numbering.

    Rows with the same `key` in a group must have the same position. `weight` names a column of positive integers.
    Rows with a null group or position are noise. If `min_samples` is a sequence, all values share one neighbour
    search, and each row is returned once per value, with that value in the `min_samples` column.

    `rows` may omit axes that are defined by a formula; these are computed on demand instead of being shuffled and
    stored. If `keep_noise` is false, only clustered rows are stored and returned.
    """
    join_based_dbscan = partial(
        _cluster_by_joins,
        space=space,
        min_samples=min_samples,
        by=by,
        key=key,
        weight=weight,
    )
    axes_are_double = all(
        data_type == "double"
        for _, data_type in space.with_axes(rows).select(*space.names).dtypes
    )
    if space.radius is None or isinstance(min_samples, Sequence) or not axes_are_double:
        labelled = join_based_dbscan(rows, label=label)
        return labelled if keep_noise else drop_noise(labelled)
    labelled = cluster_by_tiles(
        rows,
        space,
        min_samples,
        by,
        key,
        weight,
        partial(join_based_dbscan, label=None),
        keep_noise,
    )
    if not label:
        return labelled
    roots = (
        labelled.filter(F.col(key) == F.col("root_id"))
        .select("root_id", *by)
        .distinct()
    )
    cluster_numbers = materialize(
        sort_rows(roots, ["root_id"], by).with_rank("_number").to_frame()
    )
    numbered = salted_join(labelled, cluster_numbers, ["root_id", *by], "left")
    return numbered.selectExpr("*", f"coalesce(int(_number), {NOISE}) AS {label}").drop(
        "_number"
    )


def drop_noise(labelled: DataFrame) -> DataFrame:
    """Return only the rows that `dbscan` assigned to a cluster."""
    return labelled.filter("root_id IS NOT NULL")


def _cluster_by_joins(
    rows: DataFrame,
    space: Space,
    min_samples: int | Sequence[int],
    by: Sequence[str],
    key: str,
    weight: str | None,
    label: str | None,
) -> DataFrame:
    """Run the join-based implementation of `dbscan`, which supports any space and any density."""
    derived_axes = space.missing_axes(rows)
    is_sweep = isinstance(min_samples, Sequence)
    rows = materialize(space.with_axes(rows))
    graph = CellGraph(
        rows, space, max(min_samples) if is_sweep else min_samples, by, key, weight
    )
    nodes = graph.nodes()
    if is_sweep:
        min_samples_col = F.explode(F.lit(list(min_samples)))
        rows, nodes = rows.withColumn("min_samples", min_samples_col), nodes.withColumn(
            "min_samples", min_samples_col
        )
        by = [*by, "min_samples"]
        min_samples = F.col("min_samples")
    nodes, components = _find_core_components(
        graph, nodes.withColumn("_core", F.col("weight") >= min_samples), by
    )
    node_labels = _label_nodes(
        nodes, _numbered(components, by) if label else components, space, by
    )

    # A dense cell's node represents every row in that cell.
    matches_node = " AND ".join(
        f"if(_node.is_cell, NOT isnan({name}), _node.{name} = {name})"
        for name in space.names
    )
    labelled = salted_join(
        space.with_cell(rows),
        node_labels,
        [*space.cell_keys, *by],
        "left",
        condition=matches_node,
    )
    return labelled.selectExpr(
        *(f"`{name}`" for name in rows.columns if name not in derived_axes),
        "coalesce(_core, false) AS is_core",
        "_clusters[0].root AS root_id",
        "coalesce(_clusters.root, array()) AS near_roots",
        *([f"coalesce(int(_clusters[0].number), {NOISE}) AS {label}"] if label else []),
    )


def _find_core_components(
    graph: CellGraph, nodes: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that may belong to a cluster and the connected components of core nodes, both materialized."""
    candidates = nodes.filter("_core OR size(near_cells) + size(near_points) > 1").drop(
        "weight"
    )
    # Point-to-point edges are listed at both endpoints. Each node also adds one, since every node has to be read.
    edge_estimate = F.expr(
        "coalesce(sum(1 + if(_core, size(near_cells) + size(near_points) div 2, 0)), 0)"
    )
    nodes, metrics = materialize_with_metrics(candidates, edges=edge_estimate)
    components = connected_components(
        _core_edges(nodes, graph.space, by), by, most_edges=metrics["edges"]
    )
    links = graph.remaining_links(components, by)
    return nodes, (
        components if links is None else merge_components(components, links, by)
    )


def _label_nodes(
    nodes: DataFrame, clusters: DataFrame, space: Space, by: Sequence[str]
) -> DataFrame:
    """Return each core or border node, keyed by cell and position, with its adjacent clusters sorted in `_clusters`."""
    cluster_expr = (
        "struct(root, number)" if "number" in clusters.columns else "struct(root)"
    )
    clusters = broadcast_if_small(clusters)
    node_cols = ["_node", *by, "_core"]
    nodes = nodes.withColumn("_node", F.struct(*space.names, "is_cell"))
    cores = (
        nodes.filter("_core")
        .selectExpr(*node_cols, "id AS node")
        .join(clusters, ["node", *by])
    )
    non_cores = nodes.filter("NOT _core").selectExpr(
        *node_cols, "explode(concat(near_cells, near_points)) AS node"
    )
    borders = (
        non_cores.join(clusters, ["node", *by])
        .groupBy(*node_cols)
        .agg(F.expr(f"sort_array(collect_set({cluster_expr}))"))
    )
    labels = cores.selectExpr(*node_cols, f"array({cluster_expr}) AS _clusters").union(
        borders
    )
    return materialize(space.with_cell(labels, "_node."))


def _core_edges(nodes: DataFrame, space: Space, by: Sequence[str]) -> DataFrame:
    """Return each edge between core nodes once. Every node has a self-loop, so isolated core nodes are kept."""
    band_key = space.cell_keys[0]
    offset_key = space.cell_keys[:2][-1]
    src_exprs = [
        *by,
        "id AS src",
        f"shiftleft(floor({band_key} / {_BAND_CELLS}), 32) + {offset_key} AS place",
    ]
    cores = space.with_cell(nodes.filter("_core"))
    cell_edges = cores.selectExpr(*src_exprs, "explode(near_cells) AS dst")
    point_edges = cores.selectExpr(*src_exprs, "explode(near_points) AS dst").filter(
        "src <= dst"
    )
    non_cores = (
        broadcast_if_small(nodes).filter("NOT _core").selectExpr(*by, "id AS dst")
    )
    return cell_edges.unionByName(
        point_edges.join(non_cores, ["dst", *by], "left_anti")
    )


def _numbered(components: DataFrame, by: Sequence[str]) -> DataFrame:
    roots = sort_rows(components.filter("node = root").drop("node"), ["root"], by)
    return materialize(
        salted_join(components, roots.with_rank("number").to_frame(), ["root", *by])
    )
