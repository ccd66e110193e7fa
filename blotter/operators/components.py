"""Connected components by iterative local contraction.

Each pass range-partitions the edges into partitions of bounded size and contracts each one to its local components.
Only nodes that appear in several partitions produce edges for the next pass. When nearby edges share a partition, as
in a spatial graph, there are few such boundary nodes, so the pass count barely depends on component size or diameter.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.skew import salted_join
from blotter.workspace import materialize, materialize_with_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000
MAX_ITERATIONS = 60


class NotConvergedError(RuntimeError):
    """Raised when an iterative operator reaches its iteration limit. Partial results are never returned."""


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    *,
    most_edges: int | None = None,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return one `(by..., node, root)` row per node of the distinct `edges`; `root` is the component's smallest node.

    `edges` has `src` and `dst` columns of any orderable type. Each `by` group is a separate graph, and a self-loop
    retains an isolated node. An optional `place` column is a sort key that co-locates edges likely to be connected.
    `most_edges` is an optional upper bound on the edge count that lets small graphs skip the counting pass.
    """
    edges = edges.select(
        *by,
        "src",
        "dst",
        "place" if "place" in edges.columns else F.col("src").alias("place"),
    )
    contractions = []
    for _ in range(max_passes):
        if most_edges is None or most_edges > EDGES_PER_TASK:
            edges, most_edges = materialize_with_count(edges)
        num_partitions = math.ceil(most_edges / EDGES_PER_TASK)
        if num_partitions <= 1:
            return _propagate_roots(
                materialize(_contract_partitions(edges.coalesce(1), by).drop("place")),
                contractions,
                by,
            )
        local_roots = _contract_partitions(
            edges.repartitionByRange(num_partitions, *by, "place", "src", "dst"), by
        )
        # A node has one row for each partition it appears in.
        window = Window.partitionBy("node", *by).orderBy("root")
        local_roots = materialize(
            local_roots.withColumns(
                {
                    "lowest": F.first("root").over(window),
                    "sighting": F.row_number().over(window),
                }
            )
        )
        contractions.append(
            local_roots.filter("sighting = 1").select(*by, "node", "root")
        )
        boundary_edges = local_roots.filter("root != lowest").groupBy(
            *by, F.col("lowest").alias("src"), F.col("root").alias("dst")
        )
        edges = boundary_edges.agg(F.min("place").alias("place"))
    raise NotConvergedError(f"Components were still merging after {max_passes} passes")


def merge_components(
    components: DataFrame, root_edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the `components` whose roots are connected by `root_edges`."""
    return _propagate_roots(connected_components(root_edges, by), [components], by)


def _propagate_roots(
    roots: DataFrame, contractions: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Propagate the final roots back to the nodes contracted in each earlier pass."""
    for contraction in reversed(contractions):
        root_mapping = materialize(
            roots.selectExpr(*by, "node AS root", "root AS final")
        )
        joined = salted_join(contraction, root_mapping, ["root", *by], "left")
        roots = materialize(
            joined.select(*by, "node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def _contract_partitions(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the connected components within each partition, returning `(by..., node, place, root)`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(non_empty_batches)
            endpoints = pa.concat_tables(
                pa.table(
                    {
                        **{key: table[key] for key in by},
                        "node": table[endpoint_col],
                        "place": table["place"],
                    }
                )
                for endpoint_col in ("src", "dst")
            )
            first_indices, codes = factorize_keys(endpoints, [*by, "node"])
            nodes = endpoints.take(first_indices)
            roots = find_component_roots(len(nodes), *np.split(codes, 2))
            yield from nodes.append_column(
                "root", nodes["node"].take(roots)
            ).to_batches()

    schema = edges.selectExpr(
        *by, "src AS node", "place", "src AS root"
    ).schema.toNullable()
    return edges.mapInArrow(contract_partition, schema)


def factorize_keys(
    table: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct keys as integers in ascending order. Return each code's first row index and each row's code."""
    codes = np.zeros(len(table), dtype=np.int64)
    for key in keys:
        ranks = (
            pc.rank(table[key].combine_chunks(), tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        _, first_indices, codes = np.unique(
            codes * (len(table) + 1) + ranks, return_index=True, return_inverse=True
        )
    return first_indices, codes


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node in `range(num_nodes)`."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
