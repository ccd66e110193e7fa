"""Minimum spanning forests using Boruvka's algorithm, and the merge hierarchy derived from a forest.

In each iteration, every component selects its minimum-weight edge and the connected components are merged, which at
least halves their number. Before each iteration, every range partition is pruned to its local spanning forest. This is
safe because the heaviest edge of a cycle is never in a minimum forest, and it removes most redundant edges when nearby
edges share a partition.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import components
from blotter.operators.components import connected_components, find_component_roots
from blotter.operators.skew import salted_join
from blotter.workspace import materialize, scratch_folder, write_and_reload

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of the undirected `edges (src, dst, length, place)`.

    Ties in length are broken by endpoint, so the result does not depend on the partitioning. `place` is a locality
    key that sorts edges that are likely to be connected next to each other.
    """
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    edges = edges.select(
        *endpoints, F.struct("length", *endpoints, "place").alias("edge")
    )
    selected = []
    with scratch_folder(edges.sparkSession) as scratch_dir:
        while True:
            edges = write_and_reload(edges.filter("src != dst"), scratch_dir)
            if (
                num_partitions := math.ceil(edges.count() / components.EDGES_PER_TASK)
            ) <= 1:
                final_edges = _local_spanning_forests(edges.coalesce(1))
                return materialize(
                    reduce(DataFrame.unionByName, selected, final_edges).select(
                        "edge.*"
                    )
                )
            edges = materialize(
                _local_spanning_forests(
                    edges.repartitionByRange(num_partitions, "edge.place", "edge")
                )
            )

            candidates = edges.select(
                F.explode(F.array("src", "dst")),
                F.struct("edge", "src", "dst").alias("offer"),
            )
            min_edges = candidates.groupBy("col").agg(F.min("offer").alias("offer"))
            selected.append(materialize(min_edges.select("offer.*").distinct()))
            merged = _relabel_edges(
                edges,
                connected_components(
                    selected[-1].withColumn("place", F.col("edge.place"))
                ),
            )
            edges = merged.groupBy(*endpoints).agg(F.min("edge").alias("edge"))


def compute_merge_levels(forest: DataFrame, num_levels: int) -> DataFrame:
    """Return `(node, level, root)`: the first level at which each node is connected to a smaller node.

    `root` is the smallest node in the component at that level. Each edge of `forest (src, dst, level, place)` is
    active from its `level` onward, which must be below `num_levels`. The level ranges are bisected repeatedly:
    contracting the lower half of a range relabels the endpoints in its upper half. All ranges are processed in one
    job, so each edge is read about log2(`num_levels`) times and is never replicated per level.
    """
    with scratch_folder(forest.sparkSession) as scratch_dir:
        forest = write_and_reload(forest, scratch_dir)
        num_edges = forest.count()
        for bit in reversed(range((num_levels - 1).bit_length())):
            bisected = forest.withColumn("half", F.shiftright("level", bit))
            lower_half = bisected.filter("half % 2 = 0").withColumn(
                "half", F.col("half") + 1
            )
            roots = connected_components(lower_half, ["half"], most_edges=num_edges)
            forest = write_and_reload(
                _relabel_edges(bisected, roots, ["half"]).drop("half"), scratch_dir
            )
        return connected_components(forest, ["level"], most_edges=num_edges).filter(
            "node != root"
        )


def _relabel_edges(
    edges: DataFrame, roots: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each endpoint with its component root. The joins are salted because large components cause skew."""
    for endpoint in ("src", "dst"):
        joined = salted_join(
            edges.withColumn("node", F.col(endpoint)), roots, ["node", *by], "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("root", "node")).select(
            *edges.columns
        )
    return edges


def _local_spanning_forests(edges: DataFrame) -> DataFrame:
    """Compute the minimum spanning forest of each partition independently."""

    def compute_partition_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(non_empty_batches)
            sort_keys = [
                (name, "ascending") for name in ("length", "src", "dst", "place")
            ]
            table = table.take(
                pc.sort_indices(pa.Table.from_struct_array(table["edge"]), sort_keys)
            )
            endpoints = (
                pa.chunked_array(table["src"].chunks + table["dst"].chunks)
                .combine_chunks()
                .dictionary_encode()
            )
            in_forest = minimum_forest_mask(
                len(endpoints.dictionary), np.array(endpoints.indices).reshape(2, -1)
            )
            yield from table.filter(in_forest).to_batches()

    return edges.mapInArrow(compute_partition_forest, edges.schema)


def minimum_forest_mask(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the edges in the minimum spanning forest. Edges must be sorted by ascending weight."""
    num_edges = endpoints.shape[1]
    in_forest = np.zeros(num_edges, bool)
    active_edges = np.arange(num_edges)
    while len(active_edges := active_edges[np.not_equal(*endpoints[:, active_edges])]):
        min_edges = np.full(num_nodes, num_edges)
        for nodes in endpoints:
            np.minimum.at(min_edges, nodes[active_edges], active_edges)
        selected = min_edges[min_edges < num_edges]
        in_forest[selected] = True
        endpoints[:, active_edges] = find_component_roots(
            num_nodes, *endpoints[:, selected]
        )[endpoints[:, active_edges]]
    return in_forest
