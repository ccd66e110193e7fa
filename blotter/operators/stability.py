"""Select the most stable density clusters across a sequence of radius levels.

This is the cluster selection of HDBSCAN (Campello, Moulavi and Sander, PAKDD 2013). The hierarchy comes from a single
`build_reachability_tree` call, so the neighbour search runs once regardless of the number of radii. A point enters the
hierarchy at the level where it becomes a core point; higher levels track only its cluster.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.reachability import build_reachability_tree
from blotter.operators.skew import salted_join
from blotter.operators.space import double
from blotter.operators.spanning import compute_merge_levels
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    with_size_bound,
)


def build_radius_levels(
    points: DataFrame, axes: Sequence[str], min_samples: int
) -> list[float]:
    """Return power-of-two radii that cover all distance scales in the output of `deduplicate_points`.

    The first radius is one at which no grid cell contains `min_samples` distinct locations, so a single high-volume
    address does not set the scale. At the last radius, all points are neighbours and no further merges are possible.
    """
    extent = math.hypot(
        *(
            span or 0
            for span in points.select(
                *(F.max(axis) - F.min(axis) for axis in axes)
            ).first()
        )
    )
    if not extent:
        return [1.0]
    max_exponent = math.ceil(math.log2(extent))
    dense_threshold = max(2, min(min_samples, points.count()))

    def has_dense_cell(exponent: int) -> bool:
        cell_counts = points.groupBy(
            *(F.rint(F.col(axis) / 2.0**exponent) for axis in axes)
        ).count()
        return not cell_counts.filter(F.col("count") >= dense_threshold).isEmpty()

    exponents = range(max_exponent - sys.float_info.mant_dig, max_exponent + 1)
    start = max(bisect_left(exponents, True, key=has_dense_cell) - 1, 0)
    return [2.0**exponent for exponent in exponents[start:]]


def select_stable_clusters(
    points: DataFrame, axes: Sequence[str], radii: Sequence[float], min_samples: int
) -> DataFrame:
    """Return `(id, root_id, radius, stability)` for each point in a selected cluster.

    `points` is the output of `deduplicate_points`. As the radius grows, clusters of core points gain weight and merge.
    A cluster's stability is its weight summed over the range of densities, `1 / radius`, in which it does not merge
    with another cluster of at least `min_samples` weight. A merged cluster is selected if it is at least as stable as
    the best selection among its subclusters.
    """
    radii = sorted(radii)

    def radius_level(distance_col: str) -> Column:
        return F.expr(
            " + ".join(f"int({distance_col} > {double(radius)})" for radius in radii)
        )

    cores, tree = build_reachability_tree(points, axes, min_samples)
    edges = (
        tree.withColumn("level", radius_level("length"))
        .filter(F.col("level") < len(radii))
        .drop("length")
    )
    merges = compute_merge_levels(edges, len(radii)).selectExpr(
        "node AS id", "level AS last", "root AS parent"
    )
    # A point is a cluster root from level `first` until it merges into its `parent` at level `last`.
    nodes = materialize(
        cores.select("id", "weight", radius_level("core_distance").alias("first")).join(
            merges, "id", "left"
        )
    )

    candidates = (
        _accumulate_stability(nodes, radii, min_samples)
        .filter("stability > 0 AND stability >= parts")
        .groupBy("root_id")
    )
    top_candidates = materialize(
        candidates.agg(F.max(F.struct("rung", "root_id", "stability")).alias("choice"))
    )
    radius = f"array({', '.join(map(double, radii))})[choice.rung] AS radius"
    return _assign_selected_clusters(nodes, top_candidates, len(radii)).selectExpr(
        "id", "choice.root_id", radius, "choice.stability"
    )


def _accumulate_stability(
    nodes: DataFrame, radii: Sequence[float], min_samples: int
) -> DataFrame:
    """Return each level's clusters with their cumulative `stability` and the best subcluster total in `parts`."""
    new_cores = nodes.groupBy(
        "first", F.expr("if(last = first, parent, id) AS root_id")
    )
    new_cores = materialize(new_cores.agg(F.sum("weight").alias("mass")))
    merges = broadcast_if_small(
        materialize(
            nodes.filter("last > first").selectExpr("id AS root_id", "last", "parent")
        )
    )

    level_dfs = []
    for level, (density, next_density) in enumerate(
        pairwise([*(1 / radius for radius in radii), 0.0])
    ):
        subclusters = new_cores.filter(F.col("first") == level).selectExpr(
            "root_id", "mass", "0D AS stability", "0D AS parts"
        )
        if level_dfs:
            previous = level_dfs[-1].join(
                merges.filter(F.col("last") == level), "root_id", "left"
            )
            subclusters = subclusters.union(
                previous.selectExpr(
                    "coalesce(parent, root_id)", "mass", "stability", "parts"
                )
            )
        # Clusters below `min_samples` weight have zero stability, so absorbing one does not start a new cluster.
        is_continuation = "count_if(stability > 0) = 1"
        gain = f"sum(mass) * {double(density - next_density)}"
        clusters = subclusters.groupBy("root_id").agg(
            F.expr("sum(mass) AS mass"),
            F.expr(
                f"if(sum(mass) >= {min_samples}, {gain}, 0) + if({is_continuation}, max(stability), 0) AS stability"
            ),
            F.expr(
                f"if({is_continuation}, max(parts), sum(greatest(stability, parts))) AS parts"
            ),
        )
        level_dfs.append(materialize(clusters.withColumn("rung", F.lit(level))))
    return reduce(DataFrame.union, level_dfs)


def _assign_selected_clusters(
    nodes: DataFrame, top_candidates: DataFrame, num_levels: int
) -> DataFrame:
    """Return `(id, choice)`, assigning each point to the highest-level candidate cluster that contains it.

    That cluster contains all of the point's other candidates. `top_candidates` has the highest-level candidate per
    root, which covers the points merged into that root by that level. Each point is resolved through its ancestors.
    The parent nodes, which are far fewer, are resolved first by pointer jumping, so the number of joins is
    logarithmic in `num_levels`.
    """

    def jump_pointers(df: DataFrame, parents: DataFrame) -> DataFrame:
        lookup = parents.selectExpr(
            "id AS parent", "parent AS next_parent", "choice AS next_choice"
        )
        joined = salted_join(df, with_size_bound(lookup, parents), ["parent"], "left")
        return joined.selectExpr(
            "id", "next_parent AS parent", "coalesce(next_choice, choice) AS choice"
        )

    inherited = salted_join(
        nodes.withColumnRenamed("parent", "root_id"),
        top_candidates,
        ["root_id"],
        "left",
    )
    inherited = materialize(
        inherited.selectExpr(
            "id", "root_id AS parent", "if(choice.rung >= last, choice, NULL) AS choice"
        )
    )
    parents = materialize(
        inherited.join(
            inherited.selectExpr("parent AS id").distinct(), "id", "left_semi"
        )
    )
    for _ in range((num_levels - 1).bit_length()):
        parents, metrics = materialize_with_metrics(
            jump_pointers(parents, parents), climbing=F.count("parent")
        )
        if not metrics["climbing"]:
            break
    inherited = jump_pointers(inherited, parents)
    root_choices = top_candidates.selectExpr("root_id AS id", "choice AS own_choice")
    return (
        inherited.join(root_choices, "id", "left")
        .selectExpr("id", "coalesce(choice, own_choice) AS choice")
        .dropna()
    )
