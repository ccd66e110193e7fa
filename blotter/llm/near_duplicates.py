"""Near-duplicate text detection using min-max hash LSH, with exact verification on full shingle sets.

1. Texts with identical shingle sets are deduplicated into a single graph node.
2. Nodes that share an LSH bucket are candidates. The smallest node of a bucket is its `leader`, and all buckets with
   the same leader form a candidate group. Candidate pairs are never materialized.
3. Each candidate group is split into bounded-size blocks that all include the leader. A task compares all sets in a
   block exactly and emits only enough edges to connect the similar ones. Most groups fit in one block and are
   resolved at this point.
4. A larger group is also resolved if all its members are now connected. In the remaining groups, two nodes can match
   only if they share one of their rarest shingles (the prefix filter of Xiao et al., 2008). This prunes texts that
   only share a footer, and partitions templated pages by their variable content.
5. Overlapping candidate groups are merged into a `pool`. Its members are compared in block pairs, grouped either by
   candidate group or by rare shingle, whichever replicates less data. Neither drops a candidate pair that can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import (
    map_batches,
    map_groups,
    map_texts,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from blotter.llm.corpus import (
    ROW_KEY_TYPE,
    filter_by_keys,
    row_key,
    sanitized_text,
    exclude_by_keys,
)
from blotter.llm.minmax_hash import (
    MinMaxHasher,
    pairwise_intersection_sizes,
    hash_shingles,
)
from blotter.operators.components import connected_components, find_component_roots
from blotter.operators.skew import salted_join
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Sentinel component id for the members of a candidate group with `is_host` false. Never collides with a node id.
_GUESTS = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their `words`-word shingles have Jaccard similarity >= `percent`%.

    A pair with similarity `s` shares no bucket with probability at most `(1 - s ** band_size) ** bands`. With the
    defaults, that is 2 in a million at the threshold and 5 in a billion at 0.8. A block holds about `block_nodes` texts
    or `block_shingles` shingles, whichever limit is reached first; these two affect the plan but not the result.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    block_nodes: int = 256
    block_shingles: int = 500_000

    def block_share(self) -> Column:
        """Return the fraction of a block's capacity that a node uses."""
        return F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_nodes)
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.
    Null texts and texts without words match nothing. Duplicate rows get the same result, and different texts with the
    same id are treated as different documents. `component_id` is null only if the component has no non-null id. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_canonical_keys(docs, similarity).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id from each `near_duplicates` component."""
    key_counts = (
        _with_canonical_keys(docs, similarity)
        .groupBy("key", F.expr("key = keeper").alias("stays"))
        .count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("NOT stays OR count > 1"), repeated=F.count_if("stays")
    )
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, duplicate_keys.filter("stays")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _with_canonical_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(key, n_shingles, keeper)` for every row, where `keeper` is the smallest key in its component."""
    keyed_docs = docs.select(
        row_key(docs).alias("key"), sanitized_text(docs).alias("text")
    )
    sketches = materialize(_compute_sketches(keyed_docs, similarity))
    unique_sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    unique_sets = unique_sets.agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        F.any_value("buckets").alias("buckets"),
    )
    # Checkpoint so that the generated node ids stay stable.
    nodes = materialize(unique_sets.withColumn("node", F.monotonically_increasing_id()))

    members = materialize(_build_candidate_groups(nodes))
    candidate_keys = materialize(
        nodes.select("node", "key").join(members.select("node").distinct(), "node")
    )
    texts = materialize(
        keyed_docs.join(broadcast_if_small(candidate_keys), "key")
        .select("node", "text")
        .distinct()
    )
    components = broadcast_if_small(_find_components(members, texts, similarity))

    clustered = nodes.join(components, "node", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    clustered = materialize(
        clustered.select("digest", "key", F.coalesce("root", "node").alias("root"))
    )
    canonical_keys = materialize(
        clustered.groupBy("root").agg(F.min("key").alias("keeper"))
    )
    canonical_by_digest = materialize(
        salted_join(clustered, canonical_keys, ["root"]).select("digest", "keeper")
    )
    rows = salted_join(
        sketches.drop("buckets"), canonical_by_digest, ["digest"], "left"
    )
    return rows.select("key", "n_shingles", F.coalesce("keeper", "key").alias("keeper"))


def _compute_sketches(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, a 128-bit digest of its shingle set, and its LSH buckets."""
    hasher = MinMaxHasher(similarity.bands, similarity.band_size)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = [
                hash_shingles(text, similarity.words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": pa.array(
                        [hasher.buckets(shingles) for shingles in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    return map_batches(
        keyed_docs,
        sketch_batches,
        f"key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return `(leader, node, n_shingles)` for the members of each candidate group, including the leader."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return (
        salted_join(node_buckets, shared_buckets, ["bucket"])
        .select("leader", "node", "n_shingles")
        .distinct()
    )


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, root)` for the connected components of all verified matches."""
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum(similarity.block_share())).alias("blocks")
    )
    large_groups, count = materialize_with_count(block_counts.filter("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    )
    block_ids = block_ids.otherwise(
        F.array(F.pmod(F.xxhash64("node", "leader"), num_blocks))
    )
    assignments = salted_join(members, large_groups, ["leader"], "left").withColumn(
        "block", F.explode(block_ids)
    )
    assignments = assignments.select(
        F.xxhash64("leader", "block").alias("meeting"), "node"
    )
    components = connected_components(
        _verify_candidates(assignments, texts, similarity)
    )
    if not count:
        return components

    labeled_members = salted_join(members, large_groups, ["leader"]).join(
        broadcast_if_small(components), "node", "left"
    )
    labeled_members = labeled_members.select(
        "leader", "node", "n_shingles", F.coalesce("root", "node").alias("side")
    )
    unresolved, count = materialize_with_count(
        _filter_unresolved_groups(materialize(labeled_members))
    )
    if not count:
        return components
    shingle_sets = materialize(
        _with_shingle_sets(
            unresolved.drop("leader").distinct().join(texts, "node"), similarity
        )
    )
    prefixes, count = materialize_with_count(
        _select_prefix_shingles(shingle_sets, similarity)
    )
    if not count:
        return components
    candidates = materialize(
        unresolved.join(prefixes.select("node").distinct(), "node")
    )
    assignments = _block_against_block(
        materialize(_build_alternative_groupings(candidates, prefixes)), similarity
    )
    new_edges = _verify_candidates(
        assignments, shingle_sets.select("node", "shingles"), similarity
    )
    return connected_components(
        new_edges.unionByName(components.selectExpr("root AS src", "node AS dst"))
    )


def _filter_unresolved_groups(labeled_members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that still span more than one component (`side`)."""
    groups = labeled_members.groupBy("leader").agg(
        (F.min("side") != F.max("side")).alias("divided")
    )
    return salted_join(
        labeled_members,
        materialize(groups.filter("divided").select("leader")),
        ["leader"],
    )


def _with_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace the `text` column with its hashed `shingles`."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_shingles(text, similarity.words).view(np.int64)
                for text in to_utf8_bytes(texts)
            ]
        )

    return texts.withColumn(
        "shingles", map_texts(texts, compute_shingles, "array<bigint>")
    ).drop("text")


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the prefix filter and return `(crowd, node, side, n_shingles, is_host)`.

    A prefix shingle is one that can be the rarest shingle shared by a matching pair. Together with the node's more
    frequent shingles it must reach the required overlap: a fraction `t` of the node's set for threshold `t`, or
    `2t / (1 + t)` if the node is the smaller of the pair. `is_host` marks nodes that also meet the stricter bound, so
    every match includes at least one. Only shingles that occur in more than one component count. Shingles that occur
    in the same set of nodes, such as those around one rare word, share a group id (`crowd`).
    """
    occurrences = shingle_sets.select(
        "node", "side", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("*").alias("users"),
        F.bit_xor(F.xxhash64("node")).alias("crowd"),
        (F.min("side") != F.max("side")).alias("shared"),
    )
    shared_shingles = salted_join(
        occurrences,
        materialize(shingle_stats.filter("shared").drop("shared")),
        ["shingle"],
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("users"), "crowd")
    ranked = shared_shingles.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("bigint")
    )
    overlap = F.col("overlap")
    scaled_min_overlap = similarity.percent * F.col("n_shingles")
    meets_strict_bound = (100 + similarity.percent) * overlap >= 2 * scaled_min_overlap
    prefixes = ranked.filter(100 * overlap >= scaled_min_overlap).groupBy(
        "crowd", "node", "side", "n_shingles"
    )
    return prefixes.agg(F.bool_or(meets_strict_bound).alias("is_host"))


def _build_alternative_groupings(
    candidates: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Group each pool's nodes by shingle and by band: `(pool, by_shingle, crowd, node, side, n_shingles, is_host)`."""
    pools = connected_components(candidates.selectExpr("leader AS src", "node AS dst"))
    by_shingle = prefixes.withColumn("by_shingle", F.lit(True))
    by_band = candidates.withColumnRenamed("leader", "crowd").selectExpr(
        "*", "true AS is_host", "false AS by_shingle"
    )
    return (
        by_shingle.unionByName(by_band)
        .join(broadcast_if_small(pools), "node")
        .withColumnRenamed("root", "pool")
    )


def _block_against_block(
    groupings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign nodes to block-pair comparisons, keyed by `meeting`, using the cheaper grouping for each pool.

    Every pair of members in a group is compared unless both are in its `main_part`. Blocks outside the main part are
    numbered first, followed by those of the main part.
    """
    group_cols = ["pool", "by_shingle", "crowd"]
    layouts = materialize(_plan_block_layouts(groupings, group_cols, similarity))
    cheapest_groupings = layouts.groupBy("pool").agg(
        F.expr("sum(if(by_shingle, copied, -copied)) < 0 AS by_shingle")
    )
    selected_layouts = materialize(
        salted_join(layouts, materialize(cheapest_groupings), ["pool", "by_shingle"])
    )

    in_main = F.when(F.col("main_part") == _GUESTS, ~F.col("is_host")).otherwise(
        F.col("side") == F.col("main_part")
    )
    node_hash = F.xxhash64("node")
    other_blocks = F.col("other_blocks")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, "main_blocks")).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + F.col("main_blocks"))
        - 1,
    )
    assignments = salted_join(groupings, selected_layouts, group_cols).withColumn(
        "block", block
    )
    assignments = assignments.withColumn("partner", F.explode(partner_blocks)).filter(
        "block != partner"
    )
    block_pair_key = F.xxhash64(
        *group_cols, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select(block_pair_key.alias("meeting"), "node")


def _plan_block_layouts(
    groupings: DataFrame, group_cols: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Compute block counts and replication cost (`copied`, in blocks) for each group that needs comparisons.

    `main_part` is the largest subset whose members need not be compared with each other: either a single component or
    all members with `is_host` false.
    """
    size_aggs = F.sum(similarity.block_share()).alias("load"), F.count("*").alias(
        "nodes"
    )
    component_sizes = groupings.groupBy(*group_cols, "side").agg(*size_aggs)
    non_host_sizes = (
        groupings.filter("NOT is_host")
        .groupBy(*group_cols, F.lit(_GUESTS).alias("side"))
        .agg(*size_aggs)
    )
    total_aggs = (
        F.sum(F.when(F.col("side") != _GUESTS, F.col(name))).alias(name)
        for name in ("load", "nodes")
    )
    group_stats = (
        component_sizes.union(non_host_sizes)
        .groupBy(*group_cols)
        .agg(F.expr("max(struct(load, nodes, side)) AS main"), *total_aggs)
    )
    main_load = F.col("main.load")
    other_load = F.col("load") - F.col("main.load")
    return group_stats.filter("nodes > main.nodes").select(
        *group_cols,
        F.col("main.side").alias("main_part"),
        F.ceil(main_load).alias("main_blocks"),
        F.ceil(other_load).alias("other_blocks"),
        (
            main_load * F.ceil(other_load)
            + other_load * (F.ceil(other_load) + F.ceil(main_load) - 1)
        ).alias("copied"),
    )


def _verify_candidates(
    assignments: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each `meeting` key and return at most one `(src, dst)` edge per assignment.

    `contents` holds each node's `text`, which is cheaper to shuffle, or its `shingles` if already computed.
    """

    def find_spanning_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        if "shingles" in group.column_names:
            shingle_sets = [
                shingles.values.to_numpy() for shingles in group["shingles"]
            ]
        else:
            shingle_sets = [
                hash_shingles(text, similarity.words)
                for text in to_utf8_bytes(group["text"])
            ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = pairwise_intersection_sizes(shingle_sets)
        is_similar = 100 * intersections >= similarity.percent * (
            sizes[:, None] + sizes - intersections
        )
        nodes = group["node"].to_numpy()
        roots = nodes[
            find_component_roots(len(nodes), *np.nonzero(np.triu(is_similar, 1)))
        ]
        return pa.table({"src": roots[roots != nodes], "dst": nodes[roots != nodes]})

    assigned_contents = salted_join(
        materialize(assignments), contents, ["node"], cost=similarity.block_nodes
    )
    return map_groups(
        assigned_contents, "meeting", find_spanning_edges, "src bigint, dst bigint"
    ).distinct()
