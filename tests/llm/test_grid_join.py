"""Tests for the epsilon grid order join, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from blotter.llm.grid_join import (
    MAX_DIMENSIONS,
    GridJoinPlan,
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
    compute_principal_axes,
    assign_blocks_to_join_groups,
)
from blotter.schemas import create_local_df
from tests.llm.made_up import bag, min_component_ids, with_clashing_columns


def table(spark, rows=(), component: str = "double"):
    schema = {"vec_id": "bigint", "embedding": f"array<{component}>", "label": "int"}
    return with_clashing_columns(create_local_df(spark, schema, rows))


def brute_force(rows: list[tuple], min_cosine: float) -> Counter:
    valid_rows = [
        (row_index, (label, len(vector)), np.array(vector) / math.hypot(*vector))
        for row_index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(valid_rows, 2)
        if a[1] == b[1] and a[2] @ b[2] >= min_cosine
    ]
    degrees = Counter(row_index for edge in edges for row_index in edge)
    ids = [row[0] for row in rows]
    assignments = enumerate(zip(ids, min_component_ids(ids, edges)))
    return Counter(
        (vec_id, degrees[row_index], component, vec_id == component)
        for row_index, (vec_id, component) in assignments
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    center = rng.normal(size=6)
    vectors = [
        *(rng.normal(size=(300, 6)) * [4, 3, 2, 0.3, 0.2, 0.1]),
        *(center + rng.normal(size=(150, 6)) * 0.15),
        *[center] * 200,
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
    ]
    return [
        *((i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)),
        *((1_000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)),
        *[
            (2_000, [1.0, 1.0, 0.0], 0),
            (2_001, center.tolist(), None),
            (None, center.tolist(), 1),
        ]
        * 2,
        *((3_000 + i, [1.0, i / 100], i // 3 + 5) for i in range(40)),
        (None, [5.0], 0),
    ]


def test_degrees_and_components_match_brute_force(spark, rows):
    assert bag(
        find_near_duplicate_vectors(table(spark, rows), 0.98, ["label"])
    ) == brute_force(rows, 0.98)


def test_small_blocks_and_many_levels_match_brute_force(spark, rows, as_if_large):
    plan = GridJoinPlan(axes=3, block_values=120, fan_out=3, leaf_vectors=4)
    assert bag(
        find_near_duplicate_vectors(table(spark, rows), 0.98, ["label"], plan)
    ) == brute_force(rows, 0.98)


def test_applies_threshold_in_double_precision(spark):
    cosines = (0.98 + 1e-10, 0.98 - 1e-10)
    pairs = [
        (label, vector)
        for label, c in enumerate(cosines)
        for vector in ([1.0, 0.0], [c, math.sqrt(1 - c * c)])
    ]
    vectors = table(
        spark, [(vec_id, vector, label) for vec_id, (label, vector) in enumerate(pairs)]
    )
    assert set(
        bag(
            find_near_duplicate_vectors(vectors, 0.98, ["label"]).filter("n_links > 0"),
            "vec_id",
        )
    ) == {(0,), (1,)}


def test_prunes_distant_and_cross_group_block_pairs(spark):
    group_exprs = ("id DIV 20 AS first_group", "id DIV 20 AS last_group")
    bounding_boxes = spark.range(40).selectExpr(
        "id AS block", *group_exprs, "array(id * 1D) AS low", "array(id + 0.9D) AS high"
    )
    expected = {(block, block) for block in range(40)} | {
        (block, block + 1) for block in range(39) if block != 19
    }
    assert bag(
        find_candidate_block_pairs(bounding_boxes, axes=1, epsilon=0.2, fan_out=4)
    ) == Counter(expected)


@pytest.mark.parametrize("count", [20, 60])
def test_joins_each_block_pair_once_with_bounded_replication(spark, count):
    pairs = list(combinations_with_replacement(range(count), 2))
    candidate_pairs = create_local_df(
        spark, {"left": "bigint", "right": "bigint"}, pairs
    )
    assignments = assign_blocks_to_join_groups(
        spark.range(count).toDF("block"), candidate_pairs, run_blocks=16
    ).collect()
    assert (
        sorted((row.block, partner) for row in assignments for partner in row.partners)
        == pairs
    )
    assert {
        (row.meeting, partner) for row in assignments for partner in row.partners
    } <= {row[:2] for row in assignments}
    assert len(assignments) <= 4 * count


def test_principal_axes_are_ordered_by_descending_variance(spark):
    vectors = np.random.default_rng(2).normal(size=(500, 3)) * [0.01, 0.3, 0.1] + [
        1,
        0,
        0,
    ]
    axes = compute_principal_axes(
        create_local_df(spark, {"vector": "array<double>"}, zip(vectors.tolist())),
        width=3,
        count=2,
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2]


def test_empty_table_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            table(spark, component="float"), 0.98, ["label"]
        ).count()
        == 0
    )


def test_similarity_includes_dimensions_beyond_grid_limit(spark):
    prefix = [1.0] * MAX_DIMENSIONS
    rows = [
        (vec_id, prefix + [tail_value] * 2_000, 0)
        for vec_id, tail_value in enumerate((1.0, 1.01, -1.0, 0.0))
    ]
    rows += [
        (vec_id, [0.0] * MAX_DIMENSIONS + [float(vec_id)] * 2_000, 0)
        for vec_id in (4, 5)
    ]
    assert bag(
        find_near_duplicate_vectors(table(spark, rows), 0.98, ["label"])
    ) == brute_force(rows, 0.98)
