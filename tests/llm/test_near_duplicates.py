"""Tests for the min-max hash estimator, and for near-duplicate clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from blotter.llm import near_duplicates as operator
from blotter.llm.minmax_hash import MinMaxHasher, pairwise_intersection_sizes
from blotter.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.made_up import (
    bag,
    documents,
    make_edge_case_rows,
    min_component_ids,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(rows: list[tuple]) -> Counter:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]
    assignments = zip(ids, shingle_sets, min_component_ids(ids, edges))
    return Counter(
        (doc_id, len(shingle_set), component, doc_id == component)
        for doc_id, shingle_set, component in assignments
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)

    def replace_random_words(tokens: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(tokens)
        ]

    base, footer, long_text, boundary_text = (
        words(rng, count, "bb") for count in (150, 60, 400, 104)
    )
    texts = [
        *[base] * 60,
        *(replace_random_words(base, rng.randint(1, 7)) for _ in range(70)),
        *(words(rng, rng.randint(5, 30)) + footer for _ in range(50)),
        *(long_text[start : start + 100] for start in range(0, 300, 12)),
        # Exactly at the Jaccard threshold, and one shingle below it.
        *(boundary_text, boundary_text[:79], boundary_text[26:]),
        *(["a", "b"], ["A", "b"], ["b", "a"], ["é"], ["É"]),
    ]
    rng.shuffle(texts)
    return make_edge_case_rows() + [
        (100 + i, " ".join(text)) for i, text in enumerate(texts)
    ]


def test_clusters_match_brute_force(spark, rows):
    assert bag(near_duplicates(documents(spark, rows))) == brute_force(rows)


def test_multi_block_buckets_match_brute_force(spark, rows, as_if_large):
    assert bag(
        near_duplicates(documents(spark, rows), SimilarityConfig(block_nodes=4))
    ) == brute_force(rows)


def test_finds_pairs_not_linked_through_bucket_leader(spark):
    """Duplicate pairs mostly share text common to all documents, so two single-hash bands put them only in large buckets."""
    rng = random.Random(2)
    common_prefix = words(rng, 2_000, "bb")
    suffixes = [words(rng, 14, "cc") for _ in range(30)]
    docs = documents(
        spark,
        enumerate(
            " ".join(common_prefix + suffix[:length])
            for suffix in suffixes
            for length in (13, 14)
        ),
    )
    actual = near_duplicates(
        docs, SimilarityConfig(percent=99, bands=2, band_size=1, block_nodes=4)
    )
    assert set(bag(actual, "doc_id", "component_id")) == {
        (doc_id, doc_id - doc_id % 2) for doc_id in range(60)
    }


def make_templated_pages(count: int, values: int) -> list[tuple]:
    """Generate 200-word pages from one template that differ only in 10 slots."""
    rng = random.Random(3)

    def make_page() -> str:
        return " ".join(
            f"v{rng.randrange(values)}" if position % 20 == 2 else f"w{position}"
            for position in range(200)
        )

    return [(doc_id, make_page()) for doc_id in range(count)]


def test_templated_pages_match_brute_force(spark):
    pages = make_templated_pages(500, values=18)
    rows = [
        (doc_id, " ".join(text.split()[: 200 - doc_id % 7 * 3]))
        for doc_id, text in pages
    ]
    expected = brute_force(rows)
    assert 5 < sum(not is_kept for *_, is_kept in expected) < 400
    assert (
        bag(near_duplicates(documents(spark, rows), SimilarityConfig(block_nodes=16)))
        == expected
    )


def test_templated_pages_have_bounded_join_replication(spark, monkeypatch):
    original_assign = operator._block_against_block
    assignments = []
    monkeypatch.setattr(
        operator,
        "_block_against_block",
        lambda *args: assignments.append(original_assign(*args)) or assignments[-1],
    )
    assert (
        near_duplicates(
            documents(spark, make_templated_pages(2_000, values=50))
        ).count()
        == 2_000
    )
    assert assignments[0].count() <= 12 * 2_000


def test_keeps_one_row_per_cluster(spark, rows):
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and bag(deduplicated) <= bag(docs)
    assert bag(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_kept in brute_force(rows) if is_kept
    )


def test_empty_table_returns_no_rows(spark):
    assert near_duplicates(documents(spark)).count() == 0


def test_estimator_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHasher(bands=16, band_size=4)
    unions = rng.integers(2**64, size=(4_000, 4), dtype=np.uint64)
    estimates = [
        np.mean(hasher.signature(union[:3]) == hasher.signature(union[1:]))
        for union in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 64


def test_pairs_at_threshold_share_lsh_bucket():
    rng = np.random.default_rng(1)
    hasher = MinMaxHasher(SimilarityConfig.bands, SimilarityConfig.band_size)
    unions = rng.integers(2**64, size=(500, 2_400), dtype=np.uint64)
    collision_counts = [
        np.sum(hasher.buckets(union[:2_100]) == hasher.buckets(union[300:]))
        for union in unions
    ]
    assert min(collision_counts) > 0 and np.mean(collision_counts) == pytest.approx(
        48 * 0.75**5, rel=0.05
    )


def test_pairwise_intersection_sizes_are_exact():
    rng = np.random.default_rng(2)
    sets = [
        np.unique(rng.integers(15_000, size=size, dtype=np.uint64))
        for size in (1, 50, 9_000, 20_000, 20_000)
    ]
    actual = pairwise_intersection_sizes(sets)
    assert all(
        actual[a, b] == len(np.intersect1d(sets[a], sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
