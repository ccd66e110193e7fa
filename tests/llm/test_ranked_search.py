"""Tests for shared multi-query BM25 evaluation against brute-force scoring of each query-document pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.ranked_search import Bm25Params, search
from blotter.llm.sharing import build_sharing_dag
from blotter.schemas import create_local_df
from tests.llm.made_up import (
    bag,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    doc_rows: list[tuple],
    query_rows: list[tuple],
    k: int = 10,
    k1: int = 8,
    b: int = 90,
) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in doc_rows
        if (terms := extract_terms(text))
    ]
    num_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    hits = Counter()
    for item_id, text in query_rows:
        query_terms[item_id].update(extract_terms(text))

    def score_term(term: bytes, counts: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * counts.total() * num_docs // total_length
        return idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))

    for item_id, terms in query_terms.items():
        doc_scores = [
            (doc_id, sum(score_term(term, counts) for term in terms & counts.keys()))
            for doc_id, counts in doc_term_counts
        ]
        top_k = sorted(
            doc_scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
        )[:k]
        hits.update(
            (item_id, rank, *hit)
            for rank, hit in enumerate(top_k, start=1)
            if hit[1] > 0
        )
    return hits


def queries(spark, query_rows: list[tuple]):
    return with_clashing_columns(
        create_local_df(spark, {"item_id": "string", "text": "string"}, query_rows)
    )


def queries_per_term(term_sets: list[set[int]]) -> list[list[int]]:
    return [
        [query for query, terms in enumerate(term_sets) if term in terms]
        for term in sorted(set().union(*term_sets))
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=25))
def test_dag_adds_each_query_term_exactly_once(term_sets):
    term_queries = queries_per_term(term_sets)
    indices = np.arange(len(term_queries))
    scores = build_sharing_dag(term_queries).scores(
        indices, indices, np.ones(len(term_queries), np.int64), len(term_queries)
    )
    assert scores.tolist() == [
        [int(query in query_ids) for query_ids in term_queries]
        for query in range(len(term_sets))
    ]


def test_shared_terms_are_summed_once_across_queries():
    shared_prefix_dag = build_sharing_dag(
        queries_per_term([{*range(30), 100 + query} for query in range(50)])
    )
    assert (shared_prefix_dag.leaves, shared_prefix_dag.additions) == (51, 50)
    rng = random.Random(1)
    overlapping_dag = build_sharing_dag(
        queries_per_term([set(rng.sample(range(16), 10)) for _ in range(300)])
    )
    assert len(overlapping_dag.levels) > 1 and overlapping_dag.additions < 300 * 9 / 2


@pytest.mark.parametrize("block_bytes", [2**21, 5_000])
def test_ranking_matches_brute_force_for_any_block_size(
    spark, at_any_size, block_bytes
):
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 6), rng.choice(["aa", "cc"])))
        for doc_id in range(100, 400)
    ]
    rows += [
        *make_edge_case_rows(),
        *((doc_id, rows[0][1]) for doc_id in range(700, 550, -1)),
        (None, rows[1][1]),
    ]
    query_rows = [(f"q{i}", prose(rng, 1, rng.choice(["aa", "cc"]))) for i in range(30)]
    query_rows += [
        ("copies", rows[0][1]),
        ("tie", rows[1][1]),
        ("twice", "ka LO"),
        ("twice", "ka LO"),
        ("twice", "mi_na"),
    ]
    query_rows += [
        (None, "One"),
        ("null", None),
        ("empty", ""),
        ("unknown", "zzz"),
        ("wide", "ΟΔΟΣ İ 漢字 12"),
    ]
    query_rows += [("long", prose(rng, 300))]
    hits_df = search(
        documents(spark, rows).repartition(5),
        queries(spark, query_rows),
        block_bytes=block_bytes,
    )
    assert bag(hits_df) == brute_force(rows, query_rows)


def test_top_k_and_bm25_params_are_configurable(spark):
    rows = make_edge_case_rows()
    query_rows = [("a", "ka lo mi one")]
    hits_df = search(
        documents(spark, rows),
        queries(spark, query_rows),
        k=3,
        formula=Bm25Params(12, 75),
    )
    assert bag(hits_df) == brute_force(rows, query_rows, k=3, k1=12, b=75)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [("a", "ka")]), ([(1, None)], [("a", "ka")]), ([(1, "ka")], [])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, rows, items):
    hits_df = search(documents(spark, rows), queries(spark, items))
    assert (
        hits_df.columns == ["item_id", "rank", "doc_id", "score"]
        and hits_df.count() == 0
    )
