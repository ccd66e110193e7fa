"""Exact batch BM25 top-k search that shares computation across queries.

A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. Scores are
integers, so they do not depend on the order in which partial sums are added.

Queries are processed in blocks of bounded size. Each block scans the corpus twice without shuffling it. The first
scan computes document frequencies. The second fills the accumulators of the block's `SharingDag` one slice of
documents at a time, combines them into scores, and keeps each task's top k. Work is partitioned by document, so
high-frequency terms do not cause skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import (
    map_batches,
    map_texts,
    positions_in_runs,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from blotter.llm.corpus import select_id_and_text
from blotter.llm.sharing import SharingDag, build_sharing_dag
from blotter.operators.ordering import sort_rows
from blotter.workspace import broadcast_if_small, materialize, materialize_with_metrics

# Maximum number of partial sums a task holds in memory at once.
MAX_ACCUMULATOR_CELLS = 2**20
# Per-task results are first merged in this many buckets per query, so no single task has to sort them all.
_MERGE_BUCKETS = 256
# Sentinel term id for the statistics row that holds the corpus totals.
_ALL_TERMS = -1

_SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATOR_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATOR_BYTES),
)
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation `k1` in tenths and length normalization `b` in hundredths."""

    k1_tenths: int = 8
    b_hundredths: int = 90


@dataclass(frozen=True)
class TermStatistics:
    """The number of documents with terms, their total length in terms, and per-term document frequency (`holders`)."""

    documents: int
    length: int
    holders: np.ndarray

    def gains(self, postings: Postings, formula: Bm25Params) -> np.ndarray:
        """Return each posting's contribution to its document's score for any query containing the term."""
        idf = np.floor(
            1000 * np.log((2 * self.documents + 2) / (2 * self.holders + 1))
        ).astype(np.int64)
        b, tf = formula.b_hundredths, postings.counts
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        norms = np.array(
            [
                100 - b + b * n * self.documents // self.length
                for n in postings.lengths.tolist()
            ],
            np.int64,
        )
        return idf[postings.terms] * (
            10**9 * tf // (1000 * tf + formula.k1_tenths * norms[postings.docs])
        )


@dataclass(frozen=True)
class Postings:
    """Term frequencies for a batch of documents, sorted by document, along with each document's length in terms."""

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Postings:
        """Build postings, identifying documents and terms by their index in `texts` and `vocabulary`."""
        term_lists = _split_terms(texts)
        terms = term_lists.flatten()
        doc_indices = term_lists.value_parent_indices().to_numpy()
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        keys, counts = np.unique(
            (doc_indices * len(vocabulary) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        return cls(
            *np.divmod(keys, len(vocabulary)),
            counts,
            np.bincount(doc_indices, minlength=len(texts)),
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    formula: Bm25Params = Bm25Params(),
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return `(item_id, rank, doc_id, score)` for the top `k` documents with a positive score for each query.

    `queries` has columns `(item_id, text)`. Ties are broken by ascending `doc_id`, nulls last. Every row of `docs`
    counts as a document, including duplicates. Rows of `queries` with the same id, including null, form one query
    whose terms are deduplicated. Null or empty texts have no terms and never match. Texts are never truncated, other
    columns are ignored, and the result is empty if either input is empty.

    Each block's terms are broadcast to the executors. A block exceeds `block_bytes` by at most one query, and the
    block size does not affect the results.
    """
    if k < 1:
        raise ValueError(f"At least one document must be asked for, not {k}")
    texts = select_id_and_text(docs)
    items, terms, blocks = _assign_query_ids(queries, block_bytes)
    hits = [
        materialize(
            _search_block(texts, terms.filter(F.col("block") == block), k, formula)
        )
        for block in blocks
    ]
    ranked = reduce(
        DataFrame.union,
        hits or [docs.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int")],
    )
    return ranked.join(broadcast_if_small(items), "query").select(
        "item.item_id", "rank", "doc_id", "score"
    )


def _assign_query_ids(
    queries: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return `(item, query, block)` for each query with terms, those rows exploded by `term`, and the block ids."""
    term = F.explode_outer(map_texts(queries, _split_terms, "array<string>")).alias(
        "term"
    )
    terms = materialize(
        queries.select(F.struct("item_id").alias("item"), term)
        .filter("term IS NOT NULL")
        .distinct()
    )
    sizes = terms.groupBy("item").agg(F.sum(F.octet_length("term") + 8).alias("bytes"))
    ordered = (
        sort_rows(sizes, ["item"])
        .with_position("query")
        .with_running_total("end", F.col("bytes"))
        .to_frame()
    )
    numbered = ordered.selectExpr(
        "item", "query", f"(end - bytes) div {block_bytes} AS block"
    )
    items, metrics = materialize_with_metrics(numbered, blocks=F.collect_set("block"))
    return (
        items,
        terms.join(broadcast_if_small(items), "item"),
        sorted(metrics["blocks"]),
    )


def _search_block(
    texts: DataFrame, query_terms: DataFrame, k: int, formula: Bm25Params
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    term_index = (
        query_terms.groupBy("term")
        .agg(F.collect_list("query").alias("queries"))
        .toArrow()
    )
    first_query = pc.min(pc.list_flatten(term_index["queries"])).as_py()
    vocabulary = sc.broadcast(term_index["term"].combine_chunks())
    statistics = sc.broadcast(_compute_term_statistics(texts, vocabulary))
    queries_by_term = [
        [query - first_query for query in query_ids]
        for query_ids in term_index["queries"].to_pylist()
    ]
    dag = sc.broadcast(build_sharing_dag(queries_by_term))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(len(dag.value.first_summands), k)
        for batch in split_batches_by_bytes(batches):
            postings = Postings.of(batch["text"], vocabulary.value)
            if len(postings.docs):
                for rows, scores in _score_documents(
                    postings, statistics.value.gains(postings, formula), dag.value
                ):
                    top_k.offer(batch["doc_id"][rows], scores)
        yield top_k.to_batch(first_query)

    hits = map_batches(texts, search_partition, _HITS_SCHEMA).withColumn(
        "lane", F.pmod(F.hash("doc_id"), F.lit(_MERGE_BUCKETS))
    )
    for partition_cols in (["query", "lane"], ["query"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    return hits.drop("lane")


def _compute_term_statistics(
    texts: DataFrame, vocabulary: Broadcast[pa.Array]
) -> TermStatistics:
    """Compute corpus statistics. Each task emits one row per term it saw, and the driver collects one row per term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary.value), np.int64)
        num_docs = 0
        num_terms = 0
        for batch in split_batches_by_bytes(batches):
            postings = Postings.of(batch["text"], vocabulary.value)
            np.add.at(doc_freqs, postings.terms, 1)
            num_docs = num_docs + np.count_nonzero(postings.lengths)
            num_terms = num_terms + postings.lengths.sum()
        seen_terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "term": seen_terms,
                "documents": doc_freqs[seen_terms],
                "length": np.zeros_like(seen_terms),
            }
        )
        yield pa.record_batch(
            {"term": [_ALL_TERMS], "documents": [num_docs], "length": [num_terms]}
        )

    partials = map_batches(
        texts.select("text"),
        count_partition,
        "term bigint, documents bigint, length bigint",
    )
    terms, doc_counts, lengths = map(
        np.asarray,
        partials.groupBy("term").sum("documents", "length").toArrow().columns,
    )
    doc_freqs = np.zeros(len(vocabulary.value) + 1, np.int64)
    doc_freqs[terms] = doc_counts
    return TermStatistics(
        int(doc_freqs[_ALL_TERMS]), int(lengths.sum()), doc_freqs[:_ALL_TERMS]
    )


def _score_documents(
    postings: Postings, term_scores: np.ndarray, dag: SharingDag
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of documents, sized to fit the accumulator limit, with their score matrices."""
    slice_size = max(1, MAX_ACCUMULATOR_CELLS // (dag.nodes + len(dag.summands)))
    num_docs = len(postings.lengths)
    for start in range(0, num_docs, slice_size):
        end = min(start + slice_size, num_docs)
        span = slice(*np.searchsorted(postings.docs, [start, end]))
        yield slice(start, end), dag.scores(
            postings.terms[span],
            postings.docs[span] - start,
            term_scores[span],
            end - start,
        )


class _TopKAccumulator:
    """Running top `k` documents per query, stored as columns: query, negated score, null-id flag and document id."""

    def __init__(self, num_queries: int, k: int):
        self.k = k
        self.columns = np.empty((4, 0), np.int64)
        self.entry_scores = np.ones(num_queries, np.int64)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        queries, docs = np.nonzero(scores >= self.entry_scores[:, None])
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        ids = doc_ids.fill_null(0).to_numpy()
        affected = np.isin(self.columns[0], queries)
        candidates = np.hstack(
            [
                self.columns[:, affected],
                [queries, -scores[queries, docs], is_null[docs], ids[docs]],
            ]
        )
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        ranks = positions_in_runs(np.bincount(candidates[0]))
        kth_best = candidates[:, ranks == self.k - 1]
        self.entry_scores[kth_best[0]] = -kth_best[1]
        self.columns = np.hstack(
            [self.columns[:, ~affected], candidates[:, ranks < self.k]]
        )

    def to_batch(self, first_query: int) -> pa.RecordBatch:
        queries, negated_scores, is_null, ids = map(np.ascontiguousarray, self.columns)
        doc_ids = pa.array(ids, mask=is_null > 0)
        return pa.record_batch(
            {
                "query": queries + first_query,
                "doc_id": doc_ids,
                "score": -negated_scores,
            }
        )


def _split_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into normalized terms, returning null for texts with no terms."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip() or None
        for text in to_utf8_bytes(texts)
    ]
    return pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
