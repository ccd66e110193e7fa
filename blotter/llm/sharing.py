"""Common subexpression elimination across bag-of-words queries, using a DAG of partial sums.

A score is a sum over terms, so queries with terms in common can reuse the sum over those terms. Shared term sets are
mined in two steps. First, terms used by exactly the same queries are grouped into a *leaf*. Then, level by level,
pairs of nodes that co-occur in several queries are merged into new nodes, most frequent pairs first (Paar, ISIT 1997).
Each query ends up as the sum of a few disjoint nodes, and each node is computed once per document regardless of how
many queries depend on it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.batches import lengths_to_offsets

# With a query's nodes sorted by frequency, each is paired with at most this many of its successors. This keeps mining
# linear in query length. It only limits how much work is shared and never affects the scores.
_MAX_PAIR_CANDIDATES = 6


@dataclass(frozen=True)
class SharingDag:
    """DAG of partial sums, numbered from the leaves up. Each level lists the two operands of each of its nodes."""

    leaf_of_term: np.ndarray
    leaves: int
    levels: Sequence[np.ndarray]
    summands: np.ndarray
    """The node ids of each query, concatenated in query order."""
    first_summands: np.ndarray

    @property
    def nodes(self) -> int:
        """The number of partial sums per document."""
        return self.leaves + sum(map(len, self.levels))

    @property
    def additions(self) -> int:
        """The number of additions needed to compute all of a document's scores from the leaves."""
        return self.nodes - self.leaves + len(self.summands) - len(self.first_summands)

    def scores(
        self,
        terms: np.ndarray,
        docs: np.ndarray,
        term_scores: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Compute the query-by-document score matrix from the score contribution of each `(term, doc)` posting."""
        accumulators = np.zeros((self.nodes, num_docs), np.int64)
        np.add.at(
            accumulators.reshape(-1),
            self.leaf_of_term[terms] * num_docs + docs,
            term_scores,
        )
        offset = self.leaves
        for pairs in self.levels:
            accumulators[offset : offset + len(pairs)] = (
                accumulators[pairs[:, 0]] + accumulators[pairs[:, 1]]
            )
            offset += len(pairs)
        return np.add.reduceat(accumulators[self.summands], self.first_summands)


def build_sharing_dag(queries_by_term: Sequence[Collection[int]]) -> SharingDag:
    """Build the DAG from the ids of the queries that use each term. Query ids must be consecutive from 0."""
    leaves: dict[frozenset[int], int] = {}
    leaf_of_term = [
        leaves.setdefault(frozenset(queries), len(leaves))
        for queries in queries_by_term
    ]
    queries_by_node = [set(queries) for queries in leaves]
    levels = []
    while pairs := _merge_shared_pairs(queries_by_node):
        levels.append(np.array(pairs))
    summands = [
        nodes
        for _, nodes in sorted(_nodes_by_query(queries_by_node, fewest_users=1).items())
    ]
    offsets = lengths_to_offsets([len(nodes) for nodes in summands])[:-1]
    return SharingDag(
        np.array(leaf_of_term), len(leaves), levels, np.concatenate(summands), offsets
    )


def _merge_shared_pairs(queries_by_node: list[set[int]]) -> list[tuple[int, int]]:
    """Add one level of nodes and return their operands, updating the queries that use each node directly in place."""
    pair_counts = Counter(
        (left, right)
        for nodes in _nodes_by_query(queries_by_node, fewest_users=2).values()
        for position, left in enumerate(nodes, start=1)
        for right in nodes[position : position + _MAX_PAIR_CANDIDATES]
    )
    pairs = []
    for (left, right), count in pair_counts.most_common():
        # Defer a pair to the next level if earlier merges have already covered most of its queries.
        if count > 1 and len(
            shared_queries := queries_by_node[left] & queries_by_node[right]
        ) > max(1, count // 2):
            queries_by_node[left] -= shared_queries
            queries_by_node[right] -= shared_queries
            queries_by_node.append(shared_queries)
            pairs.append((left, right))
    return pairs


def _nodes_by_query(
    queries_by_node: Sequence[set[int]], fewest_users: int
) -> dict[int, list[int]]:
    """Map each query to its direct nodes, most used first, skipping nodes with fewer than `fewest_users` queries."""
    nodes = defaultdict(list)
    for node, queries in sorted(
        enumerate(queries_by_node), key=lambda entry: -len(entry[1])
    ):
        if len(queries) >= fewest_users:
            for query in queries:
                nodes[query].append(node)
    return nodes
