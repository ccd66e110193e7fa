from __future__ import annotations

import random
from itertools import pairwise

import pytest

from blotter.operators.components import NotConvergedError, connected_components
from tests import brute_force

_rng = random.Random(0)
GRAPHS = {
    "sorted path": list(pairwise(range(200))),
    "shuffled path": list(pairwise(_rng.sample(range(200), 200))),
    "star around the largest node": [(99, leaf) for leaf in range(99)],
    "sparse": list({(_rng.randrange(150), _rng.randrange(150)) for _ in range(100)}),
    "lone nodes": [(node, node) for node in range(5)],
}


@pytest.fixture
def edges(spark):
    rows = [(name, *edge) for name, graph in GRAPHS.items() for edge in graph]
    return spark.createDataFrame(rows, "graph string, src bigint, dst bigint")


def test_matches_union_find_in_every_group(edges, at_any_size):
    expected = [
        (name, *assignment)
        for name, graph in GRAPHS.items()
        for assignment in brute_force.components(graph).items()
    ]
    assert sorted(connected_components(edges, ["graph"]).collect()) == sorted(expected)


def test_empty_edges_return_empty_result(edges):
    assert connected_components(edges.filter("false")).collect() == []


def test_raises_when_not_converged(edges, as_if_large):
    with pytest.raises(NotConvergedError):
        connected_components(edges, ["graph"], max_passes=1)
