"""Tests for the CRF against brute-force enumeration, and for the quality classifier on held-out texts."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from blotter.llm.crf import LinearChainCrf, negative_log_likelihood
from blotter.llm.line_features import NUM_FEATURES, extract_line_features
from blotter.llm.quality import (
    fit_quality_model,
    filter_good_documents,
    label_lines,
    score_quality,
)
from blotter.schemas import create_local_df
from tests.llm.made_up import bag, documents, junk, make_edge_case_rows, prose

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def enumerate_label_probabilities(
    model: LinearChainCrf, features: np.ndarray
) -> dict[tuple[int, ...], float]:
    """Return the probability of every possible label sequence for a single chain."""
    padded = np.pad(features, ((1, 1), (0, 0))) @ model.weights
    scores = padded[:-2, 0] + padded[1:-1, 1] + padded[2:, 2]
    potentials = {
        labels: np.exp(
            scores @ labels + sum(model.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: potential / sum(potentials.values())
        for labels, potential in potentials.items()
    }


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 7, 0, 2, 5])
    model = LinearChainCrf(rng.normal(size=(3, 3)), rng.normal(size=(2, 2)))
    return model, rng.normal(size=(15, 3)), rng.integers(2, size=15), lengths


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCrf:
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(1, 8)))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (1, 0),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, [*rows, (2, None), (None, "x")]),
        create_local_df(spark, LABELS_SCHEMA, labels),
    )


def test_marginals_and_likelihood_match_enumeration(chains):
    model, features, labels, lengths = chains
    marginals, loss = [], 0.0
    for indices in np.split(
        np.arange(len(labels)), np.cumsum(lengths[lengths > 0])[:-1]
    ):
        probs = enumerate_label_probabilities(model, features[indices])
        marginals += list(
            sum(
                prob * np.array(label_sequence)
                for label_sequence, prob in probs.items()
            )
        )
        loss -= np.log(probs[tuple(labels[indices])])
    assert model.marginals(features, lengths) == pytest.approx(marginals)
    assert negative_log_likelihood(*chains)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences(chains):
    loss, gradient = negative_log_likelihood(*chains)
    for parameters, grads in (
        (chains[0].weights, gradient.weights),
        (chains[0].transitions, gradient.transitions),
    ):
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            assert (negative_log_likelihood(*chains)[0] - loss) / 1e-6 == pytest.approx(
                grads[index], abs=1e-4
            )
            parameters[index] -= 1e-6


def test_batched_features_match_per_text_features():
    texts = [text or "" for _, text in make_edge_case_rows()]
    batch_features = extract_line_features(texts).features
    assert batch_features.shape[1] == NUM_FEATURES
    assert np.array_equal(
        batch_features,
        np.concatenate([extract_line_features([text]).features for text in texts]),
    )


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(2)
    docs_df = documents(
        spark,
        [
            (doc_id, prose(rng, 4) if doc_id % 2 else junk(rng, 4))
            for doc_id in range(100)
        ],
    )
    assert set(bag(score_quality(docs_df, model), "doc_id", "predicted")) == {
        (n, n % 2) for n in range(100)
    }
    assert bag(filter_good_documents(docs_df, model)) == bag(
        docs_df.filter("doc_id % 2 = 1")
    )


def test_score_is_length_weighted_mean_of_line_probabilities(spark, model):
    rng = random.Random(3)
    docs_df = documents(spark, [(1, f"{prose(rng, 12)}\n \n{junk(rng, 8)}")])
    lines = sorted(label_lines(docs_df, model).collect(), key=lambda line: line.line)
    assert [line.line for line in lines] == [*range(12), *range(13, 21)]
    assert all(line.good for line in lines[:11]) and not any(
        line.good for line in lines[12:]
    )
    expected = np.average(
        [line.probability for line in lines],
        weights=[len(line.text.strip()) for line in lines],
    )
    assert score_quality(docs_df, model).first().score == pytest.approx(expected)


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(4)
    good_text = prose(rng, 10_000)
    bad_text = junk(rng, 3_000)
    scored_df = score_quality(
        documents(spark, [(1, f"{good_text}\n{bad_text}")]), model
    )
    assert scored_df.select("score").first().score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.02
    )


def test_scores_edge_case_rows(spark, model):
    scored_rows = score_quality(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}
    assert [row.predicted for row in scored_rows if row.doc_id in (5, 7)] == [1] * 4
    assert score_quality(documents(spark), model).count() == 0


@pytest.mark.parametrize("part_chars", [30, 1_000])
def test_features_are_independent_of_chunk_size(monkeypatch, part_chars):
    texts = [text or "" for _, text in make_edge_case_rows()]
    expected = extract_line_features(texts)
    monkeypatch.setattr("blotter.llm.batches.PART_CHARS", part_chars)
    assert all(map(np.array_equal, extract_line_features(texts), expected))


def test_untrained_model_scores_one_half(spark):
    docs_df = documents(spark, [(1, "Two\nlines")])
    untrained_model = fit_quality_model(
        docs_df, create_local_df(spark, LABELS_SCHEMA, [(1, 0)]), max_documents=0
    )
    assert set(bag(score_quality(docs_df, untrained_model), "score", "predicted")) == {
        (0.5, 1)
    }


def test_oversized_documents_do_not_displace_other_training_samples(spark):
    rng = random.Random(5)
    oversized_rows = [(doc_id, "a\n" * 200_001) for doc_id in range(100, 105)]
    rows = [
        (doc_id, prose(rng, 3) if doc_id % 2 else junk(rng, 3)) for doc_id in range(20)
    ]
    labels_df = create_local_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id, _ in rows + oversized_rows],
    )
    baseline, with_oversized = (
        fit_quality_model(documents(spark, train_rows), labels_df)
        for train_rows in (rows, rows + oversized_rows)
    )
    assert baseline.weights.any() and np.array_equal(
        baseline.weights, with_oversized.weights
    )
    with pytest.raises(ValueError, match="nothing can be learned"):
        fit_quality_model(documents(spark, oversized_rows), labels_df)
