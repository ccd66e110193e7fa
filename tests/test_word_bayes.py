"""Test the pruned naive Bayes search for the most likely label against exhaustive scoring."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from blotter.models import word_bayes
from blotter.models.word_bayes import WordNaiveBayes
from blotter.schemas import create_local_df
from blotter.workspace import materialize
from tests.workload import workload

WORDS = ["".join(letters) for letters in product("abcdefghijklm", repeat=3)]


def fit_model(spark, examples: list[tuple[str, str]]) -> WordNaiveBayes:
    return WordNaiveBayes.fit(
        create_local_df(spark, {"label": "string", "text": "string"}, examples)
    )


def predicted(
    spark, model: WordNaiveBayes, texts: list[str]
) -> dict[int, tuple[str, float]]:
    predictions_df = model.predict(
        create_local_df(spark, {"id": "int", "text": "string"}, enumerate(texts))
    )
    return {row.id: (row.likeliest, row.chance) for row in predictions_df.collect()}


def brute_force(
    model: WordNaiveBayes, texts: list[str]
) -> dict[int, tuple[str, float]]:
    weights, predictions = model.weights.collect(), {}
    priors = {row.label: row.prior for row in weights}
    evidence = {row[:2]: row.evidence for row in weights}
    for text_id, words in enumerate(set(text.split()) for text in texts):
        evidence_sums = {
            label: sum(evidence.get((word, label), 0) for word in words)
            for label in sorted(priors)
        }
        scores = {
            label: math.log(priors[label]) + total * 1e-9
            for label, total in evidence_sums.items()
        }
        best_label = max(scores, key=scores.get)
        predictions[text_id] = best_label, 1 / sum(
            math.exp(score - scores[best_label]) for score in scores.values()
        )
    return predictions


def test_pruned_search_matches_brute_force_with_small_initial_depth(
    spark, at_any_size, monkeypatch
):
    monkeypatch.setattr(word_bayes, "FIRST_DEPTH", 3)
    rng = random.Random(0)

    def generate_text() -> str:
        return " ".join(
            rng.choices(
                WORDS[:60], [1 / rank for rank in range(1, 61)], k=rng.randint(1, 8)
            )
        )

    model = fit_model(
        spark,
        [(f"kind {int(40 * rng.random() ** 2)}", generate_text()) for _ in range(400)],
    )
    texts = ["", "unheard", *(generate_text() for _ in range(150))]
    actual = predicted(spark, model, texts)
    expected = brute_force(model, texts)
    assert {key: label for key, (label, _) in actual.items()} == {
        key: label for key, (label, _) in expected.items()
    }
    assert all(0 < probability <= 1 for _, probability in actual.values())


def test_word_shared_by_all_labels_does_not_cause_cross_join(spark, monkeypatch):
    original_score = word_bayes._score_candidates
    scored_dfs = []
    monkeypatch.setattr(
        word_bayes,
        "_score_candidates",
        lambda *args: scored_dfs.append(original_score(*args)) or scored_dfs[-1],
    )
    model = fit_model(
        spark, [(f"kind {word}", f"the {word}") for word in WORDS[:1_000]]
    )
    texts = [f"the {word}" for word in WORDS[900:1_100]]
    actual = predicted(spark, model, texts)
    assert actual == {
        key: (label, pytest.approx(probability))
        for key, (label, probability) in brute_force(model, texts).items()
    }
    assert sum(df.count() for df in scored_dfs) <= len(texts) * (
        word_bayes.FIRST_DEPTH + 1
    )
    candidate_count = sum(row.candidates for df in scored_dfs for row in df.collect())
    assert len(texts) <= candidate_count <= len(texts) * (word_bayes.FIRST_DEPTH + 1)


def test_predict_does_not_shuffle_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    examples = [
        (f"kind {i % 60}", " ".join(rng.sample(WORDS[:25], 8))) for i in range(200)
    ]
    model = WordNaiveBayes(materialize(fit_model(spark, examples).weights))
    texts = [" ".join(rng.sample(WORDS[:25], 8)) for _ in range(1_500)]
    with workload(spark) as metrics:
        actual = predicted(spark, model, texts)
    assert metrics.shuffled_rows < 10 * len(texts)
    assert [actual[key][0] for key in range(len(texts))] == [
        label for label, _ in brute_force(model, texts).values()
    ]
    monkeypatch.setattr(word_bayes, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(word_bayes, "PAIRS_AT_ONCE", 5_000)
    assert predicted(spark, model, texts) == actual


def test_empty_training_set_yields_null_predictions(spark):
    assert predicted(spark, fit_model(spark, []), ["some words"]) == {0: (None, None)}
