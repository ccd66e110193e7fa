"""Tests for the Kneser-Ney character models and for language identification on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm.batches import iter_text_chunks
from blotter.llm.kneser_ney import (
    ORDER,
    CharacterModels,
    count_ngrams,
    estimate_models,
    extract_ngrams,
)
from blotter.llm.language import (
    fit_language_identifier,
    identify_languages,
    filter_known_languages,
)
from tests.llm.made_up import bag, documents, make_edge_case_rows, prose

TRAINED_LANGUAGES = ("aa", "bb", "dd")


def grams_of(text: str) -> list[str]:
    padded = "\0\0 " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    history_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not history_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(history_counts) * lower_order_prob
    ) / sum(history_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (0, prose(rng, rng.randint(1, 5), lang), lang)
        for lang in TRAINED_LANGUAGES
        for _ in range(150)
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "no letters"),
        (2, prose(rng, 50, "cc"), None),
    ]
    return fit_language_identifier(documents(spark, rows, lang="string"))


def test_cross_entropies_match_reference_formula(spark):
    rng = random.Random(2)
    rows = [
        (0, prose(rng, 3, lang), lang) for lang in TRAINED_LANGUAGES for _ in range(3)
    ]
    models = estimate_models(
        count_ngrams(documents(spark, rows, lang="string")), max_entries=10**6
    )
    texts = [
        prose(rng, 1, "aa"),
        "K",
        "  Schung, 42 ко!",
        prose(rng, 1, "cc"),
        "한국어 말",
    ]
    for lang, actual in zip(
        models.languages, models.cross_entropies(pa.array(texts))[0], strict=True
    ):
        counts = Counter(
            ngram
            for _, text, row_lang in rows
            if row_lang == lang
            for ngram in grams_of(text)
        )
        bits = [
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in grams_of(text)
            ]
            for text in texts
        ]
        assert actual == pytest.approx(list(map(np.mean, bits)), rel=1e-5)


def test_model_exceeding_max_entries_is_complete_and_normalized(spark):
    rows = [(0, prose(random.Random(3), 20, lang), lang) for lang in TRAINED_LANGUAGES]
    table = estimate_models(
        count_ngrams(documents(spark, rows, lang="string")), max_entries=200
    )
    models = CharacterModels.of(table.languages, table.entries.toArrow())
    observed = {
        (lang, ngram[start:])
        for _, text, lang in rows
        for ngram in grams_of(text)
        for start in range(ORDER)
    }
    assert sum(len(level.values) for level in models.weights) == len(
        observed
    ) > 200 and models.languages == list(TRAINED_LANGUAGES)
    for history in extract_ngrams(["kalo schung"])[0] >> 16 << 16:
        assert models.probabilities(history | np.arange(2**16, dtype=np.uint64)).sum(
            axis=1
        ) == pytest.approx(1)


def test_join_scoring_matches_broadcast_scoring(spark, at_any_size, monkeypatch):
    monkeypatch.setattr("blotter.llm.language.SLICE_BYTES", 20_000)
    rng = random.Random(6)
    rows = [
        (0, prose(rng, 2, lang), lang) for lang in TRAINED_LANGUAGES for _ in range(40)
    ] + [(0, "한국어 말 한국 어말", "ee")]
    training_docs = documents(spark, rows, lang="string")
    texts = [
        prose(rng, 1, lang) for lang in (*TRAINED_LANGUAGES, "cc") for _ in range(10)
    ] + ["한국어 말", "𠀀"]
    docs = documents(spark, [*make_edge_case_rows(), *enumerate(texts)])
    docs = docs.withColumns(
        {
            "text_digest": F.lit("mine"),
            "identified": F.lit("mine"),
            "block": F.lit("mine"),
        }
    )
    join_model = fit_language_identifier(training_docs, max_entries=200)
    broadcast_model = fit_language_identifier(training_docs)

    actual, expected = (
        identify_languages(docs, model).sort("doc_id", "text").collect()
        for model in (join_model, broadcast_model)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]
    assert bag(filter_known_languages(docs, join_model)) == bag(
        filter_known_languages(docs, broadcast_model)
    )
    assert set(
        bag(identify_languages(documents(spark, [(1, "42")]), join_model), "lang_pred")
    ) == {("und",)}
    assert identify_languages(documents(spark), join_model).collect() == []


def test_identifies_trained_languages_and_rejects_others(spark, identifier):
    rng = random.Random(4)
    rows = [
        (0, prose(rng, rng.randint(1, 9), lang), lang)
        for lang in (*TRAINED_LANGUAGES, "cc")
        for _ in range(50)
    ]
    docs = documents(spark, rows, lang="string")
    for row in identify_languages(docs, identifier).collect():
        assert row.lang_pred in TRAINED_LANGUAGES and row.rejected == (row.lang == "cc")
        assert row.rejected or (row.lang_pred == row.lang and 0.99 < row.score <= 1)
    assert bag(filter_known_languages(docs, identifier)) == bag(
        docs.filter("lang != 'cc'")
    )


def test_handles_edge_case_rows(spark, identifier):
    identified = identify_languages(
        documents(spark, [*make_edge_case_rows(), (10, "\u0301"), (11, "𠀀")]),
        identifier,
    ).collect()
    assert len(identified) == len(make_edge_case_rows()) + 2
    for row in identified:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in TRAINED_LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )
    assert {
        (row.lang_pred, row.rejected) for row in identified if row.doc_id in (5, 6, 7)
    } == {("aa", False)}


@pytest.mark.parametrize("part_chars", [1, 7, 1_000])
def test_cross_entropies_are_independent_of_chunk_size(
    identifier, monkeypatch, part_chars
):
    edge_cases = ["", "ΟΔΟΣΟΔΟΣ İ 12, 34 a" * 9, "1 \u0301 2", "ka" * 600]
    texts = pa.array([prose(random.Random(5), 20), "kalo " * 300, *edge_cases])
    entropies, symbols = identifier.models.cross_entropies(texts)
    monkeypatch.setattr("blotter.llm.batches.PART_CHARS", part_chars)
    assert list(map("".join, zip(*iter_text_chunks(texts)))) == texts.to_pylist()
    assert identifier.models.cross_entropies(texts) == (
        pytest.approx(entropies, rel=1e-12),
        pytest.approx(symbols),
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], lang="string"
    )
    assert set(
        bag(
            identify_languages(docs, fit_language_identifier(docs)),
            "lang_pred",
            "score",
        )
    ) == {("yy", 0.5)}


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_language_identifier(documents(spark, lang="string"))
    identified = identify_languages(documents(spark, [(1, "some words")]), untrained)
    assert set(bag(identified, "lang_pred", "rejected")) == {("und", True)}
