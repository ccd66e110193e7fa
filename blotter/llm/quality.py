"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad using its own features and the features and labels of adjacent lines. A
document's score is the length-weighted mean of its lines' forward-backward marginals, which is the expected fraction
of good text. Scoring reads only the text and requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.llm.batches import map_texts, lengths_to_offsets
from blotter.llm.corpus import select_id_and_text
from blotter.llm.crf import LinearChainCrf, fit_crf
from blotter.llm.line_features import NUM_FEATURES, LineFeatures, extract_line_features
from blotter.schemas import create_local_df
from blotter.workspace import materialize

QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 200_000,
) -> LinearChainCrf:
    """Train a CRF on the documents that `labels (doc_id, quality)` marks as good (1) or bad (0).

    The training set is sampled by id hash and has at most `max_documents` whole documents and `max_lines` lines in
    total. A text that exceeds the remaining line budget is skipped without consuming any of it; if that leaves no
    lines, `ValueError` is raised. Each line inherits its document's label. Null labels and null ids are ignored, and
    conflicting labels are resolved by majority vote, with ties counted as good. If there are no labelled lines, every
    non-blank text scores 0.5.
    """

    def count_lines(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                sum(1 for line in text.split("\n") if line.strip())
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts.to_pylist())
        offsets = lengths_to_offsets(
            np.bincount(lines.text, minlength=len(texts)) * NUM_FEATURES
        )
        return pa.ListArray.from_arrays(
            offsets, lines.features.astype(np.float32).ravel()
        )

    votes = (
        labels.select("doc_id", F.col("quality").cast("int")).dropna().groupBy("doc_id")
    )
    majority_labels = votes.agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    sampled_labels = majority_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    sampling_cols = {
        "draw": F.xxhash64("doc_id", "text"),
        "lines": map_texts(examples, count_lines, "bigint"),
    }
    examples = materialize(
        examples.withColumns(sampling_cols).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    candidates = (
        examples.orderBy("draw").select("row", "lines").limit(max_documents).collect()
    )
    selected_rows = create_local_df(
        docs.sparkSession,
        {"row": "bigint"},
        zip(_select_rows_within_limit(candidates, max_lines)),
    )
    sample = examples.join(F.broadcast(selected_rows), "row")
    sample = sample.select(
        "draw", "label", map_texts(sample, extract_features, "array<float>").alias("x")
    )
    sample = sample.toArrow().sort_by("draw")

    feature_lists = sample["x"].combine_chunks()
    line_counts = feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    features = (
        feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES).astype(np.float64)
    )
    # Labels are constant within a document, so concatenate documents in pairs to let the CRF learn transition costs.
    chain_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    return fit_crf(
        features, np.repeat(sample["label"].to_numpy(), line_counts), chain_lengths
    )


def score_quality(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a `score` from 0 to 1, and `predicted`, which is 1 if the score is at least `QUALITY_THRESHOLD` and else 0.

    Null, empty and blank texts score 0. Even a very long text is scored as a single chain, using memory proportional
    to its words and lines. Rows are scored independently, so duplicate rows, null ids and empty input need no special
    handling. Existing `score` and `predicted` columns are replaced; other columns pass through.
    """
    score = _document_score(docs, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= QUALITY_THRESHOLD).cast("int")}
    )


def filter_good_documents(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return the rows of `docs` that `score_quality` predicts to be good."""
    return docs.where(_document_score(docs, model) >= QUALITY_THRESHOLD)


def label_lines(docs: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Return `(doc_id, line, text, probability, good)` for each line, numbered from 0. Blank lines are omitted."""

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        lines, marginals = _score_lines(text_list, model)
        offsets = lengths_to_offsets([text.count("\n") + 1 for text in text_list])
        probabilities = np.full(offsets[-1], np.nan)
        probabilities[offsets[lines.text] + lines.number] = marginals
        return pa.ListArray.from_arrays(
            offsets, pa.array(probabilities, from_pandas=True)
        )

    texts = select_id_and_text(docs)
    scored_lines = F.arrays_zip(
        F.split("text", "\n").alias("text"),
        map_texts(texts, predict_probabilities, "array<double>"),
    )
    lines = texts.select("doc_id", F.posexplode(scored_lines)).select(
        "doc_id", "pos", "col.*"
    )
    lines = lines.toDF("doc_id", "line", "text", "probability").where(
        "probability IS NOT NULL"
    )
    return lines.withColumn("good", F.col("probability") >= QUALITY_THRESHOLD)


def _select_rows_within_limit(candidates: list[Row], max_lines: int) -> list[int]:
    selected_ids, remaining_lines = [], max_lines
    for row_id, line_count in candidates:
        if line_count <= remaining_lines:
            selected_ids.append(row_id)
            remaining_lines -= line_count
    if remaining_lines == max_lines and len(selected_ids) < len(candidates):
        raise ValueError(
            f"Every labelled text has more than max_lines = {max_lines} lines, so nothing can be learned"
        )
    return selected_ids


def _document_score(docs: DataFrame, model: LinearChainCrf) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        lines, marginals = _score_lines(texts.to_pylist(), model)
        good_chars, total_chars = (
            np.bincount(lines.text, weight * lines.characters, len(texts))
            for weight in (marginals, 1)
        )
        return pa.array(good_chars / np.maximum(total_chars, 1))

    return map_texts(docs, score_texts, "double")


def _score_lines(
    texts: list[str], model: LinearChainCrf
) -> tuple[LineFeatures, np.ndarray]:
    lines = extract_line_features(texts)
    return lines, model.marginals(lines.features, np.bincount(lines.text))
