"""Language identification using character language models, with calibrated rejection.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy in bits per character. It is
rejected if that is far above the language's baseline on held-out texts. Short texts have higher variance, so they
get a wider margin. Prediction reads only the text column and needs no shuffle if the models can be broadcast.
Larger models stay in a DataFrame, and each block of texts is joined with the model entries it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    SLICE_BYTES,
    map_cogroups,
    map_texts,
    slice_texts_by_bytes,
)
from blotter.llm.corpus import sanitized_text, with_struct_fields
from blotter.llm.kneser_ney import (
    CharacterModels,
    ModelTable,
    count_ngrams,
    estimate_models,
)
from blotter.schemas import to_ddl
from blotter.workspace import broadcast_if_small, materialize

UNDETERMINED = "und"
# Number of hash folds, one of which is held out to calibrate the rejection threshold.
CALIBRATION_FOLDS = 10
# Text length at which sampling noise and topic contribute equally to the variance in cross-entropy.
STABLE_TEXT_LENGTH = 100
# Safety factor applied to the calibrated margin, and the minimum margin in bits per character.
HEADROOM, SMALLEST_MARGIN = 1.25, 1.0

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "n_symbols": "bigint",
    "rejected": "boolean",
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models, each language's baseline bits per character (`usual`), and the allowed `margin` above it."""

    models: CharacterModels | ModelTable
    usual: np.ndarray
    margin: float

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return a `_PREDICTION_FIELDS` struct for each text. Requires in-memory `CharacterModels`."""
        entropies, lengths = self.models.cross_entropies(texts)
        is_scorable = (lengths > 0) & bool(self.models.languages)
        # Append a fallback row for `UNDETERMINED`, selected only when a text cannot be scored.
        entropies = np.vstack(
            (
                np.where(is_scorable, entropies, np.inf),
                np.where(is_scorable, np.inf, 0.0),
            )
        )
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        safe_lengths = np.maximum(lengths, 1)
        # Characters are strongly correlated, so scale the evidence by the square root of the length.
        score = is_scorable / np.exp2(
            (min_entropy - entropies) * np.sqrt(safe_lengths)
        ).sum(axis=0)
        threshold = np.append(self.usual, -np.inf)[best_idx] + self.margin * np.sqrt(
            1 + STABLE_TEXT_LENGTH / safe_lengths
        )
        labels = pa.array([*self.models.languages, UNDETERMINED], pa.string())
        fields = (
            labels.take(best_idx),
            score,
            pa.array(min_entropy, mask=~is_scorable),
            lengths,
            min_entropy > threshold,
        )
        return pa.StructArray.from_arrays(fields, list(_PREDICTION_FIELDS))


def fit_language_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.001, max_entries: int = 2_000_000
) -> LanguageIdentifier:
    """Fit one model per `lang` on the full text of all its documents. Rows with a null `lang` are ignored.

    Rejection is calibrated on a holdout set of one in `CALIBRATION_FOLDS` texts, so that at most
    `false_rejection_rate` of them are rejected. The final models are then fitted on all texts. If the holdout set is
    empty, only texts without letters are rejected. Models with up to `max_entries` n-grams (about 30 bytes each) are
    broadcast to the executors. Larger models are applied with a join and give the same results.
    """
    labelled_df = docs.select(
        docs["lang"].cast("string").alias("lang"), sanitized_text(docs).alias("text")
    ).dropna()
    # Split on the text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    train_counts_df = materialize(count_ngrams(labelled_df.filter(~is_holdout)))
    holdout_df = labelled_df.filter(is_holdout)
    baselines, margin = _calibrate_rejection(
        holdout_df, estimate_models(train_counts_df, max_entries), false_rejection_rate
    )

    models = estimate_models(
        train_counts_df.unionByName(count_ngrams(holdout_df)), max_entries
    )
    max_baseline = max(baselines.values(), default=np.inf)
    return LanguageIdentifier(
        models,
        np.array(
            [baselines.get(language, max_baseline) for language in models.languages]
        ),
        margin,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1), `cross_entropy` (bits per character) and `rejected` columns to `docs`.

    Rejected texts still report their closest language, and ties are broken alphabetically. Null texts and texts
    without letters are rejected as `und`, with score 0 and null entropy, as is every text if the identifier has no
    languages. Very long texts are processed in full using `iter_text_chunks`. Rows are scored independently, so
    duplicate rows, null ids and empty input need no special handling. Existing columns with one of the four output
    names are overwritten, and all others pass through.
    """
    output_cols = "lang_pred", "score", "cross_entropy", "rejected"
    return _apply_identifier(
        docs,
        identifier,
        lambda df, prediction: with_struct_fields(df, prediction, *output_cols),
    )


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return the rows of `docs` that `identify_languages` does not reject."""
    return _apply_identifier(
        docs, identifier, lambda df, prediction: df.filter(~prediction["rejected"])
    )


def _apply_identifier(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Score `docs` and return `transform(df, prediction)`, where `prediction` is a `_PREDICTION_FIELDS` struct."""
    # Memory use scales with the number of languages times the number of distinct n-grams in a slice.
    slice_bytes = 8 * SLICE_BYTES // max(8, len(identifier.models.languages))
    if isinstance(identifier.models, ModelTable):
        predictions_df = _identify_by_join(docs, identifier, slice_bytes)
        joined_df = docs.join(
            predictions_df, _text_digest(docs) == predictions_df["text_digest"], "left"
        )
        return transform(joined_df, predictions_df["identified"]).drop(
            predictions_df["text_digest"], predictions_df["identified"]
        )
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    return transform(
        docs,
        map_texts(
            docs,
            lambda texts: broadcast_identifier.value.identify(texts),
            to_ddl(_PREDICTION_FIELDS),
            slice_bytes,
        ),
    )


def _identify_by_join(
    docs: DataFrame, identifier: LanguageIdentifier, block_bytes: int
) -> DataFrame:
    """Return `(text_digest, identified)` per distinct text. Tasks load one block and its model entries at a time."""
    languages = identifier.models.languages
    baselines = identifier.usual
    margin = identifier.margin

    def identify_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        block_identifier = LanguageIdentifier(
            CharacterModels.of(languages, entries), baselines, margin
        )
        texts = block["text"].combine_chunks()
        predictions = pa.concat_arrays(
            [
                block_identifier.identify(texts[rows])
                for rows in slice_texts_by_bytes(texts, block_bytes)
            ]
        )
        return pa.table(
            {"text_digest": block["text_digest"], "identified": predictions}
        )

    texts_df = docs.select(
        _text_digest(docs).alias("text_digest"), sanitized_text(docs).alias("text")
    )
    num_blocks = (
        1
        + (texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 0)
        // block_bytes
    )
    texts_df = texts_df.distinct().withColumn(
        "block", F.pmod(F.xxhash64("text_digest"), F.lit(num_blocks))
    )
    schema = f"text_digest binary, identified struct<{to_ddl(_PREDICTION_FIELDS)}>"
    predictions_df = map_cogroups(
        texts_df, identifier.models.needed_by(texts_df), "block", identify_block, schema
    )
    return broadcast_if_small(materialize(predictions_df))


def _text_digest(docs: DataFrame) -> Column:
    return F.unhex(F.sha2(sanitized_text(docs), 256))


def _calibrate_rejection(
    holdout_df: DataFrame,
    models: CharacterModels | ModelTable,
    false_rejection_rate: float,
) -> tuple[dict, float]:
    """Return the baseline cross-entropy of each language predicted on the holdout set, and the rejection margin."""
    uncalibrated_identifier = LanguageIdentifier(
        models, np.full(len(models.languages), np.inf), 0.0
    )
    scored_df = _apply_identifier(
        holdout_df,
        uncalibrated_identifier,
        lambda df, prediction: df.withColumn("result", prediction),
    )
    predictions_df = materialize(scored_df.select("result.*")).dropna()
    mean_entropy = F.sum(F.col("cross_entropy") * F.col("n_symbols")) / F.sum(
        "n_symbols"
    )
    baselines_df = materialize(
        predictions_df.groupBy("lang_pred").agg(F.round(mean_entropy, 4).alias("usual"))
    )
    excess_entropy = (F.col("cross_entropy") - F.col("usual")) / F.sqrt(
        1 + STABLE_TEXT_LENGTH / F.col("n_symbols")
    )
    # Round first so that the exact percentile only has to count a few thousand distinct values.
    required_margin = F.percentile(F.round(excess_entropy, 2), 1 - false_rejection_rate)
    margin = (
        predictions_df.join(broadcast_if_small(baselines_df), "lang_pred")
        .select(required_margin)
        .first()[0]
        or 0.0
    )
    return dict(baselines_df.collect()), max(SMALLEST_MARGIN, HEADROOM * margin)
