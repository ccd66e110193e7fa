"""Multilingual character n-gram models with interpolated Kneser-Ney smoothing.

    P(c | h) = max(count(hc) - D, 0) / count(h) + backoff(h) * P(c | h without its first character)

Lower orders use continuation counts: the number of distinct characters that precede the n-gram. The lowest order
backs off to the uniform distribution. Texts are lowercased, and each run of non-letters is collapsed to one space.
Symbols are 16 bits wide, so an n-gram packs into one 64-bit integer with its last symbol in the lowest bits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.batches import (
    iter_text_chunks,
    map_batches,
    map_groups,
    lengths_to_offsets,
    positions_in_runs,
    splitmix64,
    slice_texts_by_bytes,
)
from blotter.workspace import broadcast_if_small, materialize, materialize_with_count

ORDER = 4
SYMBOL_BITS = 16
_SPACE = ord(" ")
_MIN_BACKOFF = float(np.finfo(float).eps)


@dataclass(frozen=True)
class NgramLookup:
    """Sparse lookup by n-gram and language. `hashes` is sorted, and entries for `hashes[i]` start at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series) -> NgramLookup:
        """Build a lookup from a series indexed by `gram` and `language`."""
        hashes = splitmix64(values.index.get_level_values("gram").to_numpy(np.uint64))
        sort_order = np.argsort(hashes)
        unique_hashes, starts = np.unique(hashes[sort_order], return_index=True)
        languages = values.index.get_level_values("language").to_numpy(np.int32)
        return cls(
            unique_hashes,
            np.append(starts, len(sort_order)),
            languages[sort_order],
            values.to_numpy(np.float32)[sort_order],
        )

    def look_up(
        self, ngrams: np.ndarray, num_languages: int, default: float
    ) -> np.ndarray:
        """Return a `(num_languages, len(ngrams))` matrix of values, using `default` for missing entries."""
        matrix = np.full((num_languages, len(ngrams)), default)
        if len(self.hashes):
            hashes = splitmix64(ngrams)
            indices = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            counts = (self.offsets[indices + 1] - self.offsets[indices]) * (
                self.hashes[indices] == hashes
            )
            entry_indices = np.repeat(
                self.offsets[indices], counts
            ) + positions_in_runs(counts)
            matrix[
                self.languages[entry_indices], np.repeat(np.arange(len(ngrams)), counts)
            ] = self.values[entry_indices]
        return matrix


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models: discounted n-gram `weights` and history `backoffs` for each order, starting with unigrams."""

    languages: list[str]
    weights: list[NgramLookup]
    backoffs: list[NgramLookup]

    @classmethod
    def of(cls, languages: list[str], entries: pa.Table) -> CharacterModels:
        """Build models from `ModelTable` entries, either all of them or the subset needed to score a set of texts."""
        language_ids = pc.index_in(
            entries["lang"], pa.array(languages, entries["lang"].type)
        ).to_numpy()
        order, is_history, gram, value = (
            entries[name].to_numpy()
            for name in ("order", "is_history", "gram", "value")
        )
        entries_pdf = pd.DataFrame(
            {"language": language_ids, "gram": gram.view(np.uint64), "value": value}
        )
        values = entries_pdf.set_index(["gram", "language"])["value"]

        def build_lookups(mask: np.ndarray) -> list[NgramLookup]:
            return [
                NgramLookup.of(values[mask & (order == n)]) for n in range(1, ORDER + 1)
            ]

        return cls(languages, build_lookups(~is_history), build_lookups(is_history))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | history) for each language and highest-order n-gram."""
        num_languages = len(self.languages)
        probabilities = 2.0**-SYMBOL_BITS
        for order, (weights, backoffs) in enumerate(
            zip(self.weights, self.backoffs), start=1
        ):
            suffixes = ngrams & np.uint64(_symbol_mask(order))
            backoff = backoffs.look_up(suffixes >> SYMBOL_BITS, num_languages, 1.0)
            probabilities = (
                weights.look_up(suffixes, num_languages, 0.0) + backoff * probabilities
            )
        return probabilities

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol for each language and full text, and each text's symbol count (0 without letters)."""
        total_bits = np.zeros((len(self.languages), len(texts)))
        symbol_counts = np.zeros(len(texts), dtype=np.int64)
        for ngrams, lengths in iter_ngram_chunks(texts):
            encoded = pa.array(ngrams).dictionary_encode()
            indices = encoded.indices.to_numpy().astype(np.intp)
            non_empty = np.flatnonzero(lengths)
            starts = np.cumsum(lengths)[non_empty] - lengths[non_empty]
            for language_id, bits in enumerate(
                -np.log2(self.probabilities(encoded.dictionary.to_numpy()))
            ):
                total_bits[language_id, non_empty] += np.add.reduceat(
                    bits.take(indices), starts
                )
            symbol_counts += lengths
        return total_bits / np.maximum(symbol_counts, 1), symbol_counts


@dataclass(frozen=True)
class ModelTable:
    """Models too large to broadcast, stored in the DataFrame `entries (lang, order, is_history, gram, value)`.

    `value` holds the discounted weight for an n-gram and the backoff weight for a history.
    """

    languages: list[str]
    entries: DataFrame

    def needed_by(self, texts_df: DataFrame) -> DataFrame:
        """Return the model entries needed to score each `block` of `texts_df (block, text)`."""

        def extract_lookup_keys(block: pa.Table) -> pa.Table:
            texts = block["text"].combine_chunks()
            keys = np.zeros(0, np.uint64)
            for ngrams, _ in chain.from_iterable(
                iter_ngram_chunks(texts[rows]) for rows in slice_texts_by_bytes(texts)
            ):
                unique_ngrams = pd.unique(ngrams)
                suffixes = np.concatenate(
                    [
                        unique_ngrams & np.uint64(_symbol_mask(order))
                        for order in range(1, ORDER + 1)
                    ]
                )
                keys = pd.unique(
                    np.concatenate((keys, suffixes, suffixes >> SYMBOL_BITS))
                )
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(keys)),
                    "gram": keys.view(np.int64),
                }
            )

        keys_df = map_groups(
            texts_df, "block", extract_lookup_keys, "block bigint, gram bigint"
        )
        # Force a sort-merge join: Spark's size estimates are unreliable here, and neither side is safe to broadcast.
        return keys_df.join(self.entries.hint("merge"), "gram")


def extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of the texts, and the symbol count of each text.

    Each text gets a trailing space, and its initial history is a space left-padded with zeros.
    """
    terminated_texts = [
        f"{text} " if any(map(str.isalpha, text)) else "" for text in texts
    ]
    return _continue_ngrams(terminated_texts, np.full(len(texts), _SPACE, np.uint64))


def iter_ngram_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same n-grams as `extract_ngrams`, processing one bounded chunk of each text at a time."""
    has_letters = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
    histories = np.full(len(texts), _SPACE, np.uint64)
    chunk_batches = chain(iter_text_chunks(texts), [None])
    for chunks, next_chunks in pairwise(chunk_batches):
        terminator = "" if next_chunks else " "
        yield _continue_ngrams(
            [
                chunk + terminator if has_letter else ""
                for chunk, has_letter in zip(chunks, has_letters)
            ],
            histories,
        )


def _continue_ngrams(
    chunks: list[str], histories: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams and their count per chunk, continuing from `histories`, which is updated in place."""
    lowercased = [chunk.lower() for chunk in chunks]
    offsets = lengths_to_offsets([len(chunk) for chunk in lowercased])
    non_empty = np.flatnonzero(np.diff(offsets))
    symbols = _build_symbol_table().take(
        np.frombuffer("".join(lowercased).encode("utf-32-le"), "<u4")
    )
    is_letter = symbols != _SPACE
    follows_letter = np.roll(is_letter, 1)
    follows_letter[offsets[non_empty]] = (
        histories[non_empty] & np.uint64(_symbol_mask(1)) != _SPACE
    )
    keep_mask = is_letter | follows_letter
    lengths = np.zeros(len(chunks), np.int64)
    lengths[non_empty] = np.add.reduceat(keep_mask, offsets[non_empty], dtype=np.int64)

    padded = np.concatenate(
        (np.zeros(ORDER - 1), symbols[keep_mask]), dtype=">u2", casting="unsafe"
    )
    # Use a strided view to read each window of four big-endian symbols as one 64-bit integer.
    ngrams = np.ndarray(lengths.sum(), ">u8", padded, strides=padded.strides).astype(
        np.uint64
    )
    ends = np.cumsum(lengths)
    for prefix_len in range(1, ORDER):
        indices = (ends - lengths + prefix_len - 1)[lengths >= prefix_len]
        ngrams[indices] = (
            ngrams[indices] & np.uint64(_symbol_mask(prefix_len))
            | histories[lengths >= prefix_len] << prefix_len * SYMBOL_BITS
        )
    histories[lengths > 0] = ngrams[ends[lengths > 0] - 1]
    return ngrams, lengths


def count_ngrams(texts_df: DataFrame) -> DataFrame:
    """Return `(lang, gram, count)` for `texts_df (lang, text)`. Counts are pre-aggregated before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, _ in chain.from_iterable(
                    iter_ngram_chunks(texts[rows])
                    for rows in slice_texts_by_bytes(texts)
                ):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams.view(np.int64)
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    partial_counts_df = map_batches(
        texts_df.select("lang", "text"),
        count_partition,
        "lang string, gram bigint, count bigint",
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts_df: DataFrame, max_entries: int
) -> CharacterModels | ModelTable:
    """Estimate models from `counts_df (lang, gram, count)`, which may contain multiple rows per n-gram.

    No n-grams are pruned. Return in-memory models for up to `max_entries` n-grams, and a `ModelTable` otherwise.
    """
    total_count = F.sum("count")
    order_df = counts_df.groupBy("lang", "gram").agg(total_count.alias("count"))
    order_dfs = [order_df.withColumn("order", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        by_suffix = order_df.groupBy(
            "lang", F.col("gram").bitwiseAND(_symbol_mask(order)).alias("gram")
        )
        order_df = by_suffix.agg(F.count("*").alias("count"))
        order_dfs.append(order_df.withColumn("order", F.lit(order)))
    ngrams_df, num_entries = materialize_with_count(
        reduce(DataFrame.unionByName, order_dfs)
    )

    # Standard discount estimate n1 / (n1 + 2 n2), smoothed to stay strictly between 0 and 1.
    n1 = F.count_if(F.col("count") == 1)
    n2 = F.count_if(F.col("count") == 2)
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    discounts_df = ngrams_df.groupBy("lang", "order").agg(discount.alias("discount"))
    # Window partitions are bounded because each history has at most one row per symbol.
    history_total = total_count.over(
        Window.partitionBy("lang", "order", F.shiftrightunsigned("gram", SYMBOL_BITS))
    )
    weighted_df = ngrams_df.join(
        broadcast_if_small(materialize(discounts_df)), ["lang", "order"]
    )
    weighted_df = weighted_df.withColumn(
        "weight", (F.col("count") - F.col("discount")) / history_total
    )
    weighted_df = weighted_df.select("lang", "order", "gram", "weight")
    return (
        _to_model_table(weighted_df)
        if num_entries > max_entries
        else _to_model_arrays(weighted_df.toArrow())
    )


def _to_model_table(weighted_df: DataFrame) -> ModelTable:
    by_history = weighted_df.groupBy(
        "lang", "order", F.shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
    )
    backoffs_df = by_history.agg(
        F.greatest(1 - F.sum("weight"), F.lit(_MIN_BACKOFF)).alias("value")
    )
    weights_df = weighted_df.withColumnRenamed("weight", "value").withColumn(
        "is_history", F.lit(False)
    )
    entries_df = materialize(
        weights_df.unionByName(backoffs_df.withColumn("is_history", F.lit(True)))
    )
    return ModelTable(
        sorted(row.lang for row in entries_df.select("lang").distinct().collect()),
        entries_df,
    )


def _to_model_arrays(entries: pa.Table) -> CharacterModels:
    languages = pc.unique(entries["lang"]).sort()
    language_ids = pc.index_in(entries["lang"], languages).to_numpy()
    order, gram, weight = (
        entries[name].to_numpy() for name in ("order", "gram", "weight")
    )
    entries_pdf = pd.DataFrame(
        {"language": language_ids, "gram": gram.view(np.uint64), "weight": weight}
    )

    weights, backoffs = [], []
    for order_pdf in (entries_pdf[order == n] for n in range(1, ORDER + 1)):
        weights.append(
            NgramLookup.of(order_pdf.set_index(["gram", "language"])["weight"])
        )
        by_history = order_pdf.assign(
            gram=order_pdf["gram"].to_numpy() >> SYMBOL_BITS
        ).groupby(["gram", "language"])
        backoffs.append(
            NgramLookup.of((1 - by_history["weight"].sum()).clip(lower=_MIN_BACKOFF))
        )
    return CharacterModels(languages.to_pylist(), weights, backoffs)


def _symbol_mask(num_symbols: int) -> int:
    return 2 ** (SYMBOL_BITS * num_symbols) - 1


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol. Letters beyond 16 bits are hashed into the 2,048 surrogate code points."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    is_word_char = np.char.isalpha(code_points.view("U1"))
    is_word_char[
        [
            code_point
            for code_point in range(2**SYMBOL_BITS)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = True
    symbols = np.where(
        code_points < 2**SYMBOL_BITS, code_points, 0xD800 + code_points % 2048
    )
    # Normalize final sigma, the only letter whose lowercase form depends on what follows it.
    symbols[ord("ς")] = ord("σ")
    return np.where(is_word_char, symbols, _SPACE).astype(np.uint16)
