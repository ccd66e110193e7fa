"""Line-level features for the quality model: character class distribution, word shape and repetition.

No feature depends on a vocabulary, so one model works for all languages.
"""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np

from blotter.llm.batches import split_at_whitespace, lengths_to_offsets, splitmix64

# Characters that end a sentence, and characters that Unicode classifies as punctuation but are rare in prose.
SENTENCE_TERMINATORS = ".?…。？؟।"
MARKUP_CHARS = "#%&*/@\\_{}"

# Metrics computed by `extract_line_features`. The model gets each one raw and scaled by line length, plus a bias term.
NUM_METRICS = 17
NUM_FEATURES = 2 * NUM_METRICS + 1


class CharClass(IntEnum):
    """Character classes. Uncased letters are treated as lowercase."""

    SPACE = 0
    LOWER = 1
    UPPER = 2
    DIGIT = 3
    SENTENCE_END = 4
    EXCLAMATION = 5
    PUNCTUATION = 6
    SYMBOL = 7
    UNPRINTABLE = 8


class _Words(NamedTuple):
    """Each word's start and end offsets, its hash, and the classes of its first, second and last characters."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first_kinds: np.ndarray
    second_kinds: np.ndarray
    last_kinds: np.ndarray


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts, in input order."""

    text: np.ndarray
    number: np.ndarray
    characters: np.ndarray
    features: np.ndarray


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Return the text index, 0-based line number, length and `NUM_FEATURES` features of each non-blank line."""
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    words, line_ends, class_counts = _read("\n".join([*texts, ""]))

    cumulative_word_counts = np.searchsorted(words.starts, line_ends)
    word_counts = np.diff(cumulative_word_counts, prepend=0)
    line_indices = np.flatnonzero(word_counts)
    word_counts, last_word_indices = (
        word_counts[line_indices],
        cumulative_word_counts[line_indices] - 1,
    )
    starts = words.starts[last_word_indices - word_counts + 1]
    ends = words.ends[last_word_indices]
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    word_to_line = np.repeat(np.arange(len(line_indices)), word_counts)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(word_to_line, weights=values, minlength=len(line_indices))
            / word_counts
        )

    class_counts = class_counts[line_indices]
    word_lengths = words.ends - words.starts
    # Salt with the text index so that identical words share a hash only within the same text.
    hashes = splitmix64(
        (text_indices[word_to_line].astype(np.uint64) + 1) << 32 | words.hashes
    )
    log_length = np.minimum(np.log1p(ends - starts) / 6, 1.5)
    metrics = np.column_stack(
        (
            np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True)),
            log_length,
            mean_per_line(np.minimum(word_lengths, 20)) / 10,
            mean_per_line(word_lengths <= 3),
            mean_per_line(words.second_kinds == CharClass.UPPER),
            mean_per_line(np.diff(hashes, prepend=np.uint64(0)) == 0),
            mean_per_line(_ends_repeated_trigram(hashes)),
            words.first_kinds[last_word_indices - word_counts + 1] == CharClass.UPPER,
            words.last_kinds[last_word_indices] == CharClass.SENTENCE_END,
        )
    )
    features = np.column_stack(
        (np.ones(len(line_indices)), metrics, metrics * log_length[:, None])
    )
    return LineFeatures(
        text_indices,
        line_indices - np.searchsorted(line_ends, text_offsets)[text_indices],
        ends - starts,
        features,
    )


def _read(text: str) -> tuple[_Words, np.ndarray, np.ndarray]:
    """Tokenize a newline-terminated text and return its words, line end offsets and per-line `CharClass` counts.

    Per-character arrays are held in memory one chunk at a time. A line that spans several chunks is still one line.
    """
    words = []
    line_ends = []
    class_counts = np.zeros((text.count("\n") + 1, len(CharClass)), np.int32)
    offset = line_index = 0
    for chunk in split_at_whitespace(text):
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        classes = _build_char_class_table().take(code_points, mode="clip")
        newlines = np.flatnonzero(code_points == ord("\n"))
        starts, ends = (
            np.flatnonzero(np.diff(classes != CharClass.SPACE, prepend=False))
            .reshape(-1, 2)
            .T
        )
        hashes = _hash_words(code_points, starts, ends)
        words.append(
            (
                starts + offset,
                ends + offset,
                hashes,
                classes[starts],
                classes[starts + 1],
                classes[ends - 1],
            )
        )
        line_ends.append(newlines + offset)

        chunk_counts = class_counts[line_index : line_index + len(newlines) + 1]
        flat_indices = (
            np.repeat(
                np.arange(len(chunk_counts)) * len(CharClass),
                np.diff(newlines, prepend=-1, append=len(code_points) - 1),
            )
            + classes
        )
        chunk_counts += np.bincount(flat_indices, minlength=chunk_counts.size).reshape(
            chunk_counts.shape
        )
        offset = offset + len(code_points)
        line_index = line_index + len(newlines)
    return (
        _Words(*map(np.concatenate, zip(*words))),
        np.concatenate(line_ends),
        class_counts,
    )


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its adjacent character pairs. Identical words get the same hash."""
    pair_hashes = code_points[:-1] * np.uint32(0x9E3779B1) + code_points[
        1:
    ] * np.uint32(0x85EBCA77)
    pair_hashes ^= pair_hashes >> 15
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint32), np.cumsum(pair_hashes * pair_hashes, dtype=np.uint32))
    )
    return prefix_sums[ends - 1] - prefix_sums[starts] + code_points[starts]


def _ends_repeated_trigram(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that end a trigram seen earlier."""
    trigram_hashes = splitmix64(hashes[2:] + 3 * hashes[1:-1] + 9 * hashes[:-2])
    order = np.argsort(trigram_hashes)
    group_starts = np.flatnonzero(
        np.diff(trigram_hashes[order], prepend=~trigram_hashes[order[:1]])
    )
    is_repeated = np.arange(len(hashes)) >= 2
    is_repeated[np.minimum.reduceat(order, group_starts) + 2] = False
    return is_repeated


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the class lookup table up to the first supplementary ideograph, whose class all higher code points use."""
    return np.array(
        [_classify_char(chr(code_point)) for code_point in range(0x20001)],
        dtype=np.uint8,
    )


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CharClass.UPPER if category in ("Lu", "Lt") else CharClass.LOWER
    if character.isspace():
        return CharClass.SPACE
    if category[0] == "C" or character == "\N{REPLACEMENT CHARACTER}":
        return CharClass.UNPRINTABLE
    if category[0] == "N":
        return CharClass.DIGIT
    if character in SENTENCE_TERMINATORS:
        return CharClass.SENTENCE_END
    if character == "!":
        return CharClass.EXCLAMATION
    return (
        CharClass.PUNCTUATION
        if category[0] == "P" and character not in MARKUP_CHARS
        else CharClass.SYMBOL
    )
