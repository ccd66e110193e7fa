"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids.

The top four bits of each 64-bit word select how many equal-width codes are packed into the other sixty. Each id is
encoded as `id + 1`. Code 0 is an escape that reads the next id from a separate list, so an occasional large id does
not increase the bit width of its neighbors. Words never span blocks of `IDS_PER_BLOCK` ids, and each block's word and
escape offsets are stored, so any contiguous range of blocks can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from blotter.llm.batches import lengths_to_offsets, positions_in_runs

# Codes per word and bits per code, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64
)
PAYLOAD_BITS = 60

IDS_PER_BLOCK = 960
# Ids at or above this value are escaped, so every word can hold at least three codes.
FIRST_ESCAPED_ID = 2**20 - 1
_BLOCK_BATCH_SIZE = 512


class PackedIds(NamedTuple):
    """Encoded ids. Block `b` is `words[word_offsets[b]:word_offsets[b + 1]]`, and likewise for its escapes."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Encode the ids, greedily packing as many as possible into each word."""
    batch_size = IDS_PER_BLOCK * _BLOCK_BATCH_SIZE
    batches = [
        _encode_blocks(ids[start : start + batch_size])
        for start in range(0, max(len(ids), 1), batch_size)
    ]
    word_counts, escape_counts, words, escapes = map(np.concatenate, zip(*batches))
    return PackedIds(
        lengths_to_offsets(word_counts),
        lengths_to_offsets(escape_counts),
        words,
        escapes,
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of a contiguous range of complete blocks from their words and escapes."""
    selectors = (words >> PAYLOAD_BITS).astype(np.intp)
    widths, shifts = _slot_layout(selectors)
    codes = (
        (np.repeat(words, SELECTOR_COUNTS[selectors]) >> shifts)
        & ((np.uint64(1) << widths) - 1)
    ).astype("<u4")
    ids = codes - 1
    ids[codes == 0] = escapes
    return ids


def _encode_blocks(
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode a batch of blocks and return the per-block word counts, per-block escape counts, words and escapes."""
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = ids.astype(np.uint64) + 1
    codes[escape_indices] = 0
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    # Pad with a bit width too large for any selector, so no word extends past the last id.
    bit_widths = np.full(num_blocks * IDS_PER_BLOCK, PAYLOAD_BITS + 1, dtype=np.uint8)
    bit_widths[: len(ids)] = np.frexp(codes.astype(np.float32))[1]
    densest_selectors = _choose_densest_selectors(
        bit_widths.reshape(num_blocks, IDS_PER_BLOCK)
    ).ravel()

    starts = _find_word_starts(densest_selectors, len(ids))
    selectors = densest_selectors[starts]
    payloads = np.bitwise_or.reduceat(codes << _slot_layout(selectors)[1], starts)
    words = payloads | (selectors.astype(np.uint64) << PAYLOAD_BITS)
    word_counts, escape_counts = (
        np.bincount(indices // IDS_PER_BLOCK, minlength=num_blocks)
        for indices in (starts, escape_indices)
    )
    return word_counts, escape_counts, words, ids[escape_indices]


def _choose_densest_selectors(bit_widths: np.ndarray) -> np.ndarray:
    """For each position in each block, return the selector that packs the most codes into a word starting there."""
    selectors = np.full(bit_widths.shape, len(SELECTOR_COUNTS), dtype=np.uint8)
    max_widths, window_size = bit_widths, 1
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_WIDTHS[::-1].tolist()
    ):
        # Each count is at most twice the previous one, so two overlapping windows cover it.
        step, window_size = count - window_size, count
        max_widths = np.maximum(
            max_widths[:, : max_widths.shape[1] - step], max_widths[:, step:]
        )
        selectors[:, : max_widths.shape[1]] -= max_widths <= width
    return selectors


def _find_word_starts(densest_selectors: np.ndarray, num_ids: int) -> np.ndarray:
    """Return the index of the first id in each word, advancing through all blocks in lockstep."""
    is_start = np.zeros(num_ids, dtype=bool)
    positions = np.arange(0, num_ids, IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[densest_selectors[positions]]
        positions = positions[(positions % IDS_PER_BLOCK > 0) & (positions < num_ids)]
    return np.flatnonzero(is_start)


def _slot_layout(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit width and bit offset of each code in words with the given selectors."""
    counts = SELECTOR_COUNTS[selectors]
    widths = np.repeat(SELECTOR_WIDTHS[selectors], counts)
    return widths, positions_in_runs(counts).view(np.uint64) * widths
