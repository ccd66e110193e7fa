"""Shingling, min-max hash signatures (Ji et al., 2013), and exact set intersection sizes.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard similarity, and
the same holds for the maximum. Keeping both halves the number of permutations a signature needs. The fraction of
matching values is still an unbiased estimator, and has lower variance because an element is rarely both extremes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from blotter.llm.batches import splitmix64

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles of `shingle_size` words.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII whitespace, and A to Z are
    lowercased.
    """
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    num_shingles = max(len(hashes) - shingle_size + 1, 1)
    shingles = hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(hashes))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


class MinMaxHasher:
    """Computes signatures of `bands * band_size` values. The first half are minima, the second half maxima."""

    def __init__(self, bands: int, band_size: int, seed: int = 0):
        if bands % 2:
            raise ValueError(
                "The number of bands must be even: half hold minima and half maxima"
            )
        num_permutations = bands * band_size // 2
        coefficients = (
            splitmix64(
                np.arange(1, 4 * num_permutations + 1, dtype=np.uint64)
                + np.uint64(seed << 32)
            )
            | 1
        )
        self._factors, self._shifts = (
            coefficients[: 2 * num_permutations]
            .astype(np.uint32)
            .reshape(2, num_permutations, 1)
        )
        self._band_factors = coefficients[2 * num_permutations :].reshape(
            bands, band_size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty shingle set. Each permutation is evaluated once per shingle."""
        elements = (shingles >> 32).astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * elements[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._shifts
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate((np.minimum.reduce(minima), np.maximum.reduce(maxima)))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, or none for an empty set. Values in a band use different permutations."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._band_factors.shape)
        return (bands * self._band_factors).sum(axis=1).view(np.int64)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_first = np.concatenate(([True], elements[1:] != elements[:-1]))
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = set_indices[is_shared]
    column_indices = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(sets), len(sets)), dtype=np.int64)
    num_shared = int(column_indices.max(initial=-1)) + 1
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_shared - start)), dtype=np.float32
        )
        incidence[set_indices[batch_slice], column_indices[batch_slice] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
