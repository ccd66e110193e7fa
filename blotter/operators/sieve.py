"""Bloom filter joins, for when few rows of a large table match and the lookup is too large to broadcast.

A Bloom filter of the lookup's join keys is broadcast instead, and the rows it rejects are never shuffled. The filter
is a size-capped table of 64-bit words. More keys raise the false positive rate, which never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.workspace import fits_broadcast, get_known_size, materialize

# Maximum filter size in words, and the number of keys per word until that limit is reached.
MOST_WORDS, KEYS_PER_WORD = 2**20, 4
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for `lookup`, whose size must be known."""
    # Cast the keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    num_words = min(get_known_size(lookup).rows // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index = F.shiftrightunsigned("_hash", 6 * _BITS_PER_KEY) % num_words
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )

    bloom_filter = (
        lookup.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    joined = df.withColumn("_hash", key_hash).join(
        F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def sparse_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left semi or left anti equi-join that shuffles almost no unmatched rows of `df`."""
    lookup = lookup if get_known_size(lookup) else materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    joined = candidates.join(lookup, list(keys), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
