"""Change detection using checksums that are independent of row order and partitioning.

A digest is a sum of row hashes, so digests of disjoint row sets are additive. Computing one takes a full scan but
almost no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """Return the hash of a single row. `xxhash64` skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")


def digest(columns: Sequence[str], condition: Column | bool = True) -> Column:
    """Return an aggregate expression for the digest of the rows matching `condition`, or 0 if none match."""
    return F.coalesce(F.sum(F.when(F.lit(condition), row_digest(columns))), F.lit(0))


def fingerprint(rows: DataFrame) -> list[int]:
    """Return the row count and digest of `rows` as a JSON-serializable list."""
    return list(map(int, rows.select(F.count("*"), digest(rows.columns)).first()))
