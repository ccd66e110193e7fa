"""The document schema and helpers shared by all corpus operators.

A document table has an integer `doc_id`, a `text` and any other columns. Both may be null or contain duplicates: null
text is treated as empty, and every row is a separate document. Operators that add columns overwrite existing columns
of the same name, and operators that filter preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.workspace import broadcast_if_small, materialize

ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def sanitized_text(docs: DataFrame) -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(docs["text"]), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to bigint, and the `sanitized_text`."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        sanitized_text(docs).alias("text"),
    )


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key that distinguishes different texts with the same id. It sorts by id, nulls last."""
    doc_id = docs["doc_id"].cast("bigint")
    text_hash = F.xxhash64(docs["text"])
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `keys` (anti join)."""
    return _join_on_row_key(docs, keys, "left_anti")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in the `key` column of `keys` (semi join)."""
    return _join_on_row_key(docs, keys, "left_semi")


def with_struct_fields(
    docs: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of `struct_col` to `docs` as top-level columns. Spark evaluates the struct once."""
    return docs.withColumns({name: struct_col[name] for name in field_names})


def is_in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string modulo `num_folds` equals `fold`. A null id is in no fold."""
    return (F.crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(
        materialize(keys.select(F.col("key").alias("listed_key")))
    )
    return docs.join(keys, row_key(docs) == keys["listed_key"], how)
