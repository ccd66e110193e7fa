"""Canonicalize category spellings. The analyses match categories exactly, so variants would split their results."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName
from blotter.operators.skew import salted_join
from blotter.plans.incidents import most_frequent_value
from blotter.schemas import REPORT_ANALYSIS, require_columns
from blotter.workspace import materialize

# Word separators in a category: underscores, spaces, and the control characters from tab to carriage return.
SEPARATOR_PATTERN = r"[_ \x09-\x0D]+"


def normalize_category(category: ColumnOrName) -> Column:
    """Normalize to lowercase Unicode NFKC with single spaces between words, preserving accents and punctuation."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        normalized = (
            text and unicodedata.normalize("NFKC", text).lower()
            for text in texts.to_pylist()
        )
        return pa.array(normalized, pa.string())

    # Spark has no built-in function for Unicode normalization.
    return F.trim(
        F.regexp_replace(
            F.arrow_udf(normalize_batch, "string")(F.make_valid_utf8(category)),
            SEPARATOR_PATTERN,
            " ",
        )
    )


def category_spellings(analysis: DataFrame) -> DataFrame:
    """Return `(raw_category, category, row_count)`: each spelling with its canonical spelling and row count.

    Among spellings with the same `normalize_category` value, the most frequent is canonical, with ties broken by the
    smallest value. Spellings that normalize to an empty string map to null. Only distinct spellings are normalized,
    and their cardinality is unbounded.
    """
    categorized = require_columns(analysis, "report_analysis", "category").filter(
        "category IS NOT NULL"
    )
    counts = categorized.groupBy(F.col("category").alias("raw_category")).agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(
        counts.withColumn("plain", normalize_category("raw_category"))
    )
    canonical_category = most_frequent_value("raw_category", "row_count").alias(
        "category"
    )
    canonical_lookup = materialize(
        spellings.filter("plain != ''").groupBy("plain").agg(canonical_category)
    )
    return salted_join(spellings, canonical_lookup, ["plain"], "left").select(
        "raw_category", "category", "row_count"
    )


def harmonize(analysis: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map each analysis row to its canonical `category` using `spellings`, keeping the original as `raw_category`."""
    require_columns(analysis, "report_analysis", *REPORT_ANALYSIS)
    raw_analysis = analysis.select(*REPORT_ANALYSIS).withColumnRenamed(
        "category", "raw_category"
    )
    canonicalized = salted_join(
        raw_analysis, materialize(spellings), ["raw_category"], "left"
    )
    return canonicalized.select(
        "report_id", "raw_category", "category", "severity", "analyzed_at"
    )
