"""Line-level deduplication: remove boilerplate, meaning long lines that appear in many documents.

Texts are split on line feeds. Each line is normalized by stripping ASCII whitespace and lowercasing A to Z, and is
identified by the 128-bit hash of the result. A line that is long and frequent enough is removed from every document
except the one with the largest id that contains it. Counts are kept in a `LineCountStore`, updated batch by batch.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import map_texts, to_utf8_bytes
from blotter.llm.corpus import row_key, sanitized_text
from blotter.llm.line_runs import LineCountStore
from blotter.operators.skew import salted_join
from blotter.workspace import broadcast_if_small, materialize, scratch_folder

_LINE_OCCURRENCES_TYPE = "array<struct<line_hash: binary, lines: array<int>>>"
_LINE_OCCURRENCES_ARROW_TYPE = pa.list_(
    pa.struct({"line_hash": pa.binary(), "lines": pa.list_(pa.int32())})
)


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for removing a line: its minimum normalized length in code points and minimum document frequency."""

    min_chars: int = 40
    min_documents: int = 5


class LineDeduplicator:
    """Deduplicates lines incrementally across batches, persisting the counts in `folder` between sessions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupRule = LineDedupRule(),
        **store_options: int,
    ):
        self.rule = rule
        self.runs = LineCountStore(spark, folder, rule.min_documents, **store_options)

    def add(self, batch_id: str, docs: DataFrame) -> DataFrame:
        """Count the batch's lines (idempotent per `batch_id`) and return it deduplicated, as `clean` would."""
        occurrences_df = materialize(
            extract_line_occurrences(docs, self.rule.min_chars)
        )
        self.runs.add(batch_id, occurrences_df.select("line_hash", "key.doc_id"))
        return _remove_lines(docs, _find_duplicate_lines(occurrences_df, self.runs))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines using the counts so far. On old batches, this also drops lines that are now common."""
        return _remove_lines(
            docs,
            _find_duplicate_lines(
                materialize(extract_line_occurrences(docs, self.rule.min_chars)),
                self.runs,
            ),
        )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 4
) -> DataFrame:
    """Remove repeated lines from each row's `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are counted in a temporary store, in `batches` descending id ranges, and are removed only after all batches
    have been counted. The result therefore does not depend on `batches`.

    A null or empty text is treated as one empty line and returned as an empty string. A line is counted once per row,
    including duplicate rows. All rows with the largest id keep the line, and a null id sorts below any other. Texts
    are never truncated, other columns pass through, and an empty table returns no rows.
    """
    spark = docs.sparkSession
    occurrences_df = extract_line_occurrences(docs, rule.min_chars).withColumn(
        "batch", _assign_batch(docs, batches)
    )
    with scratch_folder(spark) as folder:
        occurrences_df.write.partitionBy("batch").parquet(f"{folder}/holdings")
        occurrences_df = spark.read.schema(occurrences_df.schema).parquet(
            f"{folder}/holdings"
        )
        store = LineCountStore(spark, f"{folder}/runs", rule.min_documents)
        for batch_id in range(batches):
            store.add(
                str(batch_id),
                occurrences_df.filter(F.col("batch") == batch_id).select(
                    "line_hash", "key.doc_id"
                ),
            )
        return _remove_lines(docs, _find_duplicate_lines(occurrences_df, store))


def extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return `(key, line_hash, lines)` per `row_key` and distinct long normalized line. Line numbers are 0-based."""
    occurrences = map_texts(
        docs, partial(_hash_lines, min_chars=min_chars), _LINE_OCCURRENCES_TYPE
    )
    # The row key hashes the whole text, so compute it before exploding the row.
    keyed_df = docs.select(row_key(docs).alias("key"), occurrences.alias("held"))
    return keyed_df.select("key", F.inline_outer("held")).filter(
        "line_hash IS NOT NULL"
    )


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.Array:
    def group_lines_by_hash(text: bytes) -> list[tuple[bytes, list[int]]]:
        line_numbers_by_hash = defaultdict(list)
        # On bytes, `lower` and `strip` only affect ASCII. A code point is at most four bytes.
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(line) >= 4 * min_chars or len(line.decode()) >= min_chars:
                line_numbers_by_hash[xxhash.xxh3_128_digest(line)].append(line_number)
        return list(line_numbers_by_hash.items())

    return pa.array(
        map(group_lines_by_hash, to_utf8_bytes(texts)), _LINE_OCCURRENCES_ARROW_TYPE
    )


def _assign_batch(docs: DataFrame, batches: int) -> Column:
    """Return the batch number for each `key`. The largest ids come first, so a line's `keeper` never changes later."""
    ids_df = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"))
    boundaries = ids_df.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    return sum(
        (
            F.when(F.col("key.doc_id") > boundary, 0).otherwise(1)
            for boundary in boundaries
        ),
        F.lit(0),
    )


def _find_duplicate_lines(
    occurrences_df: DataFrame, store: LineCountStore
) -> DataFrame:
    """Return `(key, surplus)` for each document with duplicate lines, where `surplus` is the line numbers to drop."""
    common_df = salted_join(
        occurrences_df, materialize(store.common_lines()), ["line_hash"]
    )
    duplicates_df = common_df.filter("NOT key.doc_id <=> keeper")
    return materialize(
        duplicates_df.groupBy("key").agg(
            F.flatten(F.collect_set("lines")).alias("surplus")
        )
    )


def _remove_lines(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    duplicates_df = broadcast_if_small(duplicates_df)
    text = sanitized_text(docs)
    dropped_indices = duplicates_df["surplus"]
    lines = F.split(text, "\n")

    def join_remaining_lines(doc_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: doc_lines[index]), "\n"
        )

    # Binding the lines to a lambda argument splits the text once rather than once per line.
    cleaned_text = F.when(dropped_indices.isNull(), text).otherwise(
        F.transform(F.array(lines), join_remaining_lines)[0]
    )
    counts = {
        "n_lines": F.array_size(lines),
        "n_dropped": F.coalesce(F.array_size(dropped_indices), F.lit(0)),
    }
    joined_df = docs.join(duplicates_df, row_key(docs) == duplicates_df["key"], "left")
    result_df = joined_df.withColumns(
        {
            "text": cleaned_text,
            **{name: count.cast("bigint") for name, count in counts.items()},
        }
    )
    return result_df.drop(duplicates_df["key"], dropped_indices)
