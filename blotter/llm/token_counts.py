"""Exact token counts, with large documents tokenized in parallel using overlap resynchronization.

A large text is split into overlapping chunks, which are encoded independently with offsets. Tokenization is unreliable
near chunk edges, so adjacent chunks are merged at a *stable boundary* within their overlap: a position away from the
edges where both start a new pre-token and agree on the tokens and offsets of the complete pre-tokens on either side.

This makes the merge exact. A pre-tokenizer scans left to right, so the left chunk, which is correct from its own
merge point onward, is correct up to the boundary. The scan keeps no state between pre-tokens and no token spans two
of them, so the right chunk is correct from the boundary onward. If any overlap has no stable boundary, the document
is retried with a larger overlap, eventually falling back to a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.batches import (
    map_batches,
    map_texts,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from blotter.llm.corpus import select_id_and_text
from blotter.llm.tokenizing import BYTES_PER_ID, Encoder, broadcast_encoder
from blotter.operators.skew import get_shuffle_partitions
from blotter.workspace import broadcast_if_small, materialize, materialize_with_count

# Multiplier applied to the overlap when retrying documents whose chunks could not be merged.
OVERLAP_GROWTH_FACTOR = 8
# Must exceed the number of characters a pre-tokenizer looks ahead to find the end of a pre-token.
LOOKAHEAD = 8

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens, n_chunks, overlap)` per row, with the same counts as unchunked encoding.

    Texts longer than `chunk_chars` characters are split into `n_chunks` chunks that extend `overlap` characters into
    each neighbor; the `overlap` column reports the value finally used. Null or empty texts have zero bytes and tokens.
    Rows with duplicate or null ids are counted separately, other columns are ignored, and empty input produces an
    empty result.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_large = (F.col("n_bytes") > chunk_chars) & (F.length("text") > chunk_chars)

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(encoder.value.encode(text)) // BYTES_PER_ID
                for text in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    small_docs = texts.filter(~is_large)
    small_counts = small_docs.withColumn(
        "n_tokens", map_texts(small_docs, count_unchunked, "bigint")
    )
    results = [
        small_counts.selectExpr(
            "doc_id", "n_bytes", "n_tokens", "1L AS n_chunks", "0L AS overlap"
        )
    ]

    # Checkpoint to keep the generated row ids stable, since they distinguish rows with the same `doc_id`.
    large_docs, num_pending = materialize_with_count(
        texts.filter(is_large).withColumn("row", F.monotonically_increasing_id())
    )
    pending = large_docs
    while num_pending:
        chunks = _split_into_chunks(pending, max(chunk_chars, 2 * overlap), overlap)
        merged = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, encoder, overlap))
        )
        verified = merged.filter("proven").drop("row", "proven")
        results.append(verified.withColumn("overlap", F.lit(overlap).cast("bigint")))
        failed, num_pending = materialize_with_count(
            merged.filter("NOT proven").select("row")
        )
        pending = large_docs.join(broadcast_if_small(failed), "row", "left_semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, results)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Return one row per chunk with its starting character `offset`, repartitioned evenly across tasks."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            chunks = [
                (row, start, text[start : split_point + stride + overlap])
                for row, text in enumerate(batch["text"].to_pylist())
                for split_point in range(0, len(text), stride)
                for start in [max(split_point - overlap, 0)]
            ]
            rows, offsets, chunk_texts = map(list, zip(*chunks))
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows),
                    "offset": offsets,
                    "text": chunk_texts,
                }
            )

    documents = texts.select(
        F.struct("row", "doc_id", "n_bytes").alias("document"), "text"
    )
    chunks = map_batches(
        documents,
        chunk_partition,
        f"document {documents.dtypes[0][1]}, offset bigint, text string",
    )
    return chunks.repartition(get_shuffle_partitions(chunks), "document.row", "offset")


def _encode_chunks(
    chunks: DataFrame, encoder: Broadcast[Encoder], overlap: int
) -> DataFrame:
    """Return each chunk's token count and the candidate boundaries in its `head` and `tail` overlaps."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            rows = zip(batch["text"].to_pylist(), batch["offset"].to_pylist())
            counts, heads, tails = zip(
                *(
                    _encode_chunk(encoder.value.tokenizer, *chunk, overlap)
                    for chunk in rows
                )
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "offset": batch["offset"],
                    "n_tokens": pa.array(counts, pa.int64()),
                    "head": pa.array(heads, _BOUNDARIES_TYPE),
                    "tail": pa.array(tails, _BOUNDARIES_TYPE),
                }
            )

    boundary_schema = "head map<bigint, bigint>, tail map<bigint, bigint>"
    return map_batches(
        chunks,
        encode_partition,
        f"document {chunks.dtypes[0][1]}, offset bigint, n_tokens bigint, {boundary_schema}",
    )


def _encode_chunk(
    tokenizer: Tokenizer, text: str, offset: int, overlap: int
) -> tuple[int, dict, dict]:
    """Return the token count, plus head and tail maps from boundary fingerprint to the number of preceding tokens."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    ids, spans = encoding.ids, encoding.offsets
    pretoken_starts = np.flatnonzero(
        np.diff(np.array(encoding.word_ids, dtype=np.int64), prepend=-1)
    ).tolist()
    # A chunk edge may split a special token, which would then be tokenized as ordinary text.
    margin = LOOKAHEAD + max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )

    head, tail = {}, {}
    # The first and last pre-tokens may be truncated, so neither can be used to verify a boundary.
    for prev_start, boundary, next_start in zip(
        pretoken_starts[1:], pretoken_starts[2:], pretoken_starts[3:]
    ):
        begin = spans[prev_start][0]
        end = spans[next_start - 1][1]
        in_head = end <= 2 * overlap
        in_tail = begin >= len(text) - 2 * overlap
        if (in_head or in_tail) and margin <= begin and end <= len(text) - margin:
            tokens = np.column_stack(
                (
                    ids[prev_start:next_start],
                    np.array(spans[prev_start:next_start]) + offset,
                )
            )
            fingerprint = (
                xxhash.xxh3_64_intdigest(tokens.tobytes(), seed=boundary - prev_start)
                >> 1
            )
            if in_head:
                head[fingerprint] = boundary
            if in_tail:
                tail[fingerprint] = boundary
    return len(ids), head, tail


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts per document without double-counting tokens in the overlaps."""
    paired = chunks.withColumn(
        "next_head",
        F.lead("head").over(Window.partitionBy("document").orderBy("offset")),
    )
    stable_boundary = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    net_tokens = F.try_element_at("tail", stable_boundary) - F.try_element_at(
        "next_head", stable_boundary
    )
    contribution = F.when(F.col("next_head").isNull(), F.col("n_tokens")).otherwise(
        net_tokens
    )
    totals = paired.groupBy("document").agg(
        F.sum(contribution).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(contribution.isNotNull()).alias("proven"),
    )
    return totals.select("document.*", "n_tokens", "n_chunks", "proven")
