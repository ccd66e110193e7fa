"""Pack documents into training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into bounded-size groups, and each group is packed with best-fit decreasing.
Nearly full bins are final. Underfull bins become the items of the next level, which merges `fan_in` groups into one,
and so on up the tree. Only lengths pass through the levels; token ids are shuffled once, if sequences are assembled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    map_batches,
    map_groups,
    split_batches_by_bytes,
    to_utf8_bytes,
)
from blotter.llm.corpus import select_id_and_text
from blotter.llm.tokenizing import BYTES_PER_ID, pack_ids, broadcast_encoder
from blotter.workspace import materialize_with_metrics


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`. Every piece of a document except the last is full. `ids` are
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only the end id, and rows
    with a duplicate or null id each yield their own pieces. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_bytes = pack_ids([end_id])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            encoded_docs = (
                encoder.value.encode(text) + end_bytes
                for text in to_utf8_bytes(batch["text"])
            )
            pieces = [
                (
                    row,
                    start,
                    ids[start * BYTES_PER_ID : (start + capacity) * BYTES_PER_ID],
                )
                for row, ids in enumerate(encoded_docs)
                for start in range(0, len(ids) // BYTES_PER_ID, capacity)
            ]
            rows, starts, chunks = map(list, zip(*pieces))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(chunk) // BYTES_PER_ID for chunk in chunks],
                    "ids": chunks,
                }
            )

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    nearly_full: float = 0.995,
    items_per_task: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, contiguous from 0.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. A bin is final once its fill ratio reaches
    `nearly_full`. If a level does not reduce the number of groups, its bins cannot be merged and are also final.
    Duplicate pieces are all packed, and empty input returns no rows. Existing `sequence_id` and `offset` columns are
    replaced; other columns pass through. Ties are broken by input position, so assignments depend on row order and
    partitioning.
    """
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    # Checkpoint so that the generated item ids stay stable. A bin takes the id of its first item.
    indexed = pieces.select(
        F.struct("*").alias("piece"),
        "length",
        F.monotonically_increasing_id().alias("item"),
    )
    indexed, metrics = materialize_with_metrics(
        indexed, items=F.count("*"), misfits=F.count_if(~is_valid_length)
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    levels = []
    items = indexed.select("item", F.col("length").cast("bigint"))
    num_groups = max(1, math.ceil(metrics["items"] / items_per_task))
    is_underfull = (F.col("item") == F.col("bin")) & (
        F.col("bin_length") < nearly_full * capacity
    )
    while True:
        level, metrics = materialize_with_metrics(
            _pack_groups(items, num_groups, capacity), items=F.count_if(is_underfull)
        )
        levels.append(level.select("item", "bin", "offset"))
        next_num_groups = max(
            math.ceil(num_groups / fan_in), math.ceil(metrics["items"] / items_per_task)
        )
        if next_num_groups >= num_groups or not metrics["items"]:
            break
        items = level.filter(is_underfull).selectExpr("item", "bin_length AS length")
        num_groups = next_num_groups

    packed = indexed.join(_compose_levels(levels), "item")
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    columns = (F.col("piece")[name].alias(name) for name in passthrough_cols)
    return packed.select(*columns, F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the output of `pack_pieces` into `(sequence_id, length, ids, segments)` rows.

    `segments` records each piece's position, for attention masks. Each aggregation group holds only one sequence's ids.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best-fit. Return each item's bin id (the index of the bin's first item) and offset."""
    bin_ids, offsets = [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    for item, length in enumerate(lengths):
        bin_id, free_space = item, capacity
        if (best_fit_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids, offsets


def _pack_groups(items: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Pack one level of `(item, length)` rows and return `(item, bin, offset, bin_length)`."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_lengths = np.bincount(bin_ids, weights=lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_ids],
                "offset": offsets,
                "bin_length": bin_lengths[bin_ids],
            }
        )

    partitioned = items.withColumn(
        "group", F.pmod(F.xxhash64("item"), F.lit(num_groups))
    )
    return map_groups(
        partitioned,
        "group",
        pack_group,
        "item bigint, bin bigint, offset bigint, bin_length bigint",
    )


def _compose_levels(levels: list[DataFrame]) -> DataFrame:
    """Resolve the levels top-down and return the final `(item, bin, offset)` of each lowest-level item."""
    resolved = levels[-1]
    for level in reversed(levels[:-1]):
        parent_bins = resolved.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS outer_offset"
        )
        resolved = level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(outer_offset, 0) AS offset",
        )
    return resolved
