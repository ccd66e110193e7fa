"""Tests that sequence packing is lossless, respects capacity, and uses a near-minimal number of sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from blotter.llm.tokenizing import pack_ids
from blotter.schemas import create_local_df
from tests.llm.made_up import bag, documents, make_edge_case_rows, with_clashing_columns


def pack_and_count_sequences(
    spark, lengths: list[int], capacity: int, **options
) -> int:
    """Pack pieces of the given lengths, validate the packing, and return the number of sequences."""
    pieces_df = with_clashing_columns(
        create_local_df(spark, {"length": "bigint"}, zip(lengths))
    )
    packed_pdf = (
        pack_pieces(pieces_df, capacity, **options)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        sorted(packed_pdf["length"]) == sorted(lengths)
        and (packed_pdf["item"] == "item").all()
    )
    assert (end_offsets - packed_pdf["length"] == packed_pdf["offset"]).all() and (
        end_offsets <= capacity
    ).all()
    return packed_pdf["sequence_id"].nunique()


@given(st.lists(st.integers(1, 20)))
def test_best_fit_picks_fullest_bin_with_enough_capacity(lengths):
    bin_sizes: dict[int, int] = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, 20), strict=True
    ):
        best_fit_size = max(
            (size for size in bin_sizes.values() if size + length <= 20), default=0
        )
        assert offset == bin_sizes.get(bin_id, 0) == best_fit_size
        bin_sizes[bin_id] = offset + length


def test_merging_underfilled_bins_recovers_capacity_wasted_by_small_groups(spark):
    rng = random.Random(1)
    lengths = [min(512, 1 + int(rng.lognormvariate(4, 1))) for _ in range(3_000)]
    unmerged_count = pack_and_count_sequences(
        spark, lengths, 512, items_per_task=60, nearly_full=0
    )
    merged_count = pack_and_count_sequences(
        spark, lengths, 512, items_per_task=60, fan_in=3, nearly_full=0.98
    )
    assert merged_count <= 1.02 * sum(lengths) / 512 < unmerged_count


def test_tree_merge_matches_per_level_best_fit(spark):
    lengths = random.Random(2).choices([3, 7, 11, 40, 64], k=200)
    hashes = [
        row[0] for row in spark.range(len(lengths)).selectExpr("xxhash64(id)").collect()
    ]

    def total_length(items: list[int]) -> int:
        return sum(lengths[item] for item in items)

    full_bins, open_bins = [], [[item] for item in range(len(lengths))]
    for num_groups in (4, 2, 1):
        bins = {}
        for group in range(num_groups):
            group_bins = [
                items for items in open_bins if hashes[items[0]] % num_groups == group
            ]
            group_bins.sort(key=lambda items: (-total_length(items), items[0]))
            for items, first_index in zip(
                group_bins, pack_best_fit(list(map(total_length, group_bins)), 100)[0]
            ):
                bins.setdefault(group_bins[first_index][0], []).extend(items)
        full_bins += [items for items in bins.values() if total_length(items) == 100]
        open_bins = [items for items in bins.values() if total_length(items) < 100]
        if len(open_bins) > 50 * (num_groups - 1):
            break

    pieces_df = create_local_df(
        spark, {"place": "bigint", "length": "bigint"}, enumerate(lengths)
    ).coalesce(1)
    packed_df = pack_pieces(pieces_df, 100, items_per_task=50, fan_in=2, nearly_full=1)
    expected = {
        (item, items[0], total_length(items[:i]))
        for items in full_bins + open_bins
        for i, item in enumerate(items)
    }
    assert set(bag(packed_df, "place", "sequence_id", "offset")) == expected


def test_tree_merge_terminates_when_bins_cannot_merge(spark):
    assert pack_and_count_sequences(spark, [60] * 200, 100, items_per_task=10) == 200


def test_empty_input_produces_no_sequences(spark):
    assert pack_and_count_sequences(spark, [], 100) == 0


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 100"):
        pack_and_count_sequences(spark, [5, length], 100)


def test_sequences_preserve_all_token_ids_of_edge_case_rows(
    spark, tokenizer_path, library_ids
):
    expected = Counter(
        (doc_id, start // 256, start, pack_ids(ids[start : start + 256]))
        for doc_id, ids in (
            (doc_id, [*library_ids(text), 1]) for doc_id, text in make_edge_case_rows()
        )
        for start in range(0, len(ids), 256)
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, make_edge_case_rows()), tokenizer_path, end_id=1, capacity=256
    )
    packed_df = pack_pieces(pieces_df, 256, items_per_task=50)
    assert bag(packed_df, "doc_id", "piece", "start", "ids") == expected

    unpacked = Counter(
        (
            seg.doc_id,
            seg.piece,
            256 * seg.piece,
            sequence.ids[4 * seg.offset : 4 * (seg.offset + seg.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for seg in sequence.segments
    )
    assert unpacked == expected
