"""Tests for the positional index and the contamination report, checked against a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from blotter.llm import decontamination
from blotter.llm.decontamination import (
    ContaminationRule,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from blotter.llm.postings import PositionalIndex, build_index, open_index, extract_words
from blotter.schemas import create_local_df
from tests.llm.made_up import (
    bag,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in items if split(item)
    ):
        width = min(len(item), 13)
        ngrams = {item[start : start + width] for start in range(len(item) - width + 1)}
        for start in (
            start
            for start in range(len(tokens))
            if tokens[start : start + width] in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
    )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long_item = words(rng, 30, "bb")
    null_id_item = words(rng, 13, "cc")
    items = [
        (9, long_item),
        (10, long_item[5:22]),
        (9, long_item),
        (None, null_id_item),
        (3, ["ka", "lo"]),
        (4, ["la"] * 14),
        (5, ["One"]),
    ]
    items = [(item_id, " ".join(item)) for item_id, item in items] + [
        (6, "?!"),
        (7, None),
        (8, "École"),
    ]
    texts = [
        long_item,
        long_item[:12],
        [*long_item[:13], *words(rng, 247, "dd")],
        [*long_item[:13], *words(rng, 248, "dd")],
        [*long_item[:20], "x", *long_item[3:]],
        [f"{word.upper()},_" for word in long_item],
        ["la"] * 40,
        ["école"],
        ["ÉCOLE"],
        *([*words(rng, 20), *null_id_item] for _ in range(60)),
    ]
    return (
        make_edge_case_rows()
        + [(100 + i, " ".join(text)) for i, text in enumerate(texts)]
        + [(100, "clean")],
        items,
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    text = "x".join(
        map(chr, [*range(0x101), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF])
    )
    docs = documents(spark, [(1, text)])
    assert tuple(
        word.encode().lower()
        for word in docs.select(extract_words(docs["text"])).first()[0]
    ) == split(text)


def test_index_caps_segment_count_without_losing_postings(spark, tmp_path):
    docs = documents(spark, [(doc_id, "three short words") for doc_id in range(50)])
    index = build_index(docs, str(tmp_path / "index"), segment_bytes=10, max_segments=3)
    assert len(index.rows.inputFiles()) == 3 and index.postings().count() == 150


def test_report_matches_brute_force(spark, tmp_path, planted, at_any_size):
    rows, items = planted
    index = build_index(documents(spark, rows), str(tmp_path / "index"))
    report = build_contamination_report(
        index, with_clashing_columns(create_local_df(spark, ITEMS_SCHEMA, items))
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in report
    )
    assert actual == Counter(
        (doc_id, *brute_force(text, items)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows(spark, planted):
    rows, items = planted
    clean_rows = [row for row in rows if not brute_force(row[1], items)[-1]]
    assert (
        (100, "clean") in clean_rows
        and 103 in dict(clean_rows)
        and 102 not in dict(clean_rows)
    )
    decontaminated = drop_contaminated(
        documents(spark, rows), create_local_df(spark, ITEMS_SCHEMA, items)
    )
    assert bag(decontaminated) == bag(documents(spark, clean_rows))


def test_reports_near_matches_with_distance(spark, tmp_path):
    texts = [
        "a b c rare d e",
        "a x b c rare d e",
        "a b c rare x x d e",
        "a b c rare x x x d e",
        "a b c d e a b c d e",
    ]
    index = build_index(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    items = create_local_df(spark, ITEMS_SCHEMA, [(1, texts[0])])
    rule = ContaminationRule(slop=2)
    matches = find_benchmark_matches(index, items, rule).join(index.documents(), "doc")
    assert set(bag(matches, "key.doc_id", "distance")) == {(0, 0), (1, 1), (2, 2)}
    near_matches = build_contamination_report(index, items, rule).filter(
        "size(near_items) > 0"
    )
    assert set(bag(near_matches, "doc_id", "n_hit")) == {(1, 0), (2, 0)}


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    assert bag(drop_contaminated(docs, create_local_df(spark, ITEMS_SCHEMA))) == bag(
        docs
    )
    assert (
        drop_contaminated(
            documents(spark), create_local_df(spark, ITEMS_SCHEMA, [(1, "some words")])
        ).count()
        == 0
    )


def test_shared_prompt_does_not_cause_join_explosion(spark, tmp_path, monkeypatch):
    original_join = decontamination.salted_join
    join_results = []
    monkeypatch.setattr(
        decontamination,
        "salted_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[-1],
    )
    prompt = " ".join(words(random.Random(2), 15))
    items = [(item_id, f"{prompt} item{item_id}") for item_id in range(200)]
    rows = [(doc_id, f"{prompt} page{doc_id}") for doc_id in range(200)]
    index = build_index(documents(spark, rows), str(tmp_path / "index"))
    report = build_contamination_report(
        index, create_local_df(spark, ITEMS_SCHEMA, items)
    ).collect()
    actual = Counter(
        (row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in report
    )
    assert actual == {brute_force(rows[0][1], items): 200}
    assert max(joined.count() for joined in join_results) <= 4 * 200


def test_search_uses_stored_term_counts_and_reads_postings_twice(
    spark, tmp_path, monkeypatch
):
    build_index(
        documents(spark, [(1, "a b c d a b a"), (2, None)]),
        index_dir := str(tmp_path / "index"),
    )
    index = open_index(spark, index_dir)
    original_postings = PositionalIndex.postings
    reads = []
    monkeypatch.setattr(
        PositionalIndex,
        "postings",
        lambda *args: reads.append(original_postings(*args)) or reads[-1],
    )
    report = build_contamination_report(
        index, create_local_df(spark, ITEMS_SCHEMA, [(1, "b c d a")])
    )
    assert set(bag(report, "doc_id", "n_hit")) == {(1, 4), (2, 0)} and len(reads) == 2
    assert sorted(row["count"] for row in index.terms.collect()) == [1, 1, 2, 3]
