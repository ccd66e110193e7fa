"""Tests for full and incremental line deduplication, checked against a brute-force implementation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from blotter.llm import line_runs
from blotter.llm.line_dedup import LineDeduplicator, LineDedupRule, drop_repeated_lines
from blotter.sources.buckets import read_bucketed
from tests.llm.made_up import bag, documents, make_edge_case_rows, prose

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")
FOOTER = "Subscribe to the newsletter of this made-up site today"


def brute_force(
    rows: list[tuple],
    known: list[tuple] | None = None,
    rule: LineDedupRule = LineDedupRule(),
) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().lower().decode().strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(list)
    results = Counter()
    for doc_id, text in known or rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    canonical_doc_ids = {
        line_key: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= rule.min_chars and len(ids) >= rule.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return results


def corpus() -> list[tuple]:
    rng = random.Random(1)
    shared_lines = [
        *prose(rng, 40).split("\n"),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "x" * 39 + " ",
        "",
        f"\xa0{FOOTER}",
    ]

    def make_line() -> str:
        line = rng.choice(
            [rng.choice(shared_lines), rng.choice(shared_lines), FOOTER, prose(rng, 1)]
        )
        return rng.choice([line, line, f" \t{line}\r", line.encode().upper().decode()])

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(100, 220)
    ]
    rows += [
        *make_edge_case_rows(),
        *[(None, "n" * 50)] * 5,
        *[(999, f"{FOOTER}\n\n{FOOTER}\n")] * 2,
    ]
    rows.append((50, f"{FOOTER}\n" * 20_000))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_for_any_batch_count(spark, at_any_size, batches):
    rows = corpus()
    docs = documents(spark, rows)
    cleaned = drop_repeated_lines(docs, batches=batches)
    assert bag(cleaned, *RESULT_COLUMNS) == brute_force(rows)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"] and bag(
        cleaned, "key"
    ) == bag(docs, "key")


def test_deduplicates_line_in_five_documents_but_not_four(spark):
    rows = [
        (
            doc_id,
            f"{FOOTER}\n{'y' * 40 if doc_id else ''}\n{'y' * 40 if doc_id else ''}",
        )
        for doc_id in range(5)
    ]
    dropped = bag(
        drop_repeated_lines(documents(spark, rows), batches=2), "doc_id", "n_dropped"
    )
    assert dropped == Counter([(0, 1), (1, 1), (2, 1), (3, 1), (4, 0)])


def test_empty_table_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark)).count() == 0


def test_unordered_batches_are_counted_once_and_compacted(spark, tmp_path):
    rows, level_sizes = corpus(), []
    batches = [rows[offset::5] for offset in range(5)]
    for i, batch in enumerate(batches):
        deduplicator = LineDeduplicator(
            spark, str(tmp_path), runs_per_level=2, buckets=3
        )
        cleaned = deduplicator.add(f"day {i}", documents(spark, batch))
        assert bag(cleaned, *RESULT_COLUMNS) == brute_force(
            batch, known=sum(batches[: i + 1], [])
        )
        level_sizes.append([len(level) for level in deduplicator.runs.levels()])
    assert (
        level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
        and len(deduplicator.runs.superseded()) == 6
    )

    deduplicator.add("day 2", documents(spark, batches[2]))
    assert bag(
        deduplicator.clean(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force(rows)
    assert (
        "Exchange"
        not in deduplicator.runs.common_lines()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    with pytest.raises(ValueError, match="up to 5 documents"):
        LineDeduplicator(spark, str(tmp_path), LineDedupRule(min_documents=9))


def test_later_runs_omit_known_duplicate_line_with_unchanged_canonical_doc(
    spark, tmp_path
):
    deduplicator = LineDeduplicator(spark, str(tmp_path), buckets=2)
    deduplicator.add(
        "new", documents(spark, [(doc_id, FOOTER) for doc_id in range(10, 15)])
    )
    deduplicator.add("old", documents(spark, [(1, f"{FOOTER}\n{'z' * 40}")]))
    assert bag(
        read_bucketed(spark, f"{tmp_path}/{deduplicator.runs.levels()[0][1]}"),
        "documents",
        "keeper",
    ) == {(1, 1): 1}


def test_retry_completes_failed_compaction(spark, tmp_path, monkeypatch):
    deduplicator = LineDeduplicator(spark, str(tmp_path), runs_per_level=2, buckets=2)
    rows = [(n, FOOTER) for n in range(4)]
    deduplicator.add("a", documents(spark, rows[:2]))
    writers = [line_runs.write_bucketed]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(line_runs, "write_bucketed", lambda *args: writers.pop()(*args))
        deduplicator.add("b", documents(spark, rows[2:]))
    assert bag(deduplicator.add("b", documents(spark, rows[2:])), "n_dropped") == {
        (0,): 2
    }
    assert [len(level) for level in deduplicator.runs.levels()] == [0, 1]
