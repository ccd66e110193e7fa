"""Detect benchmark contamination in training documents using the positional index.

A *window* is a word n-gram of a benchmark item, with n = `window_words`. A shorter item forms a single window, unless
it has no words. A document word is a *hit* if it is covered by an exact match of any window. A document is
*contaminated* if it has hits and they make up at least `percent` percent of its words.

Many items may share a window, such as a common prompt. Each distinct window is searched once, and hits are counted
without joining to the items. Windows that belong to the same set of items form a *family*, and items are looked up
once per distinct set of families.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import exclude_by_keys
from blotter.llm.postings import PositionalIndex, build_index, term_of, extract_words
from blotter.operators.skew import salted_join
from blotter.sources.digests import digest
from blotter.workspace import (
    broadcast_if_small,
    materialize,
    scratch_folder,
    with_size_bound,
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching thresholds. A near match has all words of a window, each within `slop` of its expected position."""

    window_words: int = 13
    percent: int = 5
    slop: int = 1


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `(doc, item_id, start, length, distance)` for each match of a window of `benchmark (item_id, text)`.

    `distance` is 0 for an exact match. `index.documents()` maps each `doc` to its source row.
    """
    windows = _build_benchmark_windows(benchmark, rule)
    phrase_items = materialize(windows.select("phrase", "item_id").distinct())
    matches = salted_join(
        _find_occurrences(index, windows, rule), phrase_items, ["phrase"]
    )
    return matches.select("doc", "item_id", "start", "length", "distance")


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `(key, doc_id, n_words, n_hit, items, near_items, contaminated)` for every indexed row.

    `items` holds the sorted ids, as strings, of the items with an exact match. `near_items` holds those with only near
    matches, which do not count as hits. A null or empty text has no words and is not contaminated. Duplicate rows each
    get a result, and duplicate items count once. An item with a null id produces hits but is not listed. An empty
    benchmark flags no documents, and an empty index returns no rows. Texts are searched in full regardless of length,
    and other columns of either table are ignored.
    """
    windows = _build_benchmark_windows(benchmark, rule)
    occurrences = _find_occurrences(index, windows, rule)
    profiles, item_lists = _items_by_profile(occurrences, windows)
    report = _with_hit_counts(index, occurrences, rule).join(
        broadcast_if_small(profiles), "doc", "left"
    )
    empty_array = F.array().cast("array<string>")
    item_cols = (
        F.coalesce(name, empty_array).alias(name) for name in ("items", "near_items")
    )
    report_with_items = salted_join(report, item_lists, ["profile"], "left")
    return report_with_items.select(
        "key", "key.doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, using a temporary index built for this call."""
    with scratch_folder(docs.sparkSession) as index_dir:
        index = build_index(docs, index_dir)
        report = _with_hit_counts(
            index,
            _find_occurrences(
                index, _build_benchmark_windows(benchmark, rule), replace(rule, slop=0)
            ),
            rule,
        )
        return exclude_by_keys(
            docs, materialize(report.filter("contaminated").select("key"))
        )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return `(item_id, terms, phrase)` for each window, where `phrase` is the hash of its terms."""
    terms = F.transform(extract_words(F.col("text")), term_of)
    items = materialize(
        benchmark.select(F.col("item_id").cast("string"), terms.alias("terms"))
    )
    window_starts = F.explode(
        F.sequence(
            F.lit(1), F.greatest(F.size("terms") - rule.window_words + 1, F.lit(1))
        )
    )
    windows = items.filter("size(terms) > 0").withColumn("first", window_starts)
    windows = windows.select(
        "item_id", F.slice("terms", "first", rule.window_words).alias("terms")
    )
    return windows.withColumn("phrase", F.xxhash64("terms"))


def _find_occurrences(
    index: PositionalIndex, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    return index.search(
        materialize(windows.select("phrase", "terms").distinct()), rule.slop
    )


def _with_hit_counts(
    index: PositionalIndex, occurrences: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the documents with `n_hit` and `contaminated` added. Each document sorts at most one span per word."""
    spans = (
        occurrences.filter("distance = 0")
        .groupBy("doc", "start")
        .agg(F.expr("max(start + length) AS beyond"))
    )
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = F.greatest(
        F.col("beyond") - F.greatest("start", F.max("beyond").over(preceding)), F.lit(0)
    )
    hit_counts = (
        spans.withColumn("newly_hit", new_hits)
        .groupBy("doc")
        .agg(F.sum("newly_hit").alias("n_hit"))
    )
    documents = (
        index.documents()
        .join(broadcast_if_small(materialize(hit_counts)), "doc", "left")
        .fillna(0, ["n_hit"])
    )
    n_hit = F.col("n_hit")
    return documents.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def _items_by_profile(
    occurrences: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `(doc, profile)` and `(profile, items, near_items)` lookup tables.

    A profile is a hash of the families that a document matches and whether each has an exact match.
    """
    phrase_items = materialize(windows.select("phrase", "item_id").dropna().distinct())
    families = materialize(
        phrase_items.groupBy("phrase").agg(digest(["item_id"]).alias("family"))
    )
    family_items = materialize(
        salted_join(phrase_items, families, ["phrase"])
        .select("family", "item_id")
        .distinct()
    )

    doc_families = (
        salted_join(occurrences, families, ["phrase"])
        .groupBy("doc", "family")
        .agg(F.expr("min(distance) = 0 AS exact"))
    )
    doc_families = doc_families.groupBy("doc").agg(
        F.expr("sort_array(collect_list(struct(family, exact))) AS families")
    )
    doc_families = materialize(
        doc_families.withColumn("profile", F.unhex(F.sha2(F.to_json("families"), 256)))
    )
    profile_families = materialize(
        doc_families.dropDuplicates(["profile"]).select("profile", F.inline("families"))
    )
    exact_items = F.collect_set(F.when(F.col("exact"), F.col("item_id")))
    near_items = F.array_except(F.collect_set("item_id"), exact_items)
    item_lists = salted_join(profile_families, family_items, ["family"]).groupBy(
        "profile"
    )
    item_lists = item_lists.agg(
        F.sort_array(exact_items).alias("items"),
        F.sort_array(near_items).alias("near_items"),
    )
    return with_size_bound(
        doc_families.select("doc", "profile"), doc_families
    ), materialize(item_lists)
