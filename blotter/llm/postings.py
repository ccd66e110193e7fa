"""A positional inverted index with phrase and proximity search, built from DataFrame functions only.

The index is a Parquet table of postings `(term, doc, position)`, partitioned by document: texts are hash-partitioned
into bounded-size segments, and each segment is written sorted by term. Postings are therefore never shuffled, and
very frequent words cause no skew. Each document also has one row with a null term, whose `entry` identifies the source
row. A second table stores term frequencies, which let a search scan the postings just twice: once for the two rarest
terms of each phrase, and once for the other terms in the few remaining candidate documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. A term is the 64-bit hash of a word with its
ASCII letters lowercased. Positions are 1-based word indexes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.corpus import row_key
from blotter.operators.skew import salted_join
from blotter.workspace import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    scratch_folder,
    write_and_reload,
)

# Java matches this character class several times faster than the equivalent negated class.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def extract_words(text: Column) -> Column:
    """Extract the words of a text, preserving case. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Normalize and hash a word into its index term."""
    is_ascii = F.octet_length(word) == F.length(word)
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    ascii_lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowercased))


def build_index(
    docs: DataFrame,
    index_dir: str,
    segment_bytes: int = 2**22,
    max_segments: int = 2**18,
) -> PositionalIndex:
    """Index every word of `docs` into a new `index_dir`. Each row is a document, even if its id is null or duplicated.

    A segment is one file covering about `segment_bytes` of text. Sorting it takes roughly 12 times that much memory,
    so larger executors can use larger segments. Each segment is one shuffle task, so a corpus that would need more
    than `max_segments` gets larger segments, whose sorts spill to disk.
    """
    texts = docs.select(row_key(docs).alias("key"), "text")
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = texts.repartition(
        min(text_bytes // segment_bytes + 1, max_segments), "key"
    )
    tokenized = segments.select("key", extract_words(F.col("text")).alias("words"))
    entry = F.struct("key", F.size("words").cast("bigint").alias("n_words"))
    # One task writes a document's generated id and all its postings, so they stay consistent across task retries.
    with_doc_ids = tokenized.select(
        F.monotonically_increasing_id().alias("doc"), entry.alias("entry"), "words"
    )
    padded_words = F.array_prepend("words", F.lit(None).cast("string"))
    exploded = with_doc_ids.select(
        "doc", "entry", F.posexplode(padded_words).alias("position", "word")
    )
    is_entry = F.col("position") == 0
    rows = exploded.select(
        F.when(~is_entry, term_of(F.col("word"))).alias("term"),
        "doc",
        "position",
        F.when(is_entry, F.col("entry")).alias("entry"),
    )
    rows.sortWithinPartitions("term").write.option("compression", "zstd").parquet(
        f"{index_dir}/postings"
    )
    term_counts = (
        docs.sparkSession.read.parquet(f"{index_dir}/postings")
        .filter("term IS NOT NULL")
        .groupBy("term")
        .count()
    )
    term_counts.write.parquet(f"{index_dir}/terms")
    return open_index(docs.sparkSession, index_dir)


def open_index(spark: SparkSession, index_dir: str) -> PositionalIndex:
    """Load an existing index, for example to check it against a new benchmark."""
    return PositionalIndex(
        spark.read.parquet(f"{index_dir}/postings"),
        spark.read.parquet(f"{index_dir}/terms"),
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index: postings and document entries in `rows`, and frequencies in `terms (term, count)`."""

    rows: DataFrame
    terms: DataFrame

    def documents(self) -> DataFrame:
        """Return `(doc, key, n_words)` for each indexed row, where `key` is its `row_key`."""
        return self.rows.filter("term IS NULL").select("doc", "entry.*")

    def postings(self, *hints: DataFrame) -> DataFrame:
        """Return `(term, doc, position)`, filtered by any `hints` (terms or docs) small enough to broadcast."""
        postings = self.rows.filter("term IS NOT NULL").drop("entry")
        for hint in filter(
            fits_broadcast, (materialize(hint.distinct()) for hint in hints)
        ):
            postings = postings.join(F.broadcast(hint), hint.columns, "left_semi")
        return postings

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return `(phrase, length, doc, start, distance)` for each match of the distinct `phrases (phrase, terms)`.

        Each posting of a phrase's rarest term, minus that term's offset, is a candidate `start`. A candidate matches
        if every other term has a posting within `slop` positions of its expected position. `distance` is the largest
        such displacement, so 0 means an exact match. A phrase without terms has no matches.
        """
        ranked_terms = materialize(self._rank_terms(phrases))
        rarest_terms = materialize(ranked_terms.filter("rank = 1").drop("rank"))
        second_terms = _step(ranked_terms, 2, 2)
        other_terms = _step(ranked_terms, 3)
        with scratch_folder(phrases.sparkSession) as scratch_dir:
            rare_postings = write_and_reload(
                self.postings(ranked_terms.filter("rank <= 2").select("term")),
                scratch_dir,
            )
            anchors = salted_join(rare_postings, rarest_terms, ["term"])
            candidates = anchors.selectExpr(
                "phrase", "length", "doc", "position - offset AS start", "0 AS distance"
            )
            candidates = materialize(
                _intersect_postings(candidates, second_terms, rare_postings, slop)
            )
        return materialize(
            _intersect_postings(
                candidates,
                other_terms,
                self.postings(other_terms.select("term"), candidates.select("doc")),
                slop,
            )
        )

    def _rank_terms(self, phrases: DataFrame) -> DataFrame:
        """Return `(phrase, length, offset, term, rank)`, rarest first. Terms absent from the corpus rank first."""
        phrase_terms = phrases.select(
            "phrase", F.size("terms").alias("length"), "terms"
        )
        phrase_terms = phrase_terms.select(
            "phrase", "length", F.posexplode("terms").alias("offset", "term")
        )
        query_terms = broadcast_if_small(
            materialize(phrase_terms.select("term").distinct())
        )
        frequencies = materialize(self.terms.join(query_terms, "term", "left_semi"))
        frequency_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        with_counts = salted_join(phrase_terms, frequencies, ["term"], "left")
        return with_counts.withColumn(
            "rank", F.row_number().over(frequency_window)
        ).drop("count")


def _step(
    ranked_terms: DataFrame, min_rank: int, max_rank: int = 2**31 - 1
) -> DataFrame:
    """Select the terms in a rank range and their count (`needed`). Shorter phrases recheck their last-ranked term."""
    lower_bound = F.least(F.lit(min_rank), "length")
    upper_bound = F.least(F.lit(max_rank), "length")
    selected_terms = ranked_terms.filter(
        F.col("rank").between(lower_bound, upper_bound)
    )
    return materialize(
        selected_terms.select(
            "phrase", "offset", "term", (upper_bound - lower_bound + 1).alias("needed")
        )
    )


def _intersect_postings(
    candidates: DataFrame, required_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates that match all `required_terms` within `slop`. Position is in the join key, so no key is hot."""
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    probes = salted_join(candidates, required_terms, ["phrase"]).withColumn(
        "shift", shifts
    )
    probes = probes.withColumn("position", F.expr("start + offset + shift"))
    # Force a sort-merge join: postings compress so well that Spark would otherwise broadcast many millions of rows.
    hits = probes.join(postings.hint("merge"), ["doc", "position", "term"])
    candidate_cols = ["phrase", "length", "doc", "start", "needed"]
    nearest_hits = hits.groupBy(*candidate_cols, "offset").agg(
        F.expr("min(greatest(distance, abs(shift))) AS distance")
    )
    match_counts = nearest_hits.groupBy(*candidate_cols).agg(
        F.count("*").alias("present"), F.max("distance").alias("distance")
    )
    return match_counts.filter("present = needed").select(*candidates.columns)
