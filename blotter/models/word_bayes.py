"""Bag-of-words naive Bayes, stored in DataFrames so that it scales to any number of labels and words.

Each label's word frequencies are smoothed towards the corpus frequencies. A word then contributes equally to every
label it never occurred with, so only labels that share a word with a text can outscore the most frequent label.

A common word may occur with nearly all labels, so the top label is found with the threshold algorithm (Fagin et al.,
2001). A text's candidates are the most frequent labels plus the *head* of each word's posting list: the labels with the
highest evidence for that word. Candidates are scored exactly. The first entry in each list's *tail* bounds what that
word can add to any other label, so a candidate that beats the combined bound is final. Only unresolved texts are
searched again, with longer heads.

Texts are hash-partitioned into blocks, and each block is cogrouped with the posting lists of its own words. The search
runs within each group, so texts are shuffled without their candidates and no task needs the lists of other words.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.segments import split_by_budget, expand_runs
from blotter.operators.skew import salted_join
from blotter.workspace import get_known_size, materialize, materialize_with_metrics

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Interpolation weight of the corpus frequencies in each label's word distribution.
SMOOTHING = 0.1
# Initial search depth (head length), and its growth factor per iteration.
FIRST_DEPTH, DEEPENING = 16, 16
# Target bytes of text per block, and the number of (word, label) pairs that a task scores per batch.
BLOCK_BYTES, PAIRS_AT_ONCE = 4 * 2**20, 2_000_000
# Evidence is summed in fixed point at this resolution, so summation order cannot change a prediction.
_UNIT = 1e-9
# Sentinel added to every text, distinct from any real word. It ensures the most frequent label is always a candidate.
_ANY_WORD = ""


@dataclass(frozen=True)
class WordNaiveBayes:
    """Text classifier whose `weights` has one `(word, label, prior, evidence)` row per observed word-label pair."""

    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> WordNaiveBayes:
        """Fit on `(label, text)` rows, counting each word at most once per text."""
        counts_df = (
            train_df.select("label", F.explode(_words("text")).alias("word"))
            .groupBy("label", "word")
            .count()
        )
        is_sentinel = F.col("word") == _ANY_WORD
        text_count, word_count = (
            F.sum(F.when(condition, F.col("count")))
            for condition in (is_sentinel, ~is_sentinel)
        )
        counts_df, totals = materialize_with_metrics(
            counts_df, texts=text_count, words=word_count
        )
        labels_df = counts_df.groupBy("label").agg(
            (text_count / totals["texts"]).alias("prior"),
            word_count.alias("label_words"),
        )
        labels_df = materialize(labels_df)
        corpus_freq_df = materialize(
            counts_df.filter(~is_sentinel)
            .groupBy("word")
            .agg((word_count / totals["words"]).alias("frequency"))
        )

        lift = (
            (1 - SMOOTHING)
            / SMOOTHING
            * F.col("count")
            / F.col("label_words")
            / F.col("frequency")
        )
        joined_df = salted_join(
            salted_join(counts_df.filter(~is_sentinel), labels_df, ["label"]),
            corpus_freq_df,
            ["word"],
        )
        weights_df = joined_df.select(
            "word", "label", "prior", F.floor(F.log1p(lift) / _UNIT).alias("evidence")
        )
        top_label_df = labels_df.orderBy(F.desc("prior"), "label").limit(1)
        return cls(
            weights_df.union(
                top_label_df.select(F.lit(_ANY_WORD), "label", "prior", F.lit(0))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordNaiveBayes:
        """Load a model written by `save`."""
        return cls(spark.read.parquet(f"{path}/weights"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.weights.write.parquet(f"{path}/weights")

    def commonest_label(self) -> str | None:
        """Return the most frequent label (the fallback for texts with no known words), or None if trained on no rows."""
        row = self.weights.filter(F.col("word") == _ANY_WORD).first()
        return row and row.label

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace `text` with its predicted label (`likeliest`) and probability (`chance`), scoring duplicates once.

        The label is the exact argmax, with ties going to the smallest label. The probability is approximate: pruned
        labels are assigned the mean evidence of the posting list tails.
        """
        rows = rows.withColumn("words", F.array_join(_words("text"), " ")).drop("text")
        rows = materialize(rows.withColumn("bag", F.xxhash64("words")))
        num_blocks = get_known_size(rows).bytes // BLOCK_BYTES + 1
        scored_df = _score_candidates(
            rows.select("bag", "words"), self._lists(), num_blocks
        )
        predictions_df = materialize(scored_df.drop("candidates"))
        return salted_join(rows.drop("words"), predictions_df, ["bag"], "left").drop(
            "bag"
        )

    def _lists(self) -> DataFrame:
        """Return posting lists: `weights` with each label's `rank` per word. The sentinel ranks all labels by prior."""
        priors_df = self.weights.select(
            F.lit(_ANY_WORD), "label", "prior", F.lit(0)
        ).distinct()
        postings_df = self.weights.filter(F.col("word") != _ANY_WORD).union(priors_df)
        rank_window = Window.partitionBy("word").orderBy(
            F.desc("evidence"), F.desc("prior"), "label"
        )
        return postings_df.withColumn("rank", F.row_number().over(rank_window))


def _score_candidates(bags: DataFrame, lists: DataFrame, blocks: int) -> DataFrame:
    """Return `(bag, likeliest, chance)` for each distinct bag of words, plus the number of `candidates` scored."""

    def score_block(block_bags: pa.Table, postings: pa.Table) -> pa.Table:
        return (
            _BagOfWordsBlock(block_bags, postings).verdicts()
            if len(postings)
            else pa.table({})
        )

    bags = bags.withColumn("block", F.pmod("bag", F.lit(blocks)))
    block_words_df = bags.selectExpr(
        "block AS asker", "explode(split(words, ' ')) AS word"
    ).distinct()
    postings_df = block_words_df.join(lists, "word").withColumn("base", F.log("prior"))
    grouped_bags = bags.distinct().repartition(blocks, "block").groupBy("block")
    cogrouped = grouped_bags.cogroup(
        postings_df.repartition(blocks, "asker").groupBy("asker")
    )
    label_type = lists.schema["label"].dataType.simpleString()
    return cogrouped.applyInArrow(
        score_block,
        f"bag bigint, likeliest {label_type}, chance double, candidates bigint",
    )


class _BagOfWordsBlock:
    """One block's bags of words and posting lists, as arrays. Words and labels are indexed in ascending order."""

    def __init__(self, bags: pa.Table, postings: pa.Table):
        postings = postings.sort_by([("word", "ascending"), ("rank", "ascending")])
        vocabulary = pc.unique(postings["word"])
        self.labels = pc.unique(postings["label"]).sort()
        self.word = pc.index_in(postings["word"], vocabulary).to_numpy()
        self.label = pc.index_in(postings["label"], self.labels).to_numpy()
        self.rank = postings["rank"].to_numpy()
        self.evidence = postings["evidence"].to_numpy()
        label_rows = postings.take(np.unique(self.label, return_index=True)[1])
        self.prior = label_rows["prior"].to_numpy()
        self.base = label_rows["base"].to_numpy()
        self.list_sizes = np.bincount(self.word)
        self.list_starts = np.cumsum(self.list_sizes) - self.list_sizes

        words = pc.split_pattern(bags["words"].combine_chunks(), " ")
        word_ids = pc.index_in(words.flatten(), vocabulary)
        self.bags = bags["bag"]
        self.uses = word_ids.drop_null().to_numpy()
        self.bag_sizes = np.bincount(
            words.value_parent_indices().filter(word_ids.is_valid()).to_numpy()
        )
        self.bag_starts = np.cumsum(self.bag_sizes) - self.bag_sizes

    def verdicts(self) -> pa.Table:
        """Predict a label for every bag, increasing the search depth until each prediction is final."""
        best_label, probability, num_candidates, is_final = (
            np.zeros(len(self.bags), dtype) for dtype in (int, float, int, bool)
        )
        by_size_desc = np.argsort(-self.bag_sizes)
        depth = FIRST_DEPTH
        while len(pending := by_size_desc[~is_final[by_size_desc]]):
            tail_stats = self._tails(depth)
            num_head_labels = len(np.unique(self.label[self.rank <= depth]))
            for batch_slice in split_by_budget(
                self.bag_sizes[pending], PAIRS_AT_ONCE // num_head_labels
            ):
                bags = pending[batch_slice]
                best_label[bags], probability[bags], num_scored, is_final[bags] = (
                    self._judge(bags, depth, *tail_stats)
                )
                num_candidates[bags] += num_scored
            depth *= DEEPENING
        columns = [self.bags, self.labels.take(best_label), probability, num_candidates]
        return pa.table(columns, names=["bag", "likeliest", "chance", "candidates"])

    def _tails(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum and the prior-weighted mean evidence in the tail of each word's posting list."""
        in_tail = self.rank > depth
        prior = self.prior[self.label]
        starts = self.list_starts
        remaining_mass = np.maximum(
            1 - np.bincount(self.word, prior * ~in_tail),
            np.minimum.reduceat(prior, starts),
        )
        mean_evidence = np.floor(
            np.bincount(self.word, prior * self.evidence * in_tail) / remaining_mass
        )
        return np.maximum.reduceat(self.evidence * in_tail, starts), mean_evidence

    def _judge(
        self,
        bags: np.ndarray,
        depth: int,
        tail_maxes: np.ndarray,
        tail_means: np.ndarray,
    ) -> tuple:
        """Return each bag's best candidate, its probability, the candidate count, and whether the result is final."""
        token_bag_idx, token_idx = expand_runs(
            self.bag_starts[bags], self.bag_sizes[bags]
        )
        max_evidence, mean_evidence = (
            np.bincount(token_bag_idx, per_word[self.uses[token_idx]])
            for per_word in (tail_maxes, tail_means)
        )
        bag_idx, label, evidence = self._candidates(
            self.uses[token_idx], self.bag_sizes[bags], depth
        )
        score = self.base[label] + evidence * _UNIT
        counts = np.bincount(bag_idx)
        best_score = np.maximum.reduceat(score, offsets := np.cumsum(counts) - counts)
        best_label = np.minimum.reduceat(
            np.where(score == best_score[bag_idx], label, len(self.labels)), offsets
        )
        with np.errstate(over="ignore", invalid="ignore"):
            pruned_mass = np.maximum(
                1 - np.bincount(bag_idx, self.prior[label]), 0
            ) * np.exp(mean_evidence * _UNIT - best_score)
        probability = 1 / (
            np.bincount(bag_idx, np.exp(score - best_score[bag_idx])) + pruned_mass
        )
        if depth >= len(self.labels):
            return best_label, probability, counts, True
        # The first posting list ranks all labels by prior, so `next_label` is the most frequent label in its tail.
        upper_bound = self.base[next_label := self.label[depth]] + max_evidence * _UNIT
        return (
            best_label,
            probability,
            counts,
            (best_score > upper_bound)
            | ((best_score == upper_bound) & (best_label < next_label)),
        )

    def _candidates(
        self, word_ids: np.ndarray, bag_sizes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return each candidate's bag index, label and total evidence. Bags must be sorted by descending size."""
        unique_words, word_ids = np.unique(word_ids, return_inverse=True)
        row_idx, posting_idx = expand_runs(
            self.list_starts[unique_words], self.list_sizes[unique_words]
        )
        is_head_label = np.zeros(len(self.labels), bool)
        is_head_label[self.label[posting_idx[self.rank[posting_idx] <= depth]]] = True
        labels = np.flatnonzero(is_head_label)
        mask = is_head_label[self.label[posting_idx]]
        posting_idx, matrix_idx = posting_idx[mask], (
            row_idx[mask],
            (np.cumsum(is_head_label) - 1)[self.label[posting_idx[mask]]],
        )
        evidence, in_head = (
            np.zeros((len(unique_words), len(labels)), dtype)
            for dtype in (np.int64, bool)
        )
        evidence[matrix_idx], in_head[matrix_idx] = (
            self.evidence[posting_idx],
            self.rank[posting_idx] <= depth,
        )

        total_evidence, is_candidate = (
            np.zeros((len(bag_sizes), len(labels)), dtype) for dtype in (np.int64, bool)
        )
        starts = np.cumsum(bag_sizes) - bag_sizes
        for position in range(bag_sizes[0]):
            word_idx = word_ids[starts[bag_sizes > position] + position]
            total_evidence[: len(word_idx)] += evidence[word_idx]
            is_candidate[: len(word_idx)] |= in_head[word_idx]
        bag_idx, col_idx = np.nonzero(is_candidate)
        return bag_idx, labels[col_idx], total_evidence[is_candidate]


def _words(text: str) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
    return F.sort_array(F.array_distinct(F.array_append(tokens, _ANY_WORD)))
