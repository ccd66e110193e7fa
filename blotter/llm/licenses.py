"""License detection using the Dice coefficient of word bigrams, implemented with DataFrame functions only.

    dice(A, B) = 2 |A and B| / (|A| + |B|)

A license can be a whole file, a block or a single sentence, so the full text and each paragraph, line and sentence
are compared with the templates. So are spans of consecutive segments (lines and sentences), even across paragraphs.
Two filters prune almost all comparisons without false negatives:

- *Size filter.* A coefficient of `t` requires the smaller set to be at least `t / (2 - t)` the size of the larger.
- *Bigram prefilter.* A match also needs that fraction of the template's bigrams, so it must contain at least one
  bigram from any subset that omits fewer than that. The subset is chosen from the bigrams least likely to occur in
  ordinary prose; a text containing none of them is read only once.

Short notices differ mainly in the license name and version. A template can therefore mark words as required with
double brackets, and a match must then contain all their bigrams. Such a *notice* is also compared with word windows
that start with its first bigram, which detects it in the middle of a sentence.

The templates are embedded in the query plan, so a scan is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    distinct_by_key,
    apply_steps,
    let,
    sort_by_key,
    stretch,
    stateful_flat_map,
)
from blotter.llm.license_templates import TEMPLATES, UNKNOWN
from blotter.schemas import create_local_df

# Limit the total size because all templates are shipped to every task as part of the plan.
MAX_TEMPLATE_BYTES = 4 * 2**20

# A word is a sequence of letters and digits. A version number such as 2.0 is one word.
WORD_PATTERN = r"([\p{L}\p{N}]++(?:\.[0-9]++)?+)"
# In windows, "version 2.0", "v2" and "2" give the same token; "the terms of" and an article are skipped after "under".
WINDOW_WORD_PATTERN = (
    r"(?:v(?:ersion)?\W*+(?=[0-9]))?((?:[al]?gpl(?=v[0-9])|[\p{L}\p{N}]++)(?:\.(?!0\b)[0-9]++)?+)(?:\.0\b)?"
    r"(?:(?<=\bunder)(?:\W++the\W++terms\W++of\b)?(?:\W++(?:the|an?)\b)?)?"
)
# British spellings mapped to the American spellings they are normalized to.
SPELLING_VARIANTS = {
    "licence": "license",
    "authoris": "authoriz",
    "acknowledgement": "acknowledgment",
}
# Paragraph, line and sentence delimiters.
SEPARATOR_PATTERNS = (r"\n\s*\n", r"\n", r"\n|(?<=[.!?])\s+(?=\p{Lu})")
# End of a line or sentence. The match is zero-width, so concatenating the segments restores the text.
SEGMENT_END_PATTERN = r"(?<=\n)|(?<=[.!?])(?=\s+\p{Lu})"

_MATCHES_TYPE = (
    "array<struct<license: string, dice: double, n_bigrams: int, passage: string>>"
)
_TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<string>, required: array<string>>>"
)
_SPANS_TYPE = (
    "array<struct<first: int, last: int, bigrams: array<string>, former_size: int>>"
)
_SPAN_MATCHES_TYPE = "array<struct<license: string, dice: double, n_bigrams: int, first: int, last: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold_pct: int = 80,
) -> DataFrame:
    """Match `docs` against `(license, text)` templates and add `matches`, `licenses`, `license` and `dice` columns.

    `matches` holds the closest template for each distinct passage scoring at least `threshold_pct` percent, as
    `(license, dice, n_bigrams, passage)`. Matches are ordered by most shared bigrams, then highest score, then license
    name. The first one supplies `license` and `dice`; both are null if nothing matches. `licenses` holds the sorted
    distinct names of all matches. Null, empty and single-word texts and templates never match.
    Overlapping spans are resolved to the closest match, and identically worded passages are deduplicated. A window
    match is included only if no passage matched its license, and its passage is the normalized words. Only windows can
    match a license ending in `UNKNOWN`, since a passage may be truncated before the version.

    Each row is scanned in full and independently, in time roughly proportional to its length and number of notices, so
    duplicate rows, null ids and empty tables need no special handling. Other columns pass through, unless they share a
    name with one of the four output columns.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    passage_templates = [
        template
        for template in _prepare_templates(docs.sparkSession, templates, WORD_PATTERN)
        if not template["license"].endswith(UNKNOWN)
    ]
    notices = [
        template
        for template in _prepare_templates(
            docs.sparkSession, templates, WINDOW_WORD_PATTERN
        )
        if template["required"]
    ]
    prefilter_bigrams = sorted(
        {
            bigram
            for template in passage_templates
            for bigram in _select_prefilter_bigrams(template, threshold_pct)
        }
    )
    leading_bigrams = sorted({notice["bigrams"][0] for notice in notices})
    text = docs["text"]

    def contains_any(bigrams: list[str], passage: Column) -> Column:
        return F.exists(word_bigrams(passage), lambda bigram: bigram.isin(bigrams))

    def with_segment_bigrams(state: Column) -> Column:
        shared_bigrams = F.array_intersect(
            state["bigrams"], F.flatten(state["possible"]["bigrams"])
        )
        segments = state["pieces"]
        segment_bigrams = let(
            shared_bigrams,
            lambda shared: _build_segment_bigrams(
                F.filter(segments, lambda _: F.size(shared) > 0), shared
            ),
        )
        return state.withField("linked", segment_bigrams)

    def match_passages(state: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            distinct_bigrams = F.array_distinct(word_bigrams(passage))
            best_match = let(
                distinct_bigrams,
                lambda bigrams: _find_closest_template(
                    bigrams, state["possible"], threshold_pct
                ),
            )
            return let(best_match, lambda match: match.withField("passage", passage))

        passages = F.array_distinct(
            F.concat(
                F.array(text),
                *(F.split(text, separator) for separator in SEPARATOR_PATTERNS),
            )
        )
        candidate_passages = F.filter(
            passages,
            lambda passage: (F.size(state["possible"]) > 0)
            & contains_any(prefilter_bigrams, passage),
        )
        span_matches = F.transform(
            state["runs"], lambda span: _with_passage(span, state["pieces"])
        )
        return F.concat(
            F.sort_array(
                F.array_compact(F.transform(candidate_passages, match_passage))
            ),
            span_matches,
        )

    def add_window_matches(state: Column) -> Column:
        windows = _find_matching_windows(
            state["bigrams"], state["possible"], threshold_pct
        )
        new_matches = F.filter(
            windows, lambda window: ~F.array_contains(state["names"], window["license"])
        )
        return F.concat(state["found"], new_matches)

    def deduplicate_and_rank(matches: Column) -> Column:
        distinct_matches = distinct_by_key(
            matches,
            lambda match: F.array_join(
                F.array_distinct(word_bigrams(match["passage"])), ","
            ),
        )
        return sort_by_key(
            distinct_matches,
            lambda match: [-match["n_bigrams"], -match["dice"], match["license"]],
        )

    scanned_df = apply_steps(
        docs,
        "matches",
        F.when(
            contains_any(prefilter_bigrams + leading_bigrams, text),
            _with_candidate_templates(
                word_bigrams(text), passage_templates, threshold_pct
            ),
        ),
        lambda state: state.withField("pieces", F.split(text, SEGMENT_END_PATTERN)),
        with_segment_bigrams,
        lambda state: state.withField(
            "runs", _match_spans(state["linked"], state["possible"], threshold_pct)
        ),
        lambda state: state.withField(
            "runs", _resolve_overlaps(state["runs"], F.size(state["pieces"]))
        ),
        match_passages,
        lambda matches: _with_candidate_templates(
            word_bigrams(text, WINDOW_WORD_PATTERN),
            notices,
            threshold_pct,
            matches.alias("found"),
        ),
        lambda state: state.withField(
            "names", F.array_distinct(state["found"]["license"])
        ),
        add_window_matches,
        deduplicate_and_rank,
    )
    top_match = F.get("matches", 0)
    licenses = F.sort_array(F.array_distinct(F.col("matches.license")))
    scanned_df = scanned_df.withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    )
    return scanned_df.withColumns(
        {
            "licenses": licenses,
            "license": top_match["license"],
            "dice": top_match["dice"],
        }
    )


def word_bigrams(text: Column, word_pattern: str = WORD_PATTERN) -> Column:
    """Return the word bigrams of `text` after normalizing case and spelling and dropping punctuation and whitespace."""
    return let(_words(text, word_pattern), _words_to_bigrams)


def _words(text: Column, word_pattern: str = WORD_PATTERN) -> Column:
    text = F.lower(text)
    for british, american in SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(british), F.lit(american))
    return F.regexp_extract_all(text, F.lit(word_pattern), 1)


def _words_to_bigrams(words: Column) -> Column:
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, num_bigrams)
    right_words = F.slice(words, 2, num_bigrams)
    return F.zip_with(
        left_words, right_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )


def _with_candidate_templates(
    bigrams: Column, templates: list[dict], threshold_pct: int, *extra_fields: Column
) -> Column:
    """Return a struct of a text's `bigrams`, the templates it overlaps enough (`possible`), and `extra_fields`."""
    templates_col = F.from_json(F.lit(json.dumps(templates)), _TEMPLATES_TYPE)

    def filter_candidates(shared_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            num_shared = F.size(
                F.array_intersect(template["bigrams"], shared_bigrams)
            ).cast("bigint")
            has_min_overlap = (
                num_shared * (200 - threshold_pct)
                >= F.size(template["bigrams"]).cast("bigint") * threshold_pct
            )
            return _has_required_bigrams(shared_bigrams, template) & has_min_overlap

        return F.filter(templates_col, is_candidate)

    def build_struct(text_bigrams: Column) -> Column:
        candidates = let(
            F.array_intersect(text_bigrams, F.flatten(templates_col["bigrams"])),
            filter_candidates,
        )
        return F.struct(
            text_bigrams.alias("bigrams"), candidates.alias("possible"), *extra_fields
        )

    return let(bigrams, build_struct)


def _find_matching_windows(
    bigrams: Column, notices: Column, threshold_pct: int
) -> Column:
    """Return the best-matching window at each occurrence of a notice's first bigram, preferring the longest on ties.

    When two windows overlap, the one that ends later is kept, since the license name comes at the end of a notice.
    """

    def find_best_window(bigram: Column, start: Column) -> Column:
        def match_window(length: Column) -> Column:
            def score_window(window_bigrams: Column) -> Column:
                words = F.array_prepend(
                    F.transform(window_bigrams, lambda pair: F.split(pair, " ")[1]),
                    F.split(bigram, " ")[0],
                )
                best_match = let(
                    F.array_distinct(window_bigrams),
                    lambda distinct_bigrams: _find_closest_template(
                        distinct_bigrams, notices, threshold_pct
                    ),
                )
                match_with_passage = let(
                    best_match,
                    lambda match: match.withField("passage", F.array_join(words, " ")),
                )
                return let(
                    match_with_passage,
                    lambda match: match.withField("first", start).withField(
                        "end", start + F.size(window_bigrams)
                    ),
                )

            return let(stretch(bigrams, start, length), score_window)

        candidates = F.filter(notices, lambda notice: notice["bigrams"][0] == bigram)
        lengths = F.array_distinct(
            F.transform(candidates, lambda notice: F.size(notice["bigrams"]))
        )
        matches = F.array_compact(F.transform(lengths, match_window))
        return F.get(
            sort_by_key(matches, lambda match: [-match["dice"], -match["n_bigrams"]]), 0
        )

    def drop_overlapping(windows: Column) -> Column:
        def should_keep(window: Column, index: Column) -> Column:
            prev_window = F.get(windows, index - 1)
            next_window = F.get(windows, index + 1)
            is_suppressed = (prev_window["end"] >= window["end"]) | (
                next_window["first"] < window["end"]
            ) & (next_window["end"] > window["end"])
            return ~is_suppressed.eqNullSafe(True)

        return F.transform(
            F.filter(windows, should_keep),
            lambda window: window.dropFields("first", "end"),
        )

    return let(
        F.array_compact(F.transform(bigrams, find_best_window)), drop_overlapping
    )


def _with_passage(span: Column, segments: Column) -> Column:
    """Replace a span match's bounds with its passage, taken from `segments` (the text's lines split into sentences)."""
    passage = F.array_join(
        stretch(segments, span["first"] - 1, span["last"] - span["first"] + 1), ""
    )
    return span.dropFields("first", "last").withField(
        "passage", F.regexp_extract(passage, r"(?s)\S.*\S", 0)
    )


def _build_segment_bigrams(segments: Column, shared_bigrams: Column) -> Column:
    """Return a struct for each segment that contains words.

    The fields are its 1-based position (`place`), its bigrams (`own`), the bigram across the boundary with the previous
    segment (`link`), and whether a span can start there (`opens`). Spans need not start at a segment with none of the
    `shared_bigrams`, since dropping that segment brings the span closer to every template.
    """

    def build_structs(nonempty_segments: Column) -> Column:
        def boundary_bigram(index: Column) -> Column:
            prev_words = F.get(nonempty_segments, index - 1)["words"]
            current_words = F.get(nonempty_segments, index)["words"]
            return F.concat(F.element_at(prev_words, -1), F.lit(" "), current_words[0])

        def process_segment(segment: Column, index: Column) -> Column:
            def build_struct(bigrams: Column) -> Column:
                can_start_span = F.arrays_overlap(
                    bigrams, shared_bigrams
                ) | F.array_contains(shared_bigrams, boundary_bigram(index + 1))
                return F.struct(
                    segment["place"].alias("place"),
                    bigrams.alias("own"),
                    boundary_bigram(index).alias("link"),
                    can_start_span.alias("opens"),
                )

            return let(
                F.array_distinct(_words_to_bigrams(segment["words"])), build_struct
            )

        return F.transform(nonempty_segments, process_segment)

    tokenized_segments = F.transform(
        segments,
        lambda segment, index: F.struct(
            (index + 1).alias("place"), _words(segment).alias("words")
        ),
    )
    return let(
        F.filter(tokenized_segments, lambda segment: F.size(segment["words"]) > 0),
        build_structs,
    )


def _match_spans(segments: Column, templates: Column, threshold_pct: int) -> Column:
    """Return the best match for each matching span, with the positions of its `first` and `last` segment.

    `segments` comes from `_build_segment_bigrams`. A single pass extends the active spans one segment at a time. A span
    is pruned when it is too large for every template, or when the next shorter span has the same bigrams, so repeated
    lines do not cause spans to accumulate.
    """
    max_template_size = F.array_max(
        F.transform(templates, lambda template: F.size(template["bigrams"]))
    ).cast("bigint")

    def prune_spans(spans: Column) -> Column:
        def is_active(span: Column, index: Column) -> Column:
            size = F.size(span["bigrams"]).cast("bigint")
            next_span_bigrams = F.get(spans, index + 1)["bigrams"]
            return (
                size * threshold_pct <= max_template_size * (200 - threshold_pct)
            ) & ~size.eqNullSafe(F.size(next_span_bigrams))

        return F.filter(spans, is_active)

    def match_span(span: Column) -> Column:
        best_match = _find_closest_template(span["bigrams"], templates, threshold_pct)
        return let(
            best_match,
            lambda match: match.withField("first", span["first"]).withField(
                "last", span["last"]
            ),
        )

    def emit_matches(spans: Column) -> Column:
        changed_spans = F.filter(
            spans, lambda span: F.size(span["bigrams"]) > span["former_size"]
        )
        return F.array_compact(F.transform(changed_spans, match_span))

    def extend_spans(spans: Column, segment: Column) -> Column:
        def build_span(
            first: Column, prev_bigrams: Column, new_bigrams: Column
        ) -> Column:
            bigrams = F.array_union(prev_bigrams, new_bigrams).alias("bigrams")
            prev_size = F.size(prev_bigrams).alias("former_size")
            return F.struct(
                first.alias("first"), segment["place"].alias("last"), bigrams, prev_size
            )

        segment_bigrams = F.array_append(segment["own"], segment["link"])
        extended_spans = F.transform(
            spans,
            lambda span: build_span(span["first"], span["bigrams"], segment_bigrams),
        )
        new_span = build_span(
            segment["place"], F.array().cast("array<string>"), segment["own"]
        )
        return let(
            F.concat(
                extended_spans, F.filter(F.array(new_span), lambda _: segment["opens"])
            ),
            prune_spans,
        )

    return stateful_flat_map(
        segments,
        F.array().cast(_SPANS_TYPE),
        extend_spans,
        emit_matches,
        _SPAN_MATCHES_TYPE,
    )


def _resolve_overlaps(spans: Column, num_segments: Column) -> Column:
    """Keep the best of overlapping spans, since a license plus or minus a line still matches it or a similar license.

    A span is never suppressed by one with fewer than half its shared bigrams, so a notice inside a license does not
    mask it. Kept spans are indexed by every block of segments they cover, and a span is only checked against those in
    its own blocks. Spark copies an aggregate's entire state at every step, so each group from
    `_group_overlapping_spans` is resolved separately.
    """
    block_size = F.sqrt(num_segments / 4).cast("int") + 1

    def block_id(position: Column) -> Column:
        return F.floor(position / block_size).cast("int")

    def rank_key(span: Column) -> list[Column]:
        return [-span["dice"], -span["n_bigrams"], span["last"] - span["first"]]

    def resolve_group(group: Column) -> Column:
        def block_offset(position: Column) -> Column:
            return block_id(position) - block_id(group["first"])

        def add_unless_suppressed(blocks: Column, span: Column) -> Column:
            def suppresses_span(other: Column) -> Column:
                overlaps = (other["first"] <= span["last"]) & (
                    span["first"] <= other["last"]
                )
                return overlaps & (2 * other["n_bigrams"] >= span["n_bigrams"])

            first_block = block_offset(span["first"])
            last_block = block_offset(span["last"])
            covered_blocks = stretch(blocks, first_block, last_block - first_block + 1)
            updated_blocks = F.transform(
                covered_blocks, lambda block: F.concat(block, F.array(span))
            )
            blocks_with_span = F.concat(
                F.slice(blocks, 1, first_block),
                updated_blocks,
                F.slice(blocks, last_block + 2, F.size(blocks)),
            )
            return F.when(
                F.exists(F.flatten(covered_blocks), suppresses_span), blocks
            ).otherwise(blocks_with_span)

        def flatten_distinct(blocks: Column) -> Column:
            spans_by_start_block = F.transform(
                blocks,
                lambda block, index: F.filter(
                    block, lambda span: block_offset(span["first"]) == index
                ),
            )
            return F.flatten(spans_by_start_block)

        empty_blocks = F.array_repeat(
            F.array().cast(_SPAN_MATCHES_TYPE), block_offset(group["last"]) + 1
        )
        return F.aggregate(
            sort_by_key(group["runs"], rank_key),
            empty_blocks,
            add_unless_suppressed,
            flatten_distinct,
        )

    return sort_by_key(
        F.flatten(F.transform(_group_overlapping_spans(spans), resolve_group)),
        lambda span: [block_id(span["first"]), *rank_key(span)],
    )


def _group_overlapping_spans(spans: Column) -> Column:
    """Group transitively overlapping `spans`, and record the positions of each group's `first` and `last` segment."""

    def build_state(index: Column, max_end: Column, starts_group: Column) -> Column:
        return F.struct(
            index.alias("at"), max_end.alias("reach"), starts_group.alias("opens")
        )

    def update_state(state: Column, span: Column) -> Column:
        return build_state(
            state["at"] + 1,
            F.greatest(state["reach"], span["last"]),
            span["first"] > state["reach"],
        )

    def emit_group_start(state: Column) -> Column:
        return F.filter(F.array(state["at"]), lambda _: state["opens"])

    def split_into_groups(sorted_spans: Column) -> Column:
        def split_at(starts: Column) -> Column:
            def slice_group(start: Column, index: Column) -> Column:
                return stretch(
                    sorted_spans,
                    start,
                    F.coalesce(F.get(starts, index + 1), F.size(sorted_spans)) - start,
                )

            return F.transform(starts, slice_group)

        return let(
            stateful_flat_map(
                sorted_spans,
                build_state(F.lit(-1), F.lit(0), F.lit(False)),
                update_state,
                emit_group_start,
                "array<int>",
            ),
            split_at,
        )

    def with_bounds(group: Column) -> Column:
        first = F.array_min(group["first"])
        last = F.array_max(group["last"])
        return F.struct(group.alias("runs"), first.alias("first"), last.alias("last"))

    return F.transform(
        let(sort_by_key(spans, lambda span: [span["first"]]), split_into_groups),
        with_bounds,
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(
        template["required"], lambda bigram: F.array_contains(bigrams, bigram)
    )


def _find_closest_template(
    bigrams: Column, templates: Column, threshold_pct: int
) -> Column:
    """Return the best match for a set of bigrams among the templates that pass the size filter, or null."""

    def passes_size_filter(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return (
            F.least(*sizes).cast("bigint") * (200 - threshold_pct)
            >= F.greatest(*sizes).cast("bigint") * threshold_pct
        )

    def score_template(template: Column) -> Column:
        def build_match(num_shared: Column) -> Column:
            total_size = F.size(bigrams) + F.size(template["bigrams"])
            fields = (
                template["license"].alias("license"),
                (2 * num_shared / total_size).alias("dice"),
                num_shared.alias("n_bigrams"),
            )
            return F.when(
                200 * num_shared.cast("bigint")
                >= threshold_pct * total_size.cast("bigint"),
                F.struct(*fields),
            )

        return let(F.size(F.array_intersect(bigrams, template["bigrams"])), build_match)

    candidates = F.filter(
        templates,
        lambda template: passes_size_filter(template)
        & _has_required_bigrams(bigrams, template),
    )
    matches = F.array_compact(F.transform(candidates, score_template))
    return F.get(
        sort_by_key(matches, lambda match: [-match["dice"], match["license"]]), 0
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], word_pattern: str
) -> list[dict]:
    """Extract each template's distinct and required bigrams, normalized with the same expression as the documents."""
    if sum(len((text or "").encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for a part of them at a time"
        )
    templates_df = create_local_df(
        spark, {"license": "string", "text": "string"}, templates
    ).dropna()
    required_phrases = F.regexp_extract_all("text", F.lit(r"(?s)\[\[(.*?)\]\]"))
    prepared_df = templates_df.select(
        "license",
        F.array_distinct(word_bigrams(F.col("text"), word_pattern)).alias("bigrams"),
        F.flatten(
            F.transform(
                required_phrases, lambda words: word_bigrams(words, word_pattern)
            )
        ).alias("required"),
    )
    return [template.asDict() for template in prepared_df.collect() if template.bigrams]


def _select_prefilter_bigrams(template: dict, threshold_pct: int) -> list[str]:
    """Select enough bigrams that every match must contain at least one. Length is used as a proxy for rarity."""
    if template["required"]:
        return [max(template["required"], key=len)]
    bigrams = template["bigrams"]
    min_overlap = math.ceil(len(bigrams) * threshold_pct / (200 - threshold_pct))
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_overlap + 1]
