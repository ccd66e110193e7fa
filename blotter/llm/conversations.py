"""Detect faults in chat conversations and repair their structure at minimum edit cost.

The input has one row per turn: `(conv_id, turn, role, text)`. A row's *fault* is the first that applies: `blank` if
its text is only ASCII whitespace, `duplicate` if an earlier row has the same role and text, and `truncated` if its text
does not end in `.`, `!` or `?`, ignoring trailing whitespace. Blank and duplicate rows are always deleted.
`edit_search` chooses any other deletions, insertions and role changes.

Conversations are processed in *segments* of bounded length, and most fit in one. Longer conversations are sorted and
searched across many tasks. A tree reduction over the segments' state transition costs (`crossing`) gives the same
result as a single search over the whole conversation. The search receives only a pattern with one character per row;
the texts stay in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from blotter.llm.batches import map_batches, ship_package
from blotter.llm.corpus import sanitized_text
from blotter.llm.edit_search import (
    DOOMED,
    END,
    OPENING,
    border_states,
    crossing_of,
    join_crossings,
    plan_edits,
)
from blotter.operators.ordering import sort_rows
from blotter.operators.skew import salted_join
from blotter.workspace import broadcast_if_small, materialize, materialize_with_metrics

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
# The search recurses once per edit, and its runtime is quadratic in the number of faults in a segment.
MAX_SEGMENT_ROWS = 256

_WHITESPACE = " \t\n\x0b\x0c\r"
_TRANSITION_COSTS_TYPE = "array<array<array<bigint>>>"
_REPAIR_PLAN_TYPE = (
    "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(turns: DataFrame, segment_rows: int = 64) -> DataFrame:
    """Repair conversations and return one row per segment.

    The output has `conv_id`, a 0-based `segment`, `is_whole`, the `COUNT_COLUMNS`, `audit` and the repaired `messages`.
    `gaps` counts skipped turn numbers, and `illegal` counts adjacent roles whose initials are not su, ua or au.
    `messages` is an array of `(role, text)`; inserted messages have empty text. Summing the counts and concatenating
    the audits and messages of a conversation's segments gives the same result for any `segment_rows`.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is treated as empty,
    and rows with a null `conv_id` form one conversation. Repeated rows count as duplicates. Texts and conversations
    are never truncated, extra columns are ignored, and empty input produces no rows.
    """
    if not 2 <= segment_rows <= MAX_SEGMENT_ROWS:
        raise ValueError(
            f"A segment takes 2 to {MAX_SEGMENT_ROWS} rows, not {segment_rows}"
        )
    ship_package(turns.sparkSession)
    df = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        sanitized_text(turns).alias("text"),
    )
    lengths = df.groupBy("key").agg(F.count("*").alias("length"))
    long_conversations, metrics = materialize_with_metrics(
        lengths.where(F.col("length") > segment_rows), longest=F.max("length")
    )
    if not metrics["longest"]:
        return _repair_segments(_segment_short_conversations(df))
    df = salted_join(df, long_conversations, ["key"], "left")
    split_segments = _segment_long_conversations(
        df.where("length IS NOT NULL"),
        segment_rows,
        math.ceil(metrics["longest"] / segment_rows),
    )
    return _repair_segments(
        _segment_short_conversations(df.where("length IS NULL"))
    ).unionByName(_repair_segments(split_segments))


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into `(conv_id, turn, role, text)`, renumbering turns from 0."""
    sorted_segments = sort_rows(
        segments.where("NOT is_whole"), ["segment"], ["conv_id"]
    )
    split_with_offsets = sorted_segments.with_running_total(
        "end", F.size("messages")
    ).to_frame()
    all_with_offsets = (
        segments.where("is_whole")
        .withColumn("end", F.size("messages"))
        .unionByName(split_with_offsets)
    )
    exploded_df = all_with_offsets.selectExpr(
        "conv_id",
        "end - size(messages) AS first",
        "posexplode(messages) AS (place, message)",
    )
    return exploded_df.selectExpr(
        "conv_id", "bigint(first + place) AS turn", "message.*"
    )


def build_repair_report(
    segments: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation: `conv_id`, the `COUNT_COLUMNS`, the full `audit` and `repaired_sha256`.

    The hash covers the repaired `role:text` lines joined by newlines. It cannot be computed in parallel, so the
    segments of a long conversation stream through one task, which buffers only the audit. If `expected_ids` is given,
    the report lists exactly those `conv_id`s, and a conversation with no rows left is reported as empty.
    """
    rendered_text = F.expr(
        r"array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\n')"
    )
    rendered_df = segments.select(
        "conv_id",
        "segment",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        rendered_text.alias("text"),
    )
    single_segment_df = rendered_df.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2("text", 256).alias("repaired_sha256")
    )
    sorted_segments = (
        rendered_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = single_segment_df.schema.toNullable()
    report = single_segment_df.union(
        map_batches(
            sorted_segments,
            partial(_summarize_segments, schema=to_arrow_schema(schema)),
            schema,
        )
    )
    if expected_ids is None:
        return report
    distinct_ids = expected_ids.select(F.col("conv_id").alias("expected_id")).distinct()
    joined_df = distinct_ids.join(
        report, F.expr("expected_id <=> conv_id"), "left"
    ).drop("conv_id")
    defaults = {
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return joined_df.withColumnRenamed("expected_id", "conv_id").fillna(defaults)


def _segment_short_conversations(df: DataFrame) -> DataFrame:
    """Build one segment per conversation. Both windows and the aggregation share a single shuffle."""
    turn_window = Window.partitionBy("key").orderBy(
        "turn", "role", "text", F.desc("is_first")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
        == 1
    )
    window_cols = {
        "position": F.row_number().over(turn_window),
        "previous": F.lag(F.struct("turn", "role")).over(turn_window),
    }
    annotated_df = (
        df.repartition("key").withColumn("is_first", is_first).withColumns(window_cols)
    )
    boundary_cols = {
        "pattern": F.concat("pattern", F.lit(END)),
        "start": F.lit(OPENING),
        "goal": F.lit(OPENING),
    }
    return _aggregate_segments(annotated_df, ["key"]).withColumns(
        {**boundary_cols, "segment": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    )


def _segment_long_conversations(
    df: DataFrame, segment_rows: int, max_segments: int
) -> DataFrame:
    """Split long conversations into segments. No step holds more than one range of a conversation's rows."""
    # The tiebreaker lets a large run of identical rows span several range partitions.
    tiebreak_df = df.withColumn("tie", F.monotonically_increasing_id())
    sorted_turns = sort_rows(tiebreak_df, ["turn", "role", "text", "tie"], ["key"])
    ranked_df = materialize(
        sorted_turns.with_rank("position")
        .with_previous("previous", "turn", "role")
        .to_frame()
    )
    first_occurrences = ranked_df.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    annotated_df = ranked_df.join(
        first_occurrences.select("key", "position", F.lit(True).alias("is_first")),
        ["key", "position"],
        "left",
    )
    annotated_df = annotated_df.withColumn(
        "segment", F.expr(f"position div {segment_rows}")
    ).fillna(False, ["is_first"])
    end_marker = F.when(
        (F.col("segment") + 1) * segment_rows >= F.col("length"), END
    ).otherwise("")
    segments = _aggregate_segments(annotated_df, ["key", "length", "segment"])
    segments = materialize(
        segments.withColumn("pattern", F.concat("pattern", end_marker))
    )
    transition_costs = segments.select(
        "key",
        "segment",
        _apply_row_udf(crossing_of, _TRANSITION_COSTS_TYPE, "pattern").alias(
            "crossing"
        ),
    )
    boundary_states = _resolve_boundary_states(
        transition_costs, segment_rows, max_segments
    )
    return segments.join(boundary_states, ["key", "segment"]).withColumn(
        "is_whole", F.lit(False)
    )


def _resolve_boundary_states(
    transition_costs: DataFrame, fan_in: int, max_segments: int
) -> DataFrame:
    """Return `(key, segment, start, goal)` by merging segments up a tree and propagating boundary states back down."""
    ordered_costs = F.sort_array(F.collect_list(F.struct("segment", "crossing")))[
        "crossing"
    ].alias("crossings")
    groups = transition_costs.groupBy(
        "key", F.expr(f"segment div {fan_in}").alias("group")
    ).agg(ordered_costs)
    if max_segments <= fan_in:
        groups = groups.withColumns({"start": F.lit(OPENING), "goal": F.lit(OPENING)})
    else:
        groups = materialize(groups)
        merged_costs = _apply_row_udf(
            join_crossings, _TRANSITION_COSTS_TYPE, "crossings"
        ).alias("crossing")
        parent_costs = groups.select(
            "key", F.col("group").alias("segment"), merged_costs
        )
        parent_states = _resolve_boundary_states(
            parent_costs, fan_in, math.ceil(max_segments / fan_in)
        )
        groups = groups.join(
            parent_states.withColumnRenamed("segment", "group"), ["key", "group"]
        )
    child_states = _apply_row_udf(
        border_states,
        "array<struct<start: int, goal: int>>",
        "crossings",
        "start",
        "goal",
    )
    exploded_df = groups.select(
        "key", "group", F.posexplode(child_states).alias("place", "states")
    )
    return broadcast_if_small(
        materialize(
            exploded_df.selectExpr(
                "key", f"group * {fan_in} + place AS segment", "states.*"
            )
        )
    )


def _aggregate_segments(annotated_df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate turns into one row per segment, with its ordered `rows`, their `pattern` and the fault counts."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(~F.col("is_first"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    role_initial = F.left("role", F.lit(1))
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise("x")
    pattern_char = F.when(F.col("fault").isNull(), role_code).when(
        F.col("fault") == "truncated", F.upper(role_code)
    )
    turn_struct = F.struct(
        "position", pattern_char.otherwise(DOOMED).alias("letter"), "role", "text"
    )
    segments = (
        annotated_df.withColumn("fault", fault)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("rows"),
            F.expr(
                "try_sum(greatest(try_subtract(turn, previous.turn) - 1, 0)) AS gaps"
            ),
            *(F.count_if(F.col("fault") == name).alias(name) for name in FAULT_TYPES),
            F.count_if(
                ~F.concat(F.left("previous.role", F.lit(1)), role_initial).isin(
                    "su", "ua", "au"
                )
            ).alias("illegal"),
        )
    )
    return segments.withColumn("pattern", F.array_join("rows.letter", ""))


def _repair_segments(segments: DataFrame) -> DataFrame:
    message_expr = "struct(coalesce(turn.role, rows[turn.row].role) AS role, coalesce(rows[turn.row].text, '') AS text)"
    planned_df = segments.withColumn(
        "plan",
        _apply_row_udf(plan_edits, _REPAIR_PLAN_TYPE, "pattern", "start", "goal"),
    )
    result_cols = {
        "cost": F.col("plan.cost"),
        "messages": F.expr(f"transform(plan.turns, turn -> {message_expr})"),
    }
    return planned_df.withColumns(result_cols).select(
        "key.conv_id", "segment", "is_whole", *COUNT_COLUMNS, "plan.audit", "messages"
    )


def _apply_row_udf(func: Callable, result_type: str, *columns: str) -> Column:
    """Apply `func` to each row's values in `columns` as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *(array.to_pylist() for array in arrays)), arrow_type)

    return F.arrow_udf(apply_to_batch, result_type)(*columns)


def _summarize_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        hasher = hashlib.sha256()
        separator = b""
        for segment in conv_segments:
            counts.update({name: segment[name] or 0 for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["text"]:
                hasher.update(separator + segment["text"].encode())
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
