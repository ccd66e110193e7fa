"""Helpers for per-row array algorithms, built on Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at each reference.

    The result is copied in full, so avoid returning a value that grows with each iteration.
    """
    return F.transform(F.array(value), body)[0]


def apply_steps(
    df: DataFrame, output_col: str, initial: Column, *steps: Callable[[Column], Column]
) -> DataFrame:
    """Add `output_col` by applying `steps` to `initial` in order. A null value skips the remaining steps.

    Spark's analyzer resolves one level of nested lambdas per pass, up to 100 passes, so each step is resolved
    separately.
    """
    df = df.withColumn(output_col, initial)
    for step in steps:
        df = df.withColumn(
            output_col,
            let(
                F.col(output_col), lambda state: F.when(state.isNotNull(), step(state))
            ),
        )
    return df


def stretch(items: Column, start: Column, length: Column) -> Column:
    """Slice up to `length` items from index `start`, dropping nulls. In a lambda, `F.slice` copies the whole array."""
    return F.array_compact(
        F.transform(F.sequence(start, start + length - 1), lambda i: F.get(items, i))
    )


def sort_by_key(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort the items in ascending order of `key`."""
    keyed = F.transform(items, lambda item: F.struct(*key(item), item.alias("item")))
    return F.sort_array(keyed)["item"]


def distinct_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate by `key`, keeping the first item. Uses a sort because `array_distinct` compares structs pairwise."""

    def first_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i - 1)["key"]
            ),
        )["item"]

    keyed = F.transform(
        items,
        lambda item, i: F.struct(
            key(item).alias("key"), i.alias("at"), item.alias("item")
        ),
    )
    return let(F.sort_array(keyed), first_per_key)


def stateful_flat_map(
    items: Column,
    initial_state: Column,
    update_state: Callable[[Column, Column], Column],
    emit: Callable[[Column], Column],
    output_type: str,
) -> Column:
    """Fold a state over `items` and concatenate the arrays emitted for each state, including `initial_state`.

    Appending to an array copies it, so output is accumulated in chunks of about sqrt(n) items.
    """
    empty_array = F.array().cast(output_type)

    def make_accumulator(state: Column, emitted: Column) -> Column:
        return F.struct(state.alias("state"), emitted.alias("emitted"))

    def fold_item(acc: Column, item: Column) -> Column:
        return make_accumulator(
            update_state(acc["state"], item),
            F.concat(acc["emitted"], emit(acc["state"])),
        )

    def fold_chunk(acc: Column, chunk: Column) -> Column:
        def append_chunk_output(chunk_acc: Column) -> Column:
            return make_accumulator(
                chunk_acc["state"],
                F.concat(acc["emitted"], F.array(chunk_acc["emitted"])),
            )

        return F.aggregate(
            chunk,
            make_accumulator(acc["state"], empty_array),
            fold_item,
            append_chunk_output,
        )

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.sqrt(F.size(array)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), F.size(array), chunk_size),
            lambda start: stretch(array, start, chunk_size),
        )

    def finish(acc: Column) -> Column:
        return F.concat(F.flatten(acc["emitted"]), emit(acc["state"]))

    return F.aggregate(
        let(items, split_into_chunks),
        make_accumulator(initial_state, F.array(empty_array)),
        fold_chunk,
        finish,
    )
