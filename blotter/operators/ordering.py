"""Row numbers, running totals and lag/lead values over groups of any size.

A window function processes each group in a single task. This module range-partitions the rows instead, so a large
group spans many partitions (*slices*). Windows are evaluated within each partition, and one carry value per
partition combines the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName
from blotter.workspace import materialize_with_count, materialize_with_metrics

# Up to this many rows, sorting in a single task is faster than computing range boundaries.
ROWS_IN_ONE_SLICE = 50_000
# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortedRows:
    """Rows in a fixed total order. Add columns with the `with_` methods, then call `to_frame()`."""

    rows: DataFrame
    by: Sequence[str]
    slices: int

    def with_position(self, output_col: str, start: int = 0) -> SortedRows:
        """Add a consecutive row number across all groups. Only one count per partition is collected to the driver."""
        row_counts = (
            dict(self.rows.groupBy("_slice").count().collect())
            if self.slices > 1
            else {}
        )
        offsets = accumulate(
            (row_counts.get(index, 0) for index in range(self.slices - 1)),
            initial=start,
        )
        position = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice] + _row"
        )
        return replace(self, rows=self.rows.withColumn(output_col, position))

    def with_rank(self, output_col: str, start: int = 0) -> SortedRows:
        """Add a consecutive row number within each group."""
        if not self.by:
            return self.with_position(output_col, start)
        numbered = self.with_running_total(output_col, F.lit(1))
        return replace(
            self,
            rows=numbered.rows.withColumn(output_col, F.col(output_col) + (start - 1)),
        )

    def with_running_total(self, output_col: str, value: Column) -> SortedRows:
        """Add the cumulative sum of `value` within each group, including the current row."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._with_carry(F.sum(value), F.sum("_summary").over(preceding_slices))
        local_sum = F.sum(value).over(
            self._within_slice().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return replace(
            self,
            rows=df.withColumn(
                output_col, local_sum + F.coalesce("_carry", F.lit(0))
            ).drop("_carry"),
        )

    def with_previous(self, output_col: str, *columns: str) -> SortedRows:
        """Add a struct of `columns` from the previous row in the group, or null for the first row."""
        return self._with_adjacent(output_col, F.struct(*columns), F.max_by, F.lag)

    def with_next(self, output_col: str, *columns: str) -> SortedRows:
        """Add a struct of `columns` from the next row in the group, or null for the last row."""
        return self._with_adjacent(output_col, F.struct(*columns), F.min_by, F.lead)

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal ones."""
        return self.rows.drop("_slice", "_row")

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.by).orderBy("_row")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy("_group").orderBy("_slice")

    def _with_adjacent(
        self, output_col: str, value: Column, boundary_agg: Callable, shift: Callable
    ) -> SortedRows:
        df = self._with_carry(
            boundary_agg(value, "_row"), shift("_summary").over(self._across_slices())
        )
        adjacent = F.coalesce(shift(value).over(self._within_slice()), "_carry")
        return replace(self, rows=df.withColumn(output_col, adjacent).drop("_carry"))

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        if self.slices == 1:
            return self.rows.withColumn("_carry", F.lit(None))
        grouped = self.rows.withColumn("_group", F.struct(*self.by))
        summaries = grouped.groupBy("_slice", "_group").agg(summary.alias("_summary"))
        carry_df = summaries.select("_slice", "_group", carry.alias("_carry")).filter(
            "_carry IS NOT NULL"
        )
        # Only one group can cross each partition boundary, so the broadcast has at most one row per partition.
        return grouped.join(F.broadcast(carry_df), ["_slice", "_group"], "left").drop(
            "_group"
        )


def sort_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> SortedRows:
    """Sort by group and then by `order_by`, which must leave no ties."""
    sort_cols = [*by, *order_by]
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    # Range partitioning takes an extra pass over the input, so materialize it to avoid recomputation.
    df, row_count = materialize_with_count(df)
    if row_count <= ROWS_IN_ONE_SLICE:
        single_partition = df.coalesce(1).sortWithinPartitions(*sort_cols)
        return SortedRows(
            single_partition.withColumns({"_slice": F.lit(0), "_row": row_index}), by, 1
        )
    # Range boundaries are sampled. Checkpoint the result so that a retry cannot pick different ones.
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = partitioned.withColumns(
        {"_slice": F.spark_partition_id(), "_row": row_index}
    )
    materialized, metrics = materialize_with_metrics(
        numbered, last_slice=F.max("_slice")
    )
    return SortedRows(materialized, by, metrics["last_slice"] + 1)


def with_row_id(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row IDs ordered by `order_by`."""
    return sort_rows(df, order_by).with_position(output_col, start).to_frame()
