"""Detect emerging outbreaks with the space-time permutation scan statistic (Kulldorff et al., PLoS Medicine 2005).

A candidate is a square of grid cells paired with a period ending at the run time. Its expected count assumes that
location and time are independent: the square's overall share of reports times the period's total. This adjusts for
both consistently busy areas and global increases, and requires no population data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.disjoint import select_disjoint_squares
from blotter.plans.incidents import (
    CELL,
    filter_historical_lookback,
    completed_reports,
    is_recent,
    filter_located,
    with_cell,
)
from blotter.plans.temporal import LOOKBACK_DAYS
from blotter.workspace import materialize_with_metrics

_BLOCK_COLUMNS = ("block_y", "block_x")


@dataclass(frozen=True)
class ScanSettings:
    """Lookback days, square radii and periods to scan, and a candidate's minimum count and observed/expected ratio."""

    days: int = LOOKBACK_DAYS
    reaches: Sequence[int] = (0, 1, 2, 4)
    periods: Sequence[int] = (1, 3, 7, 14, 30)
    min_observed: int = 5
    min_ratio: int = 2

    def __post_init__(self) -> None:
        if self.min_ratio < 2 or self.min_observed < 1 or min(self.reaches) < 0:
            raise ValueError(
                "A candidate needs a report, at least twice what is expected, and a reach of 0 or more"
            )


def space_time_scan(
    reports: DataFrame, as_of: datetime, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Select the top-scoring non-overlapping `candidates`. Ties go to the smaller square, then the shorter period."""
    scored = candidates(reports, as_of, settings).withColumn(
        "weakness", -F.col("score")
    )
    sort_keys = ["weakness", "reach", "period_days", *CELL]
    return select_disjoint_squares(scored, CELL, max(settings.reaches), sort_keys).drop(
        "weakness"
    )


def candidates(
    reports: DataFrame, as_of: datetime, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return the squares centered on non-empty cells that have excess reports, each with its top-scoring period.

    `observed` and `expected` are report counts for the last `period_days`, and `score` is the log-likelihood ratio.
    """
    recent = with_cell(
        filter_located(
            filter_historical_lookback(completed_reports(reports), settings.days, as_of)
        )
    )
    count_aggs = {
        f"last_{days}": F.count_if(is_recent(days, as_of)) for days in settings.periods
    } | {"total": F.count("*")}
    cells = recent.groupBy(*CELL).agg(
        *(expr.alias(name) for name, expr in count_aggs.items())
    )
    cells, global_counts = materialize_with_metrics(
        cells, **{name: F.coalesce(F.sum(name), F.lit(0)) for name in count_aggs}
    )

    def build_period_struct(days: int) -> Column:
        product = _widen_count(F.col("total")) * _widen_count(
            F.lit(global_counts[f"last_{days}"])
        )
        fields = {
            "period_days": F.lit(days),
            "observed": F.col(f"last_{days}"),
            "product": product,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    square_keys = [*_BLOCK_COLUMNS, *CELL, "reach"]
    total = global_counts["total"]
    observed = F.col("observed")
    expected = F.col("expected")
    square_counts = _sum_over_squares(cells, list(count_aggs), settings.reaches)
    square_counts = square_counts.select(
        *square_keys, F.inline(F.array(*map(build_period_struct, settings.periods)))
    )
    meets_min_ratio = _widen_count(observed) * _widen_count(
        F.lit(total)
    ) >= settings.min_ratio * F.col("product")
    eligible = square_counts.filter(
        (observed >= settings.min_observed) & meets_min_ratio
    )
    score = observed * F.log(observed / expected) + (total - observed) * F.log(
        (total - observed) / (total - expected)
    )
    scored = eligible.withColumn(
        "expected", F.col("product").cast("double") / total
    ).withColumn("score", score)
    best_period = F.min_by(
        F.struct("period_days", "observed", "expected", "score"),
        F.struct(-score, "period_days"),
    )
    return (
        scored.groupBy(*square_keys)
        .agg(best_period.alias("strongest"))
        .select(*CELL, "reach", "strongest.*")
    )


def _sum_over_squares(
    cells: DataFrame, count_cols: Sequence[str], radii: Sequence[int]
) -> DataFrame:
    """Sum `count_cols` for each center cell and radius. Joining on fixed-size grid blocks bounds the rows per key."""
    max_radius = max(radii)
    centers = cells.select(*CELL)
    neighbors = cells.withColumnsRenamed({axis: f"other_{axis}" for axis in CELL})

    def block_index(cell: Column) -> Column:
        return F.floor(cell / (2 * max_radius + 1))

    for axis, block_col in zip(CELL, _BLOCK_COLUMNS):
        neighbor = F.col(f"other_{axis}")
        centers = centers.withColumn(block_col, block_index(F.col(axis)))
        neighbors = neighbors.withColumn(
            block_col,
            F.explode(
                F.sequence(
                    block_index(neighbor - max_radius),
                    block_index(neighbor + max_radius),
                )
            ),
        )
    chebyshev_distance = F.greatest(
        *(F.abs(F.col(axis) - F.col(f"other_{axis}")) for axis in CELL)
    )
    pairs = centers.join(neighbors, list(_BLOCK_COLUMNS)).filter(
        chebyshev_distance <= max_radius
    )
    in_square = pairs.withColumn("reach", F.explode(F.lit(sorted(set(radii))))).filter(
        chebyshev_distance <= F.col("reach")
    )
    return in_square.groupBy(*_BLOCK_COLUMNS, *CELL, "reach").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that the product of two counts is exact."""
    return count.cast("decimal(18,0)")
