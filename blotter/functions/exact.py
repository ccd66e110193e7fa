"""Means computed with integer arithmetic, so that results never depend on summation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, column


def rounded_quotient(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` as an integer, rounded half away from zero. `count` must be positive.

    Decimal division would first round to its own scale, and that double rounding can turn a near tie into a tie.
    """
    total = column(total).cast("decimal(34,0)")
    count = column(count)
    return F.call_function(
        "div", total + total + F.when(total < 0, -count).otherwise(count), count * 2
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Return the mean of `count` integers that sum to `total`, as a decimal rounded half away from zero."""
    return from_scaled_integer(
        rounded_quotient(column(total).cast("decimal(20,0)") * 10**places, count),
        places,
    )


def from_scaled_integer(units: ColumnOrName, places: int) -> Column:
    """Convert a fixed-point integer with `places` fractional digits to a decimal."""
    return column(units).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-places))
