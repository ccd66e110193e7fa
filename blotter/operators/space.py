"""Neighbourhood definitions for distance joins.

A `Space` defines the neighbour rule once, as a SQL predicate over the per-axis distances (*gaps*). The same predicate
is applied to the minimum and maximum gaps between two bounding boxes. Floating-point subtraction, multiplication and
addition are monotonic, so these box tests are exactly consistent with the point test and need no tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative margin that shrinks cells and pads tile reach. It far exceeds the rounding error of dividing by a cell width.
GRID_MARGIN = 1e-6
# Tile width as a multiple of the axis reach. Wider tiles replicate fewer boxes but compare more pairs.
TILE_SIZE_IN_REACHES = 3


class Extent(NamedTuple):
    """Column name prefixes for the lower and upper corners of a bounding box."""

    low: str
    high: str

    @classmethod
    def point(cls, prefix: str = "") -> Extent:
        """Return the extent of a point, a box whose corners coincide."""
        return cls(prefix, prefix)

    @classmethod
    def box(cls, prefix: str = "box_") -> Extent:
        """Return the extent of a box with columns `<prefix>lo_<axis>` and `<prefix>hi_<axis>`."""
        return cls(f"{prefix}lo_", f"{prefix}hi_")


@dataclass(frozen=True)
class Axis:
    """A coordinate axis. Widths are SQL expressions, so they may depend on the grouping columns."""

    name: str
    cell_width: str
    """Grid cell width. Any two points that share a cell on every axis must be neighbours."""
    reach: str | None = None
    """Maximum distance between neighbours on this axis, or None if unbounded."""
    narrow: bool = False
    """Whether the axis range is too small relative to `reach` to be a useful join key."""
    period: int | None = None
    """Period of a cyclic integer axis. Such an axis must be narrow, with a cell width of 1."""
    formula: str | None = None
    """SQL that derives the coordinate from the space's `sources` when the column is missing."""

    @property
    def padded_reach(self) -> str:
        """SQL for an upper bound on the gap between neighbours, padded to allow for rounding error."""
        return f"(({self.reach}) * {double(1 + GRID_MARGIN)})"


@dataclass(frozen=True)
class Space:
    """Axes and a SQL predicate over their gaps `{0}`, `{1}`, ..., which must remain true when any gap decreases."""

    axes: tuple[Axis, ...]
    rule: str
    radius: float | None = None
    """The radius, if the rule comes from `euclidean_space` and is the same for all groups."""
    sources: tuple[str, ...] = ()
    """Source columns referenced by the axis formulas."""

    @property
    def names(self) -> list[str]:
        """Names of the coordinate columns."""
        return [axis.name for axis in self.axes]

    @property
    def cell_keys(self) -> list[str]:
        """Names of the columns added by `with_cell`."""
        return [f"_cell_{axis.name}" for axis in self.axes]

    @property
    def tile_keys(self) -> list[str]:
        """Names of the columns added by `with_tile` and `copied_to_tiles`."""
        return [f"_tile_{axis.name}" for axis in self.tiled_axes]

    @property
    def tiled_axes(self) -> list[Axis]:
        """Axes that form the join key of a distance join."""
        return [axis for axis in self.axes if axis.reach and not axis.narrow]

    def gaps(self, left_prefix: str, right_prefix: str) -> list[str]:
        """Return SQL for the per-axis distances between two points, identified by their column prefixes."""
        return self._wrapped(
            f"abs({left_prefix}{name} - {right_prefix}{name})" for name in self.names
        )

    def least_gaps(self, a: Extent, b: Extent) -> list[str]:
        """Return SQL for the minimum per-axis distances between boxes `a` and `b`."""
        return self._wrapped(
            f"greatest({', '.join(_box_gaps(a, b, name))}, 0)" for name in self.names
        )

    def greatest_gaps(self, a: Extent, b: Extent) -> list[str]:
        """Return SQL for the maximum per-axis distances between boxes `a` and `b`."""
        return self._wrapped(
            f"greatest({b.high}{n} - {a.low}{n}, {a.high}{n} - {b.low}{n})"
            for n in self.names
        )

    def neighbors(self, left_prefix: str, right_prefix: str) -> str:
        """Return a SQL predicate that is true if the two points are neighbours."""
        return f"({self.rule.format(*self.gaps(left_prefix, right_prefix))})"

    def may_touch(self, a: Extent, b: Extent) -> str:
        """Return a SQL predicate that is false only if no point in `a` can be a neighbour of a point in `b`."""
        gaps, prefilters = self.least_gaps(a, b), []
        # Most join candidates fail one of these cheap comparisons, which short-circuits the full predicate.
        for axis, gap in reversed(list(zip(self.axes, gaps))):
            axis_gaps = [gap] if axis.period else _box_gaps(a, b, axis.name)
            prefilters += [
                f"{axis_gap} <= {axis.padded_reach}"
                for axis_gap in axis_gaps
                if axis.reach
            ]
        return f"({' AND '.join([*prefilters, self.rule.format(*gaps)])})"

    def missing_axes(self, df: DataFrame) -> dict[str, str]:
        """Return the formulas of the derived coordinates missing from `df`, keyed by column name."""
        return {
            axis.name: axis.formula
            for axis in self.axes
            if axis.formula and axis.name not in df.columns
        }

    def with_axes(self, df: DataFrame) -> DataFrame:
        """Add any derived coordinate columns missing from `df`."""
        missing = {
            name: F.expr(formula) for name, formula in self.missing_axes(df).items()
        }
        return df.withColumns(missing) if missing else df

    def with_cell(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add the grid cell keys of the point with the given column prefix."""
        cells = (
            f"floor({prefix}{axis.name} / ({axis.cell_width})) AS _cell_{axis.name}"
            for axis in self.axes
        )
        return df.selectExpr("*", *cells)

    def with_tile(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add the keys of the single tile containing the point with the given column prefix."""
        tiles = (
            f"{_tile(axis, prefix + axis.name)} AS _tile_{axis.name}"
            for axis in self.tiled_axes
        )
        return df.selectExpr("*", *tiles)

    def copied_to_tiles(self, boxes: DataFrame, extent: Extent) -> DataFrame:
        """Replicate each box to every tile that may contain a neighbouring point."""
        return self._copied(boxes, extent, downwards=True)

    def copied_for_pairing(
        self, boxes: DataFrame, extent: Extent, mask_col: str
    ) -> DataFrame:
        """Replicate the boxes so that every candidate pair shares a tile. Only the upper bounds need padding for this.

        `mask_col` is added as a bitmask with one bit per tiled axis, set if the box starts in that tile on that axis.
        """
        mask_bits = (
            f"if(_tile_{axis.name} = {_tile(axis, extent.low + axis.name)}, {2**bit}, 0)"
            for bit, axis in enumerate(self.tiled_axes)
        )
        return self._copied(boxes, extent, downwards=False).selectExpr(
            "*", f"{' + '.join(mask_bits)} AS {mask_col}"
        )

    def is_first_meeting(self, left_mask: str, right_mask: str) -> str:
        """Return a SQL predicate that deduplicates box pairs by keeping only their lowest shared tile on every axis."""
        return f"({left_mask} | {right_mask}) = {2 ** len(self.tiled_axes) - 1}"

    def _copied(self, boxes: DataFrame, extent: Extent, downwards: bool) -> DataFrame:
        for axis in self.tiled_axes:
            first_tile = _tile(
                axis,
                extent.low
                + axis.name
                + (f" - {axis.padded_reach}" if downwards else ""),
            )
            last_tile = _tile(axis, f"{extent.high}{axis.name} + {axis.padded_reach}")
            boxes = boxes.selectExpr(
                "*",
                f"explode(sequence({first_tile}, {last_tile})) AS _tile_{axis.name}",
            )
        return boxes

    def _wrapped(self, gaps: Iterable[str]) -> list[str]:
        return [
            f"least({gap}, {axis.period} - {gap})" if axis.period else gap
            for axis, gap in zip(self.axes, gaps)
        ]


def double(value: float | str) -> str:
    """Format a number as a SQL double literal, since a bare `0.7` parses as a decimal. Strings are treated as SQL."""
    return f"({value})" if isinstance(value, str) else f"{float(value)!r}D"


def euclidean_space(
    columns: Sequence[str], radius: float | str, *, narrow: Sequence[str] = ()
) -> Space:
    """Create a space in which neighbours have a squared Euclidean distance of at most `radius * radius`.

    Squared differences are summed in the order of `columns`. `narrow` lists the columns that span only a few radii
    and are therefore not useful as join keys.
    """
    if not isinstance(radius, str) and not 0 < radius < math.inf:
        raise ValueError(f"The radius must be positive and finite, not {radius}")
    reach = double(radius)
    cell_width = f"{reach} * {double((1 - GRID_MARGIN) / math.sqrt(len(columns)))}"
    axes = tuple(
        Axis(name, cell_width, reach, narrow=name in narrow) for name in columns
    )
    sq_dist = " + ".join(f"pow({{{index}}}, 2)" for index in range(len(columns)))
    return Space(
        axes,
        f"{sq_dist} <= {reach} * {reach}",
        None if isinstance(radius, str) else float(radius),
    )


def _box_gaps(a: Extent, b: Extent, axis_name: str) -> list[str]:
    """Return SQL for the signed gap from the end of each box to the start of the other. At most one is positive."""
    return [
        f"{b.low}{axis_name} - {a.high}{axis_name}",
        f"{a.low}{axis_name} - {b.high}{axis_name}",
    ]


def _tile(axis: Axis, position: str) -> str:
    return f"floor(({position}) / ({TILE_SIZE_IN_REACHES} * ({axis.reach})))"
