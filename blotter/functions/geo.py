"""Geospatial expressions: exact grid arithmetic, great-circle distances and map tiles.

Coordinates are processed as doubles but stored with eight decimal places, so `degrees_to_units` can recover the
exact stored value as an integer wherever a result must not depend on floating-point rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, column
from blotter.functions.exact import rounded_quotient, from_scaled_integer

DECIMALS = 8
UNITS_PER_DEGREE = 10**DECIMALS
EARTH_RADIUS_KM = 6371.0


def degrees_to_units(degrees: ColumnOrName) -> Column:
    """Convert a coordinate to integer units of 1e-8 degrees."""
    return F.rint(column(degrees).cast("double") * UNITS_PER_DEGREE).cast("bigint")


def units_to_degrees(units: ColumnOrName) -> Column:
    """Convert integer units of 1e-8 degrees to decimal degrees."""
    return from_scaled_integer(units, DECIMALS)


def exact_degrees(degrees: ColumnOrName) -> Column:
    """Recover the stored decimal value of a double coordinate."""
    return units_to_degrees(degrees_to_units(degrees))


def coordinate_sum(degrees: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate a coordinate into a weighted sum of units, using decimals to avoid overflow."""
    return F.sum(
        degrees_to_units(degrees).cast("decimal(12,0)")
        * column(weight).cast("decimal(15,0)")
    )


def coordinate_mean(total: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the exact mean in decimal degrees, given a `coordinate_sum` and its total weight."""
    return units_to_degrees(rounded_quotient(total, weight))


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the row or column index in a regular grid. A point on a boundary belongs to the higher cell."""
    return F.floor(
        degrees_to_units(degrees) * cells_per_degree / UNITS_PER_DEGREE
    ).cast("int")


def is_valid_coordinate(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that latitude and longitude are both in range, bounds inclusive."""
    return column(latitude).between(-90, 90) & column(longitude).between(-180, 180)


def haversine_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlng = F.sin(F.radians(column(lng_b) - column(lng_a)) / 2)
    hav = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    clamped = F.when(hav > 1, 1.0).when(hav < 0, 0.0).otherwise(hav)
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM)


def unit_vector(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> dict[str, Column]:
    """Return `x`, `y` and `z` on the unit sphere, which avoids special cases at the poles and the antimeridian."""
    lat = F.radians(latitude)
    lng = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}


def chord_length(km: float) -> float:
    """Convert a great-circle distance in kilometres to the Euclidean distance between unit vectors."""
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM))


def mercator_tile(
    latitude: ColumnOrName, longitude: ColumnOrName, zoom: int
) -> tuple[Column, Column]:
    """Return the Web Mercator tile `(x, y)`. A point on an edge belongs to the tile east or south of it."""
    tiles_per_side = 2**zoom
    scaled_x = (degrees_to_units(longitude) + 180 * UNITS_PER_DEGREE) * tiles_per_side
    normalized_y = (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    tile_x = F.call_function("div", scaled_x, F.lit(360 * UNITS_PER_DEGREE))
    return tile_x.cast("int"), F.floor(normalized_y * tiles_per_side).cast("int")
