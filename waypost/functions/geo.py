"""Coordinates, distances and grid cells. Positions are in columns ``latitude`` and ``longitude``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_y", "cell_x")
COORDINATE_LIMIT = 1000.0
EARTH_RADIUS_KM = 6371.0

_DECIMAL_PATTERN = r"\A[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"


def parse_coordinate(raw_value: Column) -> Column:
    """Parse degrees as a DOUBLE. Return null unless the value is a decimal number below 1000 in magnitude."""
    degrees = raw_value.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(
        raw_value.rlike(_DECIMAL_PATTERN) & (F.abs(degrees) < COORDINATE_LIMIT),
        degrees + 0.0,
    )


def parse_position() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that parses both coordinate columns as doubles."""
    return {axis: parse_coordinate(F.col(axis)) for axis in POSITION_COLUMNS}


def has_coordinates() -> Column:
    """Check whether both parsed coordinates are non-null."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def has_valid_coordinates() -> Column:
    """Check whether the parsed latitude and longitude are both non-null and in range. Never returns null."""
    return has_coordinates() & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def planar_distance(target: Column, origin: Column | None = None) -> Column:
    """Return the Euclidean distance in degrees between two position structs.

    ``origin`` defaults to the current row's position. Longitude does not wrap at the antimeridian.
    """
    delta_lat, delta_lon = (
        (F.col(axis) if origin is None else origin[axis]) - target[axis]
        for axis in POSITION_COLUMNS
    )
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def unit_vector() -> dict[str, Column]:
    """Return a ``withColumns`` mapping of the position's Cartesian coordinates on the unit sphere."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "unit_x": F.cos(latitude) * F.cos(longitude),
        "unit_y": F.cos(latitude) * F.sin(longitude),
        "unit_z": F.sin(latitude),
    }


def chord_to_km(chord_length: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(chord_length > 2, 1.0).otherwise(chord_length / 2))
    )


def grid_cell(cells_per_degree: Column | float) -> dict[str, Column]:
    """Return a ``withColumns`` mapping of ``cell_y`` and ``cell_x`` for the position's square grid cell."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree),
    }


def cell_key() -> Column:
    """Pack ``cell_y`` and ``cell_x`` into one BIGINT. Supports grids of up to two million cells per degree."""
    return F.col("cell_y") * (1 << 32) + F.col("cell_x")


def circle_density(count: Column, radius: Column) -> Column:
    """Return ``count`` per square degree of a circle, or null if its area is zero."""
    return F.try_divide(count, math.pi * (radius * radius))
