"""Geospatial functions for a spherical Earth. Coordinates are in degrees, distances in miles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_MILES = 3959

COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ("x", "y", "z")

# About 6 micrometres: well above unit-vector rounding error and well below any real distance.
CHORD_TOLERANCE = 1e-12

Point = tuple[Column, Column]


def point(prefix: str = "") -> Point:
    """Return the ``<prefix>latitude`` and ``<prefix>longitude`` columns as a point."""
    return col(f"{prefix}latitude"), col(f"{prefix}longitude")


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    latitude, longitude = point()
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def haversine_miles(start: Point, end: Point) -> Column:
    """Return the haversine distance, or null if any coordinate is null or non-finite."""
    sin_half_dlat = sin(radians(end[0] - start[0]) / 2)
    sin_half_dlon = sin(radians(end[1] - start[1]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(start[0])) * cos(radians(end[0])) * sin_half_dlon * sin_half_dlon
    )
    # Rounding can push the value outside [0, 1] for antipodal points. Clamping also masks null
    # and NaN, so the unclamped value is checked below.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    central_angle = 2 * atan2(sqrt(clamped), sqrt(1 - clamped))
    return when(haversine < math.inf, EARTH_RADIUS_MILES * central_angle)


def to_unit_vector(coordinates: Point) -> dict[str, Column]:
    """Convert to a unit vector keyed by axis, avoiding antimeridian and pole discontinuities."""
    latitude = radians(coordinates[0])
    longitude = radians(coordinates[1])
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of an ``(x, y, z)`` vector."""
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)


def vector_to_coordinates(x: Column, y: Column, z: Column) -> Column:
    """Convert a vector to a ``latitude``/``longitude`` struct, or null for the zero vector."""
    xy_norm = hypot(x, y)
    coordinates = struct(
        degrees(atan2(z, xy_norm)).alias("latitude"),
        degrees(atan2(y, x)).alias("longitude"),
    )
    return when(hypot(xy_norm, z) > CHORD_TOLERANCE, coordinates)


def miles_to_chord(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)


def chord_to_miles(chord_length: Column) -> Column:
    """Invert ``miles_to_chord``. Rounding error can make a chord slightly exceed the diameter."""
    return 2 * EARTH_RADIUS_MILES * nanvl(asin(chord_length / 2), lit(math.pi / 2))
