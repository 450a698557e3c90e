"""Geospatial functions for a spherical Earth. Angles are in degrees and distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    expr,
    hypot,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def is_longitude(column: str) -> Column:
    """Check whether a value is in [-180, 180]; false for NaN."""
    return expr(f"abs({column}) <= 180")


def is_latitude(column: str) -> Column:
    """Check whether a value is in [-90, 90]; false for NaN."""
    return expr(f"abs({column}) <= 90")


def unit_vector(lon: Column | str, lat: Column | str) -> dict[str, Column]:
    """Convert a position to a 3D unit vector, avoiding edge cases at the poles and date line."""
    lon, lat = radians(lon), radians(lat)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def vector_to_lon_lat(
    x: Column | str, y: Column | str, z: Column | str
) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to longitude and latitude."""
    return degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y)))


def distance_metres(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    half_chord = when(haversine > 1, 1.0).otherwise(sqrt(haversine))
    return asin(half_chord) * (2 * EARTH_RADIUS_METRES)


def bearing_degrees(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the initial bearing from the first position to the second: 0 is north, 90 is east."""
    delta_lon = radians(lon_b - lon_a)
    lat_a = radians(lat_a)
    lat_b = radians(lat_b)
    north = cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(delta_lon)
    return degrees(atan2(sin(delta_lon) * cos(lat_b), north))


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / (2 * EARTH_RADIUS_METRES))
