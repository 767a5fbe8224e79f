"""Positions and distances on a spherical earth, from coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str = "lat", lng: str = "lng") -> Column:
    """Check whether both coordinates are in range. NaN is invalid."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance: exactly 0 for equal points, null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        sine = sin(radians(col(end) - col(start)) / 2)
        return sine * sine

    cos_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_chord = sqrt(
        haversine(from_lat, to_lat) + cos_product * haversine(from_lng, to_lng)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), lit(math.pi / 2))


def unit_vector(lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    """Convert coordinates to a unit vector, avoiding edge cases at the poles and the date line."""
    cos_lat = cos(radians(lat))
    return {
        "x": cos_lat * cos(radians(lng)),
        "y": cos_lat * sin(radians(lng)),
        "z": sin(radians(lat)),
    }


def chord_length(distance_km: Column) -> Column:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * sin(least(distance_km / (2 * EARTH_RADIUS_KM), lit(math.pi / 2)))
