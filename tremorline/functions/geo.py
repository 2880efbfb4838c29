"""Coordinate and distance functions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that both coordinates are in range; return null if one is null and the other is not out of range."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(
    lat_a: str, lon_a: str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_b, lon_b = (
        col(coord) if isinstance(coord, str) else coord for coord in (lat_b, lon_b)
    )
    lat_term = sin(radians(lat_b - col(lat_a)) / 2)
    lon_term = sin(radians(lon_b - col(lon_a)) / 2)
    haversine = lat_term * lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * (
        lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_km(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z, which avoids special cases at the antimeridian and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_KM * sin(lat_rad),
    )
