"""Distances on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two places in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def direction(lat: Column, lon: Column) -> Column:
    """The place as ``x``, ``y`` and ``z`` on a sphere of radius 1, without seams at the date line or the poles."""
    level = F.cos(F.radians(lat))
    return F.struct(
        (level * F.cos(F.radians(lon))).alias("x"), (level * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z")
    )
