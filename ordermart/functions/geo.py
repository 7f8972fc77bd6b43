"""Column expressions for great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0


def point(latitude: Column, longitude: Column) -> Column:
    """Build a struct of ``latitude`` and ``longitude``, in degrees."""
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two points, or null if any coordinate is null."""
    delta_lat = radians(destination["latitude"] - origin["latitude"])
    delta_lon = radians(destination["longitude"] - origin["longitude"])
    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    haversine = F.pow(sin(delta_lat / 2), 2) + cos_lat_product * F.pow(
        sin(delta_lon / 2), 2
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
