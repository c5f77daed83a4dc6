"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def site(latitude: Column, longitude: Column) -> Column:
    """Build the latitude/longitude struct, in degrees, that the other functions in this module expect."""
    return F.struct(
        latitude.cast("double").alias("latitude"),
        longitude.cast("double").alias("longitude"),
    )


def distance_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(position: Column) -> dict[str, Column]:
    """Convert a site to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid in these coordinates has no discontinuity at the antimeridian and no singularity at the poles, and the
    Euclidean distance between two sites never exceeds their great-circle distance.
    """
    latitude = F.radians(position["latitude"])
    longitude = F.radians(position["longitude"])
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }
