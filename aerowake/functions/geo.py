"""Geospatial column expressions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine)))
    )


def earth_centred() -> dict[str, Column]:
    """Return ECEF ``x``, ``y``, ``z`` in metres, continuous across the antimeridian and poles."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }


def map_cell(cell_size_deg: float) -> dict[str, Column]:
    """Return a position's ``cell_y`` and ``cell_x`` indices in a latitude/longitude grid."""
    return {
        "cell_y": F.floor(F.col("latitude") / cell_size_deg).try_cast("int"),
        "cell_x": F.floor(F.col("longitude") / cell_size_deg).try_cast("int"),
    }
