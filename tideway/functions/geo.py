"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions import ColumnOrName

EARTH_RADIUS_M = 6_371_000


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the poles and antimeridian."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def great_circle_metres(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(angle) for angle in (lat_a, lon_a, lat_b, lon_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))))
    )
