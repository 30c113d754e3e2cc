"""Great-circle geometry as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Great-circle distance between two points given in degrees, latitude first.

    ``h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)``, clamped to ``[0, 1]``
    so rounding near antipodes cannot produce NaN, and
    ``distance = 2R · atan2(√h, √(1 − h))``. Any null argument gives null.
    """
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlon * half_dlon
    clamped = F.when(h > 1.0, F.lit(1.0)).when(h < 0.0, F.lit(0.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(clamped), F.sqrt(F.lit(1.0) - clamped))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point as ``(x, y, z)`` on the unit sphere.

    The straight-line (chord) distance between two such vectors is a
    monotone function of the haversine distance, for any finite angles, so
    an axis-aligned grid over these vectors finds close pairs with no special
    case for the poles or the antimeridian.
    """
    phi = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
