"""Spherical and Web Mercator geometry as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.contract import EARTH_RADIUS_KM, MERCATOR_RADIUS_M


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance: 2R atan2(sqrt(a), sqrt(1 - a)).

    ``a`` is clamped to [0, 1] with ``when`` (``least`` would skip NULL), so
    rounding can never push the square roots out of their domain.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) on the unit sphere; chord length is monotone in arc length."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for_km(distance_km: float, radius_km: float) -> float:
    """Chord length on the unit sphere that spans ``distance_km`` of arc."""
    half = distance_km / (2.0 * radius_km)
    if half >= math.pi / 2:
        return 2.0
    return 2.0 * math.sin(half)


def mercator_x(lon, radius_m: float = MERCATOR_RADIUS_M) -> Column:
    return F.lit(radius_m) * F.radians(_col(lon))


def mercator_y(lat, radius_m: float = MERCATOR_RADIUS_M) -> Column:
    return F.lit(radius_m) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))


def mercator_to_lon(x, radius_m: float = MERCATOR_RADIUS_M) -> Column:
    return F.degrees(_col(x) / F.lit(radius_m))


def mercator_to_lat(y, radius_m: float = MERCATOR_RADIUS_M) -> Column:
    return F.degrees(2 * F.atan(F.exp(_col(y) / F.lit(radius_m))) - F.lit(math.pi / 2))
