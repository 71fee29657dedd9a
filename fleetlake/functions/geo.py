"""Great-circle distance as a plain column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` is clamped to [0, 1] so
    rounding near antipodal points cannot produce NaN; ``when`` keeps a NULL
    input NULL (``least``/``greatest`` would turn it into a bound).
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EARTH_RADIUS_KM) -> str:
    """SQL text of :func:`haversine_km` (same formula and clamping)."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    clamped = f"CASE WHEN {a} < 0 THEN 0.0D WHEN {a} > 1 THEN 1.0D ELSE {a} END"
    return f"{2 * radius}D * asin(sqrt({clamped}))"
