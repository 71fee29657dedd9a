"""Validity rules for delivered positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_LATITUDE = "INVALID_LATITUDE"
INVALID_LONGITUDE = "INVALID_LONGITUDE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latitude_valid(lat="lat") -> Column:
    c = _col(lat)
    return c.isNotNull() & c.between(-90.0, 90.0)


def longitude_valid(lon="lon") -> Column:
    c = _col(lon)
    return c.isNotNull() & c.between(-180.0, 180.0)


def coordinates_valid(lat="lat", lon="lon") -> Column:
    """True when both coordinates are present and in range (bounds included).

    Never NULL, so a filter on it and on its negation split rows exactly.
    """
    return latitude_valid(lat) & longitude_valid(lon)


def rejection_reason(lat="lat", lon="lon") -> Column:
    """Name of the first failing rule (latitude before longitude), NULL when valid."""
    return (F.when(~latitude_valid(lat), F.lit(INVALID_LATITUDE))
            .when(~longitude_valid(lon), F.lit(INVALID_LONGITUDE)))


# SQL text of the same rules, for projections built in one call.
VALID_SQL = "coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false)"
REASON_SQL = (f"CASE WHEN NOT coalesce(lat BETWEEN -90 AND 90, false) THEN '{INVALID_LATITUDE}' "
              f"WHEN NOT coalesce(lon BETWEEN -180 AND 180, false) THEN '{INVALID_LONGITUDE}' END")
