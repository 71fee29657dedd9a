"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from fleetlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from fleetlake.functions.quality import coordinates_valid, rejection_reason
from fleetlake.functions.time import (
    BATCH_ORIGIN,
    batch_hour_start,
    batch_no,
    hour_bucket,
    parse_event_ts,
    utc_date,
)

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "coordinates_valid", "rejection_reason", "BATCH_ORIGIN",
    "batch_no", "batch_hour_start", "hour_bucket", "parse_event_ts", "utc_date",
]
