"""Event-time parsing and the hour-based batch clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Devices send ISO-8601 text: a date, 'T' or one space, a time with an optional
# fraction of a second, and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# Batches are the landing hours counted from this instant (UTC).
BATCH_ORIGIN = "2025-06-02 00:00:00"
_HOUR_US = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_ts(text) -> Column:
    """Timestamp named by ISO-8601 ``text``, in UTC; NULL for anything else.

    The shape is checked first so the lenient string-to-timestamp cast cannot
    accept partial forms (a bare date, digits only). ``try_cast`` then rejects
    impossible calendar values (June 31, hour 25) with NULL instead of failing
    under ANSI mode. Text without a zone is read in the session zone (UTC).
    """
    t = _col(text)
    return F.when(t.rlike(ISO_EVENT_TIME), t.try_cast("timestamp"))


def parse_event_ts_sql(text: str = "event_ts") -> str:
    """SQL text of :func:`parse_event_ts` (one expression, built in the JVM)."""
    return f"CASE WHEN {text} RLIKE r'{ISO_EVENT_TIME}' THEN try_cast({text} AS TIMESTAMP) END"


def batch_no_sql(landed_at: str = "landed_at") -> str:
    """SQL text of :func:`batch_no`."""
    return (f"CAST(floor((unix_micros({landed_at}) - unix_micros(TIMESTAMP'{BATCH_ORIGIN}'))"
            f" / {_HOUR_US}) AS BIGINT)")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC (the session zone)."""
    return F.to_date(_col(ts))


def _origin_us() -> Column:
    return F.unix_micros(F.lit(BATCH_ORIGIN).cast("timestamp"))


def batch_no(landed_at) -> Column:
    """Whole hours from the batch origin to the hour ``landed_at`` falls in."""
    return F.floor((F.unix_micros(_col(landed_at)) - _origin_us()) / F.lit(_HOUR_US)).cast("long")


def batch_hour_start(batch) -> Column:
    """Start instant of batch ``batch`` (inverse of :func:`batch_no`)."""
    return F.timestamp_micros(_origin_us() + _col(batch).cast("long") * F.lit(_HOUR_US))


def hour_bucket(ts) -> Column:
    """Whole hours since the Unix epoch of a timestamp (floor), NULL for NULL."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_US)).cast("long")
