"""Truck-day summary (gold) from clean events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from fleetlake.operators.summary import truck_day_summary
from fleetlake.operators.tracks import with_segments
from fleetlake.schemas import GOLD_KEYS, TRUCK_DAY


def summary_input(silver: DataFrame, *more: Column) -> DataFrame:
    """The columns of clean events that their summary depends on, and ``more``."""
    cols = ["event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh",
            *[k for k in GOLD_KEYS if k not in ("truck_id", "event_date")]]
    return silver.select(*[c for c in cols if c in silver.columns], *more)


def summarize_truck_days(silver: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Sequence each truck's whole history, then aggregate per truck and day.

    The history is never split by day: a segment crossing midnight counts toward
    the later point's day, and a late event changes its successor's segment. Tracks are
    worked off in parts of a day, so one part gives one row of the summary.
    """
    seg = with_segments(summary_input(silver), bucket_seconds=bucket_seconds)
    out = truck_day_summary(seg)
    return out.select(*[f.name for f in TRUCK_DAY.fields])
