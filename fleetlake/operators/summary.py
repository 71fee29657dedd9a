"""Truck-day summary aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.schemas import GOLD_KEYS


def mean_2dp_sql(c: str) -> str:
    """Mean of the values as delivered, rounded half-up once, to 2 decimals.

    Ten decimals are summed exactly, so the result doesn't depend on the order of the
    rows. Where a value or the sum is too large for that, the mean is taken in doubles.
    """
    value = f"try_cast({c} AS DECIMAL(28,10))"
    exact = f"round(try_divide(try_sum({value}), count({c})), 2)"
    return (f"coalesce(CAST(IF(count({value}) = count({c}), {exact}, NULL) AS DOUBLE),"
            f" round(avg({c}), 2))")


def round2(c: Column) -> Column:
    return F.round(c, 2)


def truck_day_summary(segments: DataFrame, keys: list[str] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """One row per truck, UTC day and dimension attributes (NULLs form groups).

    ``segments`` are silver rows with ``segment_km`` (each segment counts toward
    the later point's day). Distances are summed unrounded, then rounded; active
    hours are the span between the day's first and last whole second. ``more`` are
    further aggregates to return.
    """
    keys = keys or GOLD_KEYS
    df = segments.selectExpr("*", "to_date(event_ts) AS event_date")
    return df.groupBy(*keys).agg(
        F.expr("count(1)").alias("total_events"),
        F.expr(mean_2dp_sql("speed_kmh")).alias("avg_speed_kmh"),
        F.expr("round(max(speed_kmh), 2)").alias("max_speed_kmh"),
        F.expr("round(min(speed_kmh), 2)").alias("min_speed_kmh"),
        F.expr("round(sum(segment_km), 2)").alias("distance_km"),
        F.expr("(unix_timestamp(max(event_ts)) - unix_timestamp(min(event_ts))) / 3600.0D")
        .alias("active_hours"),
        *more,
    )
