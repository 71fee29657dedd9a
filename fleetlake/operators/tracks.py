"""Per-truck track sequencing: previous point, segment distance, running sums.

A truck's history is ordered by event time, then event id (NULLs first), with
position, speed and delivery as final tie-breakers so the order is total.

Skew: one truck may send a large share of all rows, and a window partitioned by
truck alone would put that truck's whole history into one task. The track is
therefore cut into time buckets (one hour by default). Windows run inside each
(truck, bucket); what a bucket needs from earlier buckets (the last point, a
running total) comes from a one-row-per-bucket summary sequenced per truck.
Rows without a time are bucketed by the first characters of their event id,
which preserves their order too. The largest task is one truck-hour, whatever
the skew. Bucket keys are made non-NULL so the joins back are plain equi-joins
on the partitioning the windows already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km, haversine_km_sql

TRACK_ORDER = ["event_ts", "event_id", "lat", "lon", "speed_kmh", "source_file", "landed_at"]
BUCKET_KEYS = ["_tk_null", "_tk", "_tb_major", "_tb_minor"]
_BEFORE_ALL = -(2 ** 62)


def track_order(cols: list[str]) -> list[str]:
    return [c for c in TRACK_ORDER if c in cols]


def _order_sql(order: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in order)


WITHIN = "PARTITION BY _tk_null, _tk, _tb_major, _tb_minor"
ACROSS = "PARTITION BY _tk_null, _tk ORDER BY _tb_major, _tb_minor"


def with_track_buckets(df: DataFrame, entity: str = "truck_id", ts: str = "event_ts",
                       bucket_seconds: int = 3600) -> DataFrame:
    return df.selectExpr(
        "*", f"{entity} IS NULL AS _tk_null", f"coalesce(CAST({entity} AS STRING), '') AS _tk",
        f"coalesce(CAST(floor(unix_micros({ts}) / {bucket_seconds * 1_000_000}) AS BIGINT), "
        f"{_BEFORE_ALL}L) AS _tb_major",
        f"CASE WHEN {ts} IS NULL THEN coalesce(substring(event_id, 1, 2), '') ELSE '' END AS _tb_minor")


def _bucketed(df: DataFrame, entity: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Rows with bucket keys, hash-partitioned on them by one explicit exchange.

    Every branch below (the in-bucket window and the per-bucket summary) starts
    from this same exchange, so Spark reuses it and the input is computed once.
    """
    return with_track_buckets(df, entity, ts, bucket_seconds).repartition(*BUCKET_KEYS)


def with_previous_point(df: DataFrame, entity: str = "truck_id", ts: str = "event_ts",
                        carry: tuple[str, ...] = ("lat", "lon", "event_ts"),
                        bucket_seconds: int = 3600) -> DataFrame:
    """Add ``previous_<c>`` for each ``carry`` column: the value on the entity's
    preceding row in track order (NULL for its first row), over its whole history.
    """
    cols = df.columns
    order = track_order(cols)
    b = _bucketed(df, entity, ts, bucket_seconds)
    carry_struct = "named_struct(" + ", ".join(f"'{c}', {c}" for c in carry) + ")"
    # The summary reads every column that the rows have, or pruning would give it another
    # exchange than the window and the whole input would be computed twice.
    rest = "".join(f", '{c}', {c}" for c in cols if c not in order)
    last = ("max(named_struct(" + ", ".join(f"'{c}', {c}" for c in order)
            + f", '_carry', {carry_struct}{rest}))")
    buckets = b.groupBy(*BUCKET_KEYS).agg(F.expr(last).alias("_last")) \
        .selectExpr(*BUCKET_KEYS, f"lag(_last._carry) OVER ({ACROSS}) AS _prev")
    within = f"{WITHIN} ORDER BY {_order_sql(order)}"
    out = b.selectExpr("*", f"row_number() OVER ({within}) = 1 AS _first",
                       *[f"lag({c}) OVER ({within}) AS _lag_{c}" for c in carry])
    return out.join(buckets, BUCKET_KEYS, "left").selectExpr(
        *cols, *[f"CASE WHEN _first THEN _prev.{c} ELSE _lag_{c} END AS previous_{c}" for c in carry])


def with_running_sum(df: DataFrame, value: str, out: str, entity: str = "truck_id",
                     ts: str = "event_ts", bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the sum of the SQL expression ``value`` over the entity's rows
    up to and including this one in track order (a skew-safe cumulative sum)."""
    cols = df.columns
    order = track_order(cols)
    b = _bucketed(df.selectExpr("*", f"CAST({value} AS BIGINT) AS _rs_v"), entity, ts, bucket_seconds)
    offsets = b.groupBy(*BUCKET_KEYS).agg(F.expr("sum(_rs_v)").alias("_rs_tot")).selectExpr(
        *BUCKET_KEYS, f"coalesce(sum(_rs_tot) OVER ({ACROSS} ROWS BETWEEN UNBOUNDED PRECEDING "
                      f"AND 1 PRECEDING), 0L) AS _rs_before")
    within = f"{WITHIN} ORDER BY {_order_sql(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return (b.selectExpr("*", f"sum(_rs_v) OVER ({within}) AS _rs_in")
            .join(offsets, BUCKET_KEYS, "left")
            .selectExpr(*cols, f"CAST(_rs_in + _rs_before AS BIGINT) AS {out}"))


def segment_km(lat="lat", lon="lon", prev_lat="previous_lat", prev_lon="previous_lon") -> Column:
    """Great-circle distance from the previous point; 0.0 for a first point."""
    return F.when(F.col(prev_lat).isNull() | F.col(prev_lon).isNull(), F.lit(0.0)) \
        .otherwise(haversine_km(prev_lat, prev_lon, lat, lon))


SEGMENT_KM_SQL = ("CASE WHEN previous_lat IS NULL OR previous_lon IS NULL THEN 0.0D ELSE "
                  + haversine_km_sql("previous_lat", "previous_lon", "lat", "lon") + " END")


def with_segments(df: DataFrame, entity: str = "truck_id", bucket_seconds: int = 3600) -> DataFrame:
    """Rows plus previous_lat/lon/event_ts and segment_km."""
    out = with_previous_point(df, entity=entity, bucket_seconds=bucket_seconds)
    return out.selectExpr("*", f"{SEGMENT_KM_SQL} AS segment_km")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two timestamps in seconds (fractions kept)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later, earlier) -> Column:
    """Difference in seconds, rounded down."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")
