"""Event-time aggregations over clean events, streaming and batch.

The aggregation functions accept a streaming or a batch DataFrame. The stream
jobs add a watermark (hourly counts) or run without one (sliding windows,
sessions, first sightings) and keep state in Spark's checkpointed state store.
For a backfill over the whole history, the ``*_by_batch`` functions compute the
result a stream produces when each landing hour is one micro-batch, as one
batch plan (per-batch watermarks come from a small per-batch summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators.tracks import with_previous_point, with_running_sum


def _events(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_ts").isNotNull() & F.col("truck_id").isNotNull())


def hourly_counts(events: DataFrame) -> DataFrame:
    w = F.window("event_ts", "1 hour")
    return (events.groupBy("truck_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("pings"), F.avg("speed_kmh").alias("avg_speed_kmh"))
            .select("truck_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pings", "avg_speed_kmh"))


def hourly_counts_stream(silver_stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Streaming hourly counts; a window is emitted once the watermark passes it
    and rows for windows already behind the watermark are dropped."""
    return hourly_counts(_events(silver_stream).withWatermark("event_ts", delay))


def hourly_counts_by_batch(silver: DataFrame, delay_seconds: int = 7200) -> DataFrame:
    """Hourly counts as a stream with one micro-batch per landing hour gives.

    Before batch b the watermark is the latest event time of all earlier
    batches minus ``delay_seconds``; a row whose hour window ends at or before
    it is dropped. The running maximum is taken over a one-row-per-landing-hour
    summary (its size follows the time span, not the data volume), which is the
    only input of the unpartitioned window; the rows themselves are joined to
    it by batch and aggregated in parallel.
    """
    ev = _events(silver)
    per_batch = ev.groupBy("batch_no").agg(F.max("event_ts").alias("_bmax"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_no", (F.max("_bmax").over(earlier)
                                          - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_wm"))
    win_end = F.date_trunc("hour", "event_ts") + F.expr("INTERVAL 1 HOUR")
    kept = ev.join(marks, "batch_no", "left").filter(F.col("_wm").isNull() | (win_end > F.col("_wm")))
    return hourly_counts(kept.drop("_wm"))


def sliding_speed(events: DataFrame, size: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    w = F.window("event_ts", size, slide)
    return (_events(events).groupBy("truck_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("pings"), F.avg("speed_kmh").alias("avg_speed_kmh"),
                 F.max("speed_kmh").alias("max_speed_kmh"))
            .select("truck_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pings", "avg_speed_kmh", "max_speed_kmh"))


def session_trips_stream(silver_stream: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Streaming event-time sessions per truck (Spark session windows)."""
    s = F.session_window("event_ts", gap)
    return (_events(silver_stream).groupBy("truck_id", s.alias("s"))
            .agg(F.count(F.lit(1)).alias("pings"), F.max("speed_kmh").alias("max_speed_kmh"))
            .select("truck_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "pings", "max_speed_kmh"))


def session_trips(silver: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions over the whole history, split where the silence reaches the gap.

    Uses the bucketed track operators rather than a per-truck sort, so a truck
    with a large share of rows is spread over many tasks.
    """
    base = _events(silver).select("event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh",
                                  "source_file", "landed_at")
    prev = with_previous_point(base, carry=("event_ts",))
    gap = F.unix_micros("event_ts") - F.unix_micros("previous_event_ts")
    starts = F.col("previous_event_ts").isNull() | (gap >= gap_seconds * 1_000_000)
    runs = with_running_sum(prev.withColumn("_start", starts),
                            "CASE WHEN _start THEN 1 ELSE 0 END", "_session")
    out = runs.groupBy("truck_id", "_session").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("_last"),
        F.count(F.lit(1)).alias("pings"), F.max("speed_kmh").alias("max_speed_kmh"))
    return out.select("truck_id", "session_start",
                      (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                      "pings", "max_speed_kmh")


def unknown_truck_first_seen(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Each non-NULL truck id absent from the dimension, with its first batch."""
    unknown = silver.filter(F.col("truck_id").isNotNull()).join(dim.select("truck_id"), "truck_id", "left_anti")
    per_batch = unknown.groupBy("truck_id", "batch_no").agg(F.count(F.lit(1)).alias("_n"))
    first = per_batch.groupBy("truck_id").agg(F.min(F.struct("batch_no", "_n")).alias("_f"))
    return first.select("truck_id", F.col("_f.batch_no").alias("first_batch_no"),
                        F.col("_f._n").alias("rows_in_first_batch"))


def run_to_table(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                 mode: str = "append") -> None:
    """Drain a streaming aggregation into a Parquet table, then stop.

    ``append`` uses the file sink (windows emitted once final). ``complete``
    rewrites the whole result per micro-batch, for aggregations without a
    watermark whose rows may still change.
    """
    if mode == "append":
        q = (stream.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    else:
        def write(batch: DataFrame, _id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        q = (stream.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
