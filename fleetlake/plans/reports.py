"""Reports over delivered records, clean events (silver) and truck days (gold).

Every function takes DataFrames and returns a DataFrame; none collects data to
the driver. Per-truck sequences use the bucketed track operators, so a truck
sending a large share of the rows never lands in a single task; per-group
extremes use partial (map-side) aggregation of structs instead of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.quality import coordinates_valid
from fleetlake.functions.time import batch_hour_start, batch_no, parse_event_ts, utc_date
from fleetlake.operators.dedup import asc_nulls_last, duplicate_keys, duplicate_rows
from fleetlake.operators.ranking import rank_desc
from fleetlake.operators.summary import round2
from fleetlake.operators.tracks import (
    TRACK_ORDER,
    seconds_between,
    whole_seconds_between,
    with_previous_point,
    with_running_sum,
    with_segments,
)
from fleetlake.schemas import GOLD_KEYS

PING_COLS = ["event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh", "source_file", "landed_at"]


def _timed(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("event_ts").isNotNull())


def _timed_trucks(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("event_ts").isNotNull() & F.col("truck_id").isNotNull())


def _distinct_nonnull(c: str) -> Column:
    return F.count_distinct(F.col(c))


# ---------------------------------------------------------------- raw records

def parse_ping_times(pings: DataFrame) -> DataFrame:
    return pings.select("event_id", "truck_id", "source_file",
                        F.col("event_ts").alias("event_ts_text"),
                        parse_event_ts("event_ts").alias("event_ts"))


def _batched_valid(pings: DataFrame) -> DataFrame:
    return pings.withColumn("batch_no", batch_no("landed_at")).filter(coordinates_valid())


def batch_duplicate_keys(pings: DataFrame) -> DataFrame:
    return duplicate_keys(_batched_valid(pings)).select("batch_no", "event_id", "copies")


def batch_duplicate_rows(pings: DataFrame) -> DataFrame:
    return duplicate_rows(_batched_valid(pings)).select(*PING_COLS)


def dedup_pings_by_event_id(pings: DataFrame) -> DataFrame:
    """One survivor per event id over the whole table (NULL ids one group).

    A struct minimum with partial aggregation, so even the NULL-id group is
    reduced map-side instead of being gathered into one task.
    """
    ts = parse_event_ts("event_ts")
    key = F.struct(F.col("landed_at").isNull(), F.col("landed_at"), ts.isNull(), ts,
                   *[x for c in ["truck_id", "lat", "lon", "speed_kmh", "source_file"]
                     for x in (F.col(c).isNull(), F.col(c))])
    row = F.struct(*[F.col(c) for c in PING_COLS])
    best = pings.groupBy("event_id").agg(F.min(F.struct(key.alias("k"), row.alias("r"))).alias("_b"),
                                         F.count(F.lit(1)).alias("copies"))
    return best.select(*[F.col(f"_b.r.{c}").alias(c) for c in PING_COLS], "copies")


def conflicting_event_payloads(pings: DataFrame) -> DataFrame:
    payload = ["truck_id", "event_ts", "lat", "lon", "speed_kmh"]
    versions = (pings.filter(F.col("event_id").isNotNull())
                .groupBy("event_id", *payload)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_first"),
                     F.max("landed_at").alias("_last")))
    return (versions.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("deliveries"),
                 F.min("_first").alias("first_landed_at"), F.max("_last").alias("last_landed_at"))
            .filter(F.col("versions") > 1))


def file_ingest_audit(pings: DataFrame) -> DataFrame:
    ts = parse_event_ts("event_ts")
    return pings.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~coordinates_valid()).alias("invalid_rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_event_id_rows"),
        F.count_if(ts.isNull()).alias("bad_time_rows"),
        _distinct_nonnull("truck_id").alias("distinct_trucks"),
        F.min(ts).alias("min_event_ts"), F.max(ts).alias("max_event_ts"))


def truck_quality_scorecard(pings: DataFrame) -> DataFrame:
    ts = parse_event_ts("event_ts")
    per_id = pings.groupBy("truck_id", "event_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~coordinates_valid()).alias("_inv"),
        F.count_if(ts.isNull()).alias("_bad"),
        F.count_if(F.col("speed_kmh").isNull()).alias("_nospeed"))
    agg = per_id.groupBy("truck_id").agg(
        F.sum("_n").alias("delivered"), F.sum("_inv").alias("invalid_coordinates"),
        F.sum("_bad").alias("bad_times"), F.sum("_nospeed").alias("null_speeds"),
        F.count(F.col("event_id")).alias("_ids"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("_n")).otherwise(0)).alias("_null_ids"))
    return agg.select(
        "truck_id", "delivered", "invalid_coordinates", "bad_times", "null_speeds",
        (F.col("delivered") - F.col("_ids") - F.col("_null_ids")).alias("repeated"),
        (F.col("invalid_coordinates") / F.col("delivered")).alias("invalid_share"))


def _delays(pings: DataFrame) -> DataFrame:
    ts = parse_event_ts("event_ts")
    return pings.withColumn("_ts", ts).filter(F.col("_ts").isNotNull()) \
        .withColumn("_delay", seconds_between("landed_at", "_ts"))


def arrival_delay_by_file(pings: DataFrame) -> DataFrame:
    return _delays(pings).groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.min("_delay").alias("min_delay_s"), F.max("_delay").alias("max_delay_s"),
        F.avg("_delay").alias("avg_delay_s"))


def approx_arrival_delay_quantiles(pings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per landing day: exact count and sketch quantiles (rank error <= n/accuracy)."""
    q = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    return (_delays(pings).groupBy(utc_date("landed_at").alias("landed_date"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("landed_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_hitter_trucks(pings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Trucks sending at least ``min_share`` of all rows.

    Counts per truck are combined map-side, so the output is one row per truck
    whatever the skew; the total is a one-row aggregate joined to every truck.
    """
    counts = pings.groupBy("truck_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = pings.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.filter(F.col("truck_id").isNotNull()).crossJoin(F.broadcast(total))
            .withColumn("share_estimate", F.col("rows_estimate") / F.col("_total"))
            .filter(F.col("share_estimate") >= min_share)
            .select("truck_id", "rows_estimate", "share_estimate"))


def approx_distinct_event_ids_per_day(pings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct ids per event day from mergeable HLL sketches (exact when small)."""
    ts = parse_event_ts("event_ts")
    base = pings.withColumn("_ts", ts).filter(F.col("_ts").isNotNull() & F.col("event_id").isNotNull())
    return base.groupBy(utc_date("_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", lg_k)).alias("ids_estimate"))


def sample_pings_for_audit(pings: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Independent draw per row (copies drawn independently), by the row's place in its file.

    The draw is the same however files are split over tasks. ``pings`` is read from files.
    """
    place = F.xxhash64(F.lit(seed), F.element_at(F.split("_metadata.file_path", "/"), -1), "_metadata.row_index")
    return pings.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000)).select(*PING_COLS)


# ---------------------------------------------------------------- clean events

def unknown_truck_pings(silver: DataFrame, dim: DataFrame) -> DataFrame:
    known = dim.select("truck_id")
    per_truck = silver.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("pings"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"))
    unknown = per_truck.join(known, "truck_id", "left_anti")
    norm = (dim.select(F.upper(F.trim("truck_id")).alias("_norm"), "truck_id")
            .groupBy("_norm").agg(F.count(F.lit(1)).alias("_n"), F.min("truck_id").alias("_match")))
    out = unknown.join(norm, F.upper(F.trim(unknown["truck_id"])) == norm["_norm"], "left")
    return out.select("truck_id", "pings", "first_event_ts", "last_event_ts",
                      F.when(F.col("_n") == 1, F.col("_match")).alias("near_match"))


def late_ping_report(silver: DataFrame) -> DataFrame:
    base = _timed(silver).withColumn("event_date", utc_date("event_ts"))
    return (base.groupBy("truck_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(utc_date("landed_at") > F.col("event_date")).alias("late_rows"),
        F.max(whole_seconds_between("landed_at", "event_ts")).alias("max_delay_seconds"))
        .filter(F.col("late_rows") > 0))


def ping_segment_distances(segments: DataFrame) -> DataFrame:
    return segments.select("event_id", "truck_id", "event_ts", "lat", "lon", "previous_lat",
                           "previous_lon", "previous_event_ts", "segment_km")


def out_of_order_pings(silver: DataFrame) -> DataFrame:
    """Rows older than the newest event of the same truck from earlier batches."""
    base = _timed_trucks(silver)
    per_batch = base.groupBy("truck_id", "batch_no").agg(F.max("event_ts").alias("_bmax"))
    before = Window.partitionBy("truck_id").orderBy("batch_no") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_prior", F.max("_bmax").over(before)).drop("_bmax")
    return (base.join(per_batch, ["truck_id", "batch_no"])
            .filter(F.col("event_ts") < F.col("_prior"))
            .select("event_id", "truck_id", "event_ts", "batch_no",
                    whole_seconds_between("_prior", "event_ts").alias("behind_seconds")))


def timestamp_ties(silver: DataFrame) -> DataFrame:
    return (_timed(silver).groupBy("truck_id", "event_ts")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list("event_id")).alias("event_ids"))
            .filter(F.col("rows") >= 2))


def gps_jumps(segments: DataFrame, max_kmh: float = 250.0, same_time_km: float = 0.5) -> DataFrame:
    base = segments.filter(F.col("previous_event_ts").isNotNull() & F.col("event_ts").isNotNull())
    hours = seconds_between("event_ts", "previous_event_ts") / F.lit(3600.0)
    same = F.col("event_ts") == F.col("previous_event_ts")
    out = base.withColumn("implied_kmh", F.when(~same, F.col("segment_km") / hours))
    return (out.filter((F.col("implied_kmh") > max_kmh) | (same & (F.col("segment_km") > same_time_km)))
            .select("event_id", "truck_id", "event_ts", "previous_event_ts", "segment_km", "implied_kmh"))


def ping_gaps(silver: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    prev = with_previous_point(_timed_trucks(silver).select(*PING_COLS), carry=("event_ts",))
    gap = F.unix_micros("event_ts") - F.unix_micros("previous_event_ts")
    return (prev.filter(F.col("previous_event_ts").isNotNull() & (gap > min_gap_seconds * 1_000_000))
            .select("truck_id", F.col("previous_event_ts").alias("gap_start"),
                    F.col("event_ts").alias("gap_end"),
                    whole_seconds_between("event_ts", "previous_event_ts").alias("gap_seconds")))


def _split_runs(rows: DataFrame, starts: str, out: str) -> DataFrame:
    return with_running_sum(rows, f"CASE WHEN {starts} THEN 1 ELSE 0 END", out)


def trip_segmentation(silver: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Trips are split where the time since the previous point exceeds the pause."""
    seg = with_segments(_timed_trucks(silver).select(*PING_COLS))
    gap = F.unix_micros("event_ts") - F.unix_micros("previous_event_ts")
    starts = F.col("previous_event_ts").isNull() | (gap > pause_seconds * 1_000_000)
    seg = seg.withColumn("_start", starts)
    trips = _split_runs(seg, "_start", "_trip")
    return trips.groupBy("truck_id", "_trip").agg(
        F.min("event_ts").alias("trip_start"), F.max("event_ts").alias("trip_end"),
        F.count(F.lit(1)).alias("pings"),
        F.sum(F.when(F.col("_start"), F.lit(0.0)).otherwise(F.col("segment_km"))).alias("distance_km"),
        F.max("speed_kmh").alias("max_speed_kmh")).drop("_trip")


def stop_detection(silver: DataFrame, min_seconds: int = 600) -> DataFrame:
    """Maximal runs of consecutive zero-speed rows lasting at least ``min_seconds``."""
    base = _timed_trucks(silver).select(*PING_COLS)
    moving = "(speed_kmh IS NULL OR speed_kmh <> 0)"
    runs = with_running_sum(base, f"CASE WHEN {moving} THEN 1 ELSE 0 END", "_run").where(f"NOT {moving}")
    first = F.min(F.struct(*[F.col(c) for c in TRACK_ORDER]))
    stops = runs.groupBy("truck_id", "_run").agg(
        F.min("event_ts").alias("stop_start"), F.max("event_ts").alias("stop_end"),
        F.count(F.lit(1)).alias("pings"), first.alias("_first"))
    return (stops.filter(F.unix_micros("stop_end") - F.unix_micros("stop_start") >= min_seconds * 1_000_000)
            .select("truck_id", "stop_start", "stop_end", "pings",
                    F.col("_first.lat").alias("lat"), F.col("_first.lon").alias("lon")))


def speeding_by_truck_day(silver: DataFrame, limit_kmh: float = 100.0) -> DataFrame:
    return (_timed(silver).groupBy("truck_id", utc_date("event_ts").alias("event_date")).agg(
        F.count_if(F.col("speed_kmh") > limit_kmh).alias("speeding_pings"),
        F.count(F.lit(1)).alias("pings"), F.max("speed_kmh").alias("max_speed_kmh"))
        .filter(F.col("speeding_pings") > 0))


def grid_cell_hourly_density(silver: DataFrame) -> DataFrame:
    return _timed(silver).groupBy(
        F.floor(F.col("lat") * 10).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") * 10).cast("long").alias("cell_lon"),
        F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"), _distinct_nonnull("truck_id").alias("trucks"),
        F.avg("speed_kmh").alias("avg_speed_kmh"))


def latest_truck_position(silver: DataFrame) -> DataFrame:
    """Newest row per truck; struct max combines map-side (skew-safe)."""
    best = F.max(F.struct("event_ts", "event_id", "lat", "lon", "speed_kmh"))
    return (_timed_trucks(silver).groupBy("truck_id").agg(best.alias("_b"))
            .select("truck_id", "_b.event_id", "_b.event_ts", "_b.lat", "_b.lon", "_b.speed_kmh"))


def first_last_position_per_truck_day(silver: DataFrame) -> DataFrame:
    key = F.struct("event_ts", "event_id", "lat", "lon")
    return (_timed(silver).groupBy("truck_id", utc_date("event_ts").alias("event_date"))
            .agg(F.min(key).alias("_f"), F.max(key).alias("_l"))
            .select("truck_id", "event_date",
                    F.col("_f.event_ts").alias("first_event_ts"), F.col("_f.lat").alias("first_lat"),
                    F.col("_f.lon").alias("first_lon"), F.col("_l.event_ts").alias("last_event_ts"),
                    F.col("_l.lat").alias("last_lat"), F.col("_l.lon").alias("last_lon")))


def truck_position_as_of(silver: DataFrame) -> DataFrame:
    """Last position within (H - 1h, H] for each hour mark H a truck reported in."""
    trunc = F.date_trunc("hour", "event_ts")
    mark = F.when(F.col("event_ts") == trunc, trunc).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))
    best = F.max(F.struct("event_ts", "event_id", "lat", "lon"))
    return (_timed_trucks(silver).groupBy("truck_id", mark.alias("as_of")).agg(best.alias("_b"))
            .select("truck_id", "as_of", "_b.event_id", "_b.event_ts", "_b.lat", "_b.lon"))


def suspect_coordinate_pings(silver: DataFrame) -> DataFrame:
    zero = (F.col("lat") == 0) & (F.col("lon") == 0)
    bound = F.abs(F.col("lat")) == 90.0
    bound = bound | (F.abs(F.col("lon")) == 180.0)
    reason = F.when(zero, F.lit("ZERO_POINT")).when(bound, F.lit("ON_BOUND"))
    return silver.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("event_id", "truck_id", "event_ts", "lat", "lon", "reason")


def implausible_speed_pings(silver: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    reason = F.when(F.col("speed_kmh") < 0, F.lit("NEGATIVE")).when(F.col("speed_kmh") > max_kmh, F.lit("TOO_HIGH"))
    return silver.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("event_id", "truck_id", "event_ts", "speed_kmh", "reason")


def quarantine_reason_daily(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(utc_date("event_ts").alias("event_date"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("rows"), _distinct_nonnull("truck_id").alias("trucks"))


def dimension_coverage(silver: DataFrame, dim: DataFrame) -> DataFrame:
    per_truck = silver.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("_pings"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct(utc_date("event_ts")).alias("_days"))
    out = dim.select("truck_id").join(per_truck, "truck_id", "left")
    return out.select("truck_id", F.coalesce("_pings", F.lit(0)).cast("long").alias("pings"),
                      "first_event_ts", "last_event_ts",
                      F.coalesce("_days", F.lit(0)).cast("long").alias("active_days"))


def dimension_attribute_variants(dim: DataFrame,
                                 columns=("make", "model", "home_depot", "region", "driver")) -> DataFrame:
    long = dim.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("_a")).select("_a.*")
    long = long.filter(F.col("value").isNotNull()) \
        .withColumn("normalized_value", F.lower(F.trim("value")))
    return (long.groupBy("column_name", "normalized_value")
            .agg(F.array_sort(F.collect_set("value")).alias("variants"), F.count(F.lit(1)).alias("trucks"))
            .filter(F.size("variants") >= 2))


def hourly_fleet_activity_profile(silver: DataFrame) -> DataFrame:
    return _timed(silver).groupBy(
        (F.weekday("event_ts") + 1).alias("day_of_week"), F.hour("event_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pings"), _distinct_nonnull("truck_id").alias("trucks"),
        F.avg("speed_kmh").alias("avg_speed_kmh"))


def approx_distinct_trucks_per_region_day(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    return (_timed_trucks(silver).groupBy("region", utc_date("event_ts").alias("event_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("truck_id", lg_k)).alias("trucks_estimate")))


def approx_speed_quantiles_per_truck(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    base = silver.filter(F.col("speed_kmh").isNotNull() & F.col("truck_id").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    return (base.groupBy("truck_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("truck_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def sample_pings_per_truck(silver: DataFrame, per_truck: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``per_truck`` rows per truck, uniformly at random, reproducibly.

    The random key is a seeded hash of the row, independent of partitioning;
    filtering on ``row_number`` lets Spark keep only the best ``per_truck`` rows
    per truck in each map task before the shuffle, so a hot truck moves at most
    ``per_truck`` rows per task.
    """
    base = silver.filter(F.col("truck_id").isNotNull())
    rnd = F.xxhash64(F.lit(seed), *[F.col(c) for c in PING_COLS])
    w = Window.partitionBy("truck_id").orderBy(rnd, *asc_nulls_last(PING_COLS))
    return (base.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_truck)
            .select("truck_id", "event_id", "event_ts", "lat", "lon", "speed_kmh"))


def truck_lifetime_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct(utc_date("event_ts")).alias("active_days"),
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
        round2(F.sum("segment_km")).alias("distance_km"), F.max("speed_kmh").alias("max_speed_kmh"))


def weekly_truck_summary(segments: DataFrame) -> DataFrame:
    base = _timed(segments).withColumn("_d", utc_date("event_ts"))
    return base.groupBy("truck_id", F.date_trunc("week", "_d").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("_d").alias("active_days"),
        round2(F.sum("segment_km")).alias("distance_km"))


# ---------------------------------------------------------------- truck days

def _dated(gold: DataFrame) -> DataFrame:
    return gold.filter(F.col("event_date").isNotNull())


def fleet_daily_totals(gold: DataFrame) -> DataFrame:
    return _dated(gold).groupBy("event_date").agg(
        _distinct_nonnull("truck_id").alias("trucks"), F.count(F.lit(1)).alias("truck_days"),
        F.sum("total_events").alias("events"), F.sum("distance_km").alias("distance_km"),
        F.sum("active_hours").alias("active_hours"))


def region_depot_rollup(gold: DataFrame) -> DataFrame:
    """Depot, region and fleet levels per day from one rollup (grouping sets)."""
    r = _dated(gold).rollup("event_date", "region", "home_depot").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("truck_days"),
        F.sum("total_events").alias("events"), F.sum("distance_km").alias("distance_km"))
    level = F.when(F.col("_gid") == 0, "depot").when(F.col("_gid") == 1, "region") \
        .when(F.col("_gid") == 3, "all")
    return (r.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("level", "region", "home_depot", "event_date", "truck_days", "events", "distance_km"))


def driver_daily_summary(gold: DataFrame) -> DataFrame:
    return (_dated(gold).filter(F.col("driver").isNotNull()).groupBy("driver", "event_date").agg(
        _distinct_nonnull("truck_id").alias("trucks"), F.sum("total_events").alias("events"),
        F.sum("distance_km").alias("distance_km"), F.sum("active_hours").alias("active_hours")))


def depot_daily_activity(gold: DataFrame) -> DataFrame:
    return _dated(gold).groupBy("home_depot", "event_date").agg(
        _distinct_nonnull("truck_id").alias("trucks"), F.sum("total_events").alias("events"),
        F.sum("distance_km").alias("distance_km"), F.max("max_speed_kmh").alias("max_speed_kmh"))


def _truck_day_distance(gold: DataFrame, extra: list[str]) -> DataFrame:
    base = _dated(gold).filter(F.col("truck_id").isNotNull())
    return base.groupBy(*extra, "event_date", "truck_id").agg(F.sum("distance_km").alias("distance_km"))


def top_trucks_by_daily_distance(gold: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` trucks per day by distance, ties included (rank <= k)."""
    per = _truck_day_distance(gold, [])
    w = Window.partitionBy("event_date").orderBy(F.col("distance_km").desc())
    return (per.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
            .select("event_date", "truck_id", "distance_km", "rank"))


def truck_distance_rank_in_region(gold: DataFrame) -> DataFrame:
    per = _truck_day_distance(gold, ["region"])
    totals = per.groupBy("region", "event_date").agg(F.sum("distance_km").alias("_total"))
    ranked = rank_desc(per, ["region", "event_date"], "distance_km")
    out = ranked.join(totals, [ranked["region"].eqNullSafe(totals["region"]),
                               ranked["event_date"] == totals["event_date"]])
    return out.select(ranked["region"], ranked["event_date"], "truck_id", "distance_km", "rank",
                      F.when(F.col("_total") != 0, F.col("distance_km") / F.col("_total")).alias("share"))


def cumulative_truck_distance(gold: DataFrame) -> DataFrame:
    per = _truck_day_distance(gold, []).withColumnRenamed("distance_km", "day_km")
    w = Window.partitionBy("truck_id").orderBy("event_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("truck_id", "event_date", "day_km", F.sum("day_km").over(w).alias("cumulative_km"))


def make_model_utilization(gold: DataFrame) -> DataFrame:
    return _dated(gold).groupBy("make", "model").agg(
        _distinct_nonnull("truck_id").alias("trucks"), F.count(F.lit(1)).alias("truck_days"),
        F.avg("distance_km").alias("avg_distance_km"), F.avg("active_hours").alias("avg_active_hours"))


def approx_daily_distance_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("distance_km", [0.5, 0.9], accuracy)
    return (_dated(gold).groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def daily_distance_by_vehicle_type(gold_with_type: DataFrame) -> DataFrame:
    return _dated(gold_with_type).groupBy("vehicle_type", "event_date").agg(
        _distinct_nonnull("truck_id").alias("trucks"), F.sum("total_events").alias("events"),
        F.sum("distance_km").alias("distance_km"))


def truck_day_quality_summary(gold: DataFrame, quarantine: DataFrame) -> DataFrame:
    g = gold.groupBy("truck_id", "event_date").agg(
        F.sum("total_events").alias("_events"), F.sum("distance_km").alias("_dist"))
    q = quarantine.groupBy(F.col("truck_id").alias("_qt"), utc_date("event_ts").alias("_qd")) \
        .agg(F.count(F.lit(1)).alias("_q"))
    j = g.join(q, g["truck_id"].eqNullSafe(q["_qt"]) & g["event_date"].eqNullSafe(q["_qd"]), "full")
    return j.select(
        F.when(F.col("_events").isNotNull(), F.col("truck_id")).otherwise(F.col("_qt")).alias("truck_id"),
        F.when(F.col("_events").isNotNull(), F.col("event_date")).otherwise(F.col("_qd")).alias("event_date"),
        F.coalesce("_events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("_dist", F.lit(0.0)).alias("distance_km"),
        F.coalesce("_q", F.lit(0)).cast("long").alias("quarantined"))


def truck_day_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two truck-day summaries."""
    values = ["total_events", "avg_speed_kmh", "max_speed_kmh", "min_speed_kmh", "distance_km",
              "active_hours"]
    o = old.select(*[F.col(k).alias(f"_o_{k}") for k in GOLD_KEYS],
                   *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_in_old"))
    n = new.select(*GOLD_KEYS, *[F.col(v).alias(f"new_{v}") for v in values], F.lit(True).alias("_in_new"))
    cond = None
    for k in GOLD_KEYS:
        c = n[k].eqNullSafe(o[f"_o_{k}"])
        cond = c if cond is None else cond & c
    j = n.join(o, cond, "full")
    differ = None
    for v in values:
        d = ~F.col(f"new_{v}").eqNullSafe(F.col(f"old_{v}"))
        differ = d if differ is None else differ | d
    change = (F.when(F.col("_in_old").isNull(), "ADDED").when(F.col("_in_new").isNull(), "REMOVED")
              .when(differ, "CHANGED"))
    keys = [F.when(F.col("_in_new").isNotNull(), F.col(k)).otherwise(F.col(f"_o_{k}")).alias(k)
            for k in GOLD_KEYS]
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "change", "old_total_events", "new_total_events", "old_distance_km",
                    "new_distance_km"))


# ---------------------------------------------------------------- batch metrics

def daily_quality_trend(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(utc_date(batch_hour_start("batch_id")).alias("landed_date")).agg(
        F.sum("files").alias("files"), F.sum("processed_count").alias("processed"),
        F.sum("invalid_coordinate_count").alias("invalid"),
        F.sum("duplicates_removed_count").alias("removed"),
        F.sum("already_seen_count").alias("already_seen"),
        F.sum("silver_inserted_count").alias("inserted"))


def stream_quality_alerts(metrics: DataFrame, min_rows: int = 20, max_share: float = 0.05) -> DataFrame:
    share = F.col("invalid_coordinate_count") / F.col("processed_count")
    return (metrics.filter((F.col("processed_count") >= min_rows) & (share > max_share))
            .select("batch_id", "files", "processed_count", "invalid_coordinate_count",
                    share.alias("invalid_share")))


# ---------------------------------------------------------------- driver and idle

def driver_speeding_daily(silver: DataFrame, limit_kmh: float = 100.0) -> DataFrame:
    """Per driver and UTC day: readings, readings above the limit, their share and
    the top speed, over clean events of trucks with a known driver."""
    base = silver.where("event_ts IS NOT NULL AND driver IS NOT NULL")
    return base.groupBy("driver", F.to_date("event_ts").alias("event_date")).agg(
        F.expr("count(1)").alias("pings"),
        F.expr(f"count_if(speed_kmh > {limit_kmh})").alias("speeding_pings"),
        F.expr(f"count_if(speed_kmh > {limit_kmh}) / count(1)").alias("speeding_share"),
        F.expr("max(speed_kmh)").alias("max_speed_kmh"))


def truck_idle_share_daily(silver: DataFrame) -> DataFrame:
    """Per truck and UTC day: readings, readings at exactly zero speed and their
    share among readings with a known speed (NULL when none has one)."""
    base = silver.where("event_ts IS NOT NULL")
    return base.groupBy("truck_id", F.to_date("event_ts").alias("event_date")).agg(
        F.expr("count(1)").alias("pings"),
        F.expr("count_if(speed_kmh = 0)").alias("idle_pings"),
        F.expr("try_divide(count_if(speed_kmh = 0), count(speed_kmh))").alias("idle_share"))
