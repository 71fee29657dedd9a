"""Where trucks are in relation to depot sites, and who drove them at the time.

A site is ``(depot, lat, lon, radius_km)``. Sites are brought to the events as one row per
depot or per map cell, so a join never multiplies events, and a busy truck is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km_sql
from fleetlake.operators.tracks import with_previous_point

LONGEST_GAP_S = 24 * 3600
CELLS_PER_DEGREE = 1  # 65,341 cells, whatever the number of events
CELL_KM = 158.0  # more than from the middle of a cell to its farthest point, twice
DAY_US = 86_400_000_000


def depot_name(column: str) -> str:
    """SQL by which spellings of one depot are equal."""
    return f"upper(trim({column}))"


def usable_sites(sites: DataFrame) -> DataFrame:
    return sites.where("depot IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").selectExpr(
        f"{depot_name('depot')} AS depot", "lat", "lon", "radius_km")


def depot_dwell(silver: DataFrame, sites: DataFrame) -> DataFrame:
    """Seconds per truck and UTC day between events at the truck's home depot.

    The time between two successive event times counts if the truck is at a site of its depot
    at both, and they are at most a day apart; it is split at midnight. At one event time all
    of the truck's rows have to be there.
    """
    near = haversine_km_sql("lat", "lon", "s.lat", "s.lon")
    by_depot = usable_sites(sites).where("radius_km IS NOT NULL").groupBy("depot").agg(
        F.collect_list(F.struct("lat", "lon", "radius_km")).alias("sites"))
    rows = silver.where("truck_id IS NOT NULL AND event_ts IS NOT NULL AND home_depot IS NOT NULL")
    times = (rows.withColumn("depot", F.expr(depot_name("home_depot"))).join(by_depot, "depot", "left")
             .selectExpr("truck_id", "event_ts", "home_depot",
                         f"coalesce(exists(sites, s -> {near} <= s.radius_km), false) AS here")
             .groupBy("truck_id", "event_ts").agg(F.min("home_depot").alias("home_depot"), F.expr("bool_and(here)").alias("here"))
             .withColumn("event_id", F.lit(None).cast("string")))
    stays = with_previous_point(times, carry=("event_ts", "here")).where(
        f"here AND previous_here AND unix_micros(event_ts) - unix_micros(previous_event_ts) <= {LONGEST_GAP_S}L * 1000000")
    # At most one midnight lies between the two; what comes before it counts for the day before.
    parts = stays.selectExpr("truck_id", "home_depot", "unix_micros(previous_event_ts) AS t0", "unix_micros(event_ts) AS t1",
                             f"(floor(unix_micros(previous_event_ts) / {DAY_US}) + 1) * {DAY_US} AS midnight").selectExpr(
        "truck_id", "home_depot", "inline(array(struct(t0 AS a, least(t1, midnight) AS b), struct(midnight AS a, t1 AS b)))")
    return parts.where("b > a").groupBy("truck_id", F.expr("to_date(timestamp_micros(a))").alias("event_date")).agg(
        F.min("home_depot").alias("home_depot"), F.expr("sum(b - a) / 1000000.0D").alias("dwell_seconds"))


def nearest_depot(events: DataFrame, sites: DataFrame) -> DataFrame:
    """``events`` with ``depot``, that of the nearest site; of equally near ones the smallest name.

    For each map cell, only sites can be nearest that are at most a cell's width farther from
    its middle than the nearest one. So an event is compared with few sites. The cells cover
    the whole map, as finding those with events would compute the events twice.
    """
    cell = {"cell_lat": f"floor(lat * {CELLS_PER_DEGREE})", "cell_lon": f"floor(lon * {CELLS_PER_DEGREE})"}
    placed = events.withColumns({c: F.expr(e) for c, e in cell.items()})
    every = usable_sites(sites).agg(F.collect_set(F.struct("depot", "lat", "lon")).alias("sites")).scalar()
    middle = [f"(cell_{c} + 0.5D) / {CELLS_PER_DEGREE}" for c in ("lat", "lon")]
    away = haversine_km_sql(*middle, "s.lat", "s.lon")
    across = 360 * CELLS_PER_DEGREE + 1  # the last row and column hold the upper bounds alone
    cells = (events.sparkSession.range((180 * CELLS_PER_DEGREE + 1) * across)
             .selectExpr(f"id div {across} - {90 * CELLS_PER_DEGREE} AS cell_lat",
                         f"id % {across} - {180 * CELLS_PER_DEGREE} AS cell_lon").withColumn("sites", every)
             .selectExpr("*", f"transform(sites, s -> {away}) AS away")
             .selectExpr("cell_lat", "cell_lon", f"filter(sites, (s, i) -> away[i] <= array_min(away) + {CELL_KM}D) AS near"))
    # Differences below a micrometre come from rounding, as between sites at a pole.
    distance = f"round({haversine_km_sql('lat', 'lon', 's.lat', 's.lon')}, 9)"
    return placed.join(F.broadcast(cells), ["cell_lat", "cell_lon"]).selectExpr(
        *events.columns, f"array_min(transform(near, s -> struct({distance} AS km, s.depot AS depot))).depot AS depot")


def observed_depots(silver: DataFrame, sites: DataFrame) -> DataFrame:
    """Per truck the depot that most of its events are nearest to, next to the recorded one."""
    rows = silver.where("truck_id IS NOT NULL").select("truck_id", "lat", "lon", "home_depot")
    counts = nearest_depot(rows, sites).groupBy("truck_id", "depot").agg(
        F.count("*").alias("n"), F.min("home_depot").alias("recorded_depot"))
    best = counts.groupBy("truck_id").agg(F.sum("n").alias("events"), F.min("recorded_depot").alias("recorded_depot"),
                                          F.expr("min(struct(-n AS less, depot))").alias("best"))
    return best.selectExpr("truck_id", "events", "best.depot AS observed_depot",
                           "IF(best.depot IS NULL, 0L, -best.less) AS observed_events", "recorded_depot",
                           f"{depot_name('recorded_depot')} = best.depot AS agrees")


def misattributed_days(segments: DataFrame, dim: DataFrame, versions: DataFrame) -> DataFrame:
    """Truck-days whose recorded driver was not the truck's driver at the time.

    ``versions`` are those of the truck dimension. A truck's versions travel as one array, and
    each event takes the last that held by then.
    """
    held = versions.groupBy("truck_id").agg(F.array_sort(F.collect_list(F.struct("version", "valid_from", "driver"))).alias("held"))
    then = "try_element_at(filter(held, v -> v.valid_from IS NULL OR v.valid_from <= event_ts), -1).driver"
    rows = (segments.where("truck_id IS NOT NULL AND event_ts IS NOT NULL").select("truck_id", "event_ts", "segment_km")
            .join(dim.selectExpr("truck_id", "driver AS recorded_driver"), "truck_id", "left").join(held, "truck_id", "left")
            .selectExpr("truck_id", "to_date(event_ts) AS event_date", "recorded_driver", f"{then} AS actual_driver", "segment_km"))
    return rows.where("NOT (recorded_driver <=> actual_driver)").groupBy(
        "truck_id", "event_date", "recorded_driver", "actual_driver").agg(
        F.count("*").alias("events"), F.sum("segment_km").alias("distance_km"))
