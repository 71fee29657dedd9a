"""Depot stays, nearest depots and drivers at the time, against plain Python."""

import math
import random
from datetime import datetime, timedelta

import pytest

from fleetlake.operators.places import depot_dwell, misattributed_days, observed_depots
from fleetlake.sources.dimension_versions import apply_loads_as_versions, read_versions

SITES = "site_id long, depot string, lat double, lon double, radius_km double"
ATTRS = "truck_id string, make string, model string, capacity_lbs long, home_depot string, region string, driver string"


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1, max(0, h))))


def test_dwell_is_split_at_midnight(spark):
    def t(time: str) -> datetime:
        return datetime.fromisoformat(f"2025-06-{time}")

    rows = [("a", t("02T23:00:00"), 50.0, 10.0, "Main "), ("a", t("03T01:00:00.500"), 50.0, 10.001, "Main "),
            ("a", t("03T02:00:00"), 55.0, 10.0, "Main "), ("a", t("03T03:00:00"), 50.0, 10.0, "Main "),
            ("a", t("04T00:00:00"), 50.0, 10.0, "Main "), ("a", t("04T00:00:00"), 50.0, 10.0, "Main "),
            ("a", t("05T00:00:00.000001"), 50.0, 10.0, "Main "),  # more than a day later
            ("b", t("02T00:00:00"), 0.0, 180.0, "Edge"), ("b", t("03T00:00:00"), 0.0, -179.999, "Edge"), ("c", t("02T00:00:00"), 1.0, 1.0, None)]
    silver = spark.createDataFrame(rows, "truck_id string, event_ts timestamp, lat double, lon double, home_depot string")
    sites = spark.createDataFrame([(1, "MAIN", 50.0, 10.0, 1.0), (2, " main", 50.0, 10.0, 2.0), (3, "edge", 0.0, 180.0, 1.0),
                                   (4, "main", 55.0, 10.0, None), (5, None, 55.0, 10.0, 9.0), (6, "main", 95.0, 10.0, 9.0)], SITES)
    got = {(r.truck_id, str(r.event_date)): (r.home_depot, r.dwell_seconds) for r in depot_dwell(silver, sites).collect()}
    assert got == {("a", "2025-06-02"): ("Main ", 3600.0), ("a", "2025-06-03"): ("Main ", 3600.5 + 21 * 3600),
                   ("b", "2025-06-02"): ("Edge", 86400.0)}


@pytest.mark.parametrize("n_sites", [0, 1, 60])
def test_nearest_depots_equal_a_full_comparison(spark, n_sites):
    rng = random.Random(n_sites)
    sites = [(i, f"{' d' if i % 2 else 'D'}{i % 23}", rng.choice([90.0, -90.0, rng.uniform(-90, 90)]),
              rng.choice([180.0, -180.0, rng.uniform(-180, 180)]), None) for i in range(n_sites)]
    events = [(f"t{i % 40}", rng.choice([90.0, rng.uniform(-90, 90)]), rng.choice([-180.0, 180.0, rng.uniform(-180, 180)]),
               None if i % 40 == 3 else "d1 ") for i in range(1500)]
    want = {}
    for truck, lat, lon, _ in events:
        name = min(((round(km(lat, lon, s[2], s[3]), 9), s[1].strip().upper()) for s in sites), default=(0, None))[1]
        want.setdefault(truck, {}).setdefault(name, 0)
        want[truck][name] += 1
    usable = spark.createDataFrame(sites + [(99, None, 1.0, 1.0, 1.0), (98, "x", 91.0, 0.0, 1.0)], SITES)
    got = observed_depots(spark.createDataFrame(events, "truck_id string, lat double, lon double, home_depot string"), usable)
    for r in got.collect():
        n, name = min((-n, d) for d, n in want[r.truck_id].items())
        assert (r.observed_depot, r.observed_events) == (name, -n if name else 0) and r.events == sum(want[r.truck_id].values())
        assert r.agrees == (None if r.recorded_depot is None or name is None else name == "D1")


def test_versions_and_drivers_at_the_time(spark, tmp_path):
    path, t0 = f"{tmp_path}/versions", datetime(2025, 6, 10)
    dim = spark.createDataFrame([("a", "m", None, 1, "d", "r", "ann"), ("b", "m", "x", 1, "d", "r", None)], ATTRS)
    offered = [(1, 0, "a", None, "ann"), (1, 0, "c", None, "cid"), (2, 1, "a", None, "bob"), (2, 1, None, None, "x"),  # refused
               (3, 2, "a", "van", "bob"), (4, 3, "a", "van", "bob"), (5, 4, "a", None, "ann"), (6, 5, "b", None, "x"), (6, 5, "b", None, "x")]
    loads = spark.createDataFrame([(i, t0 + timedelta(days=d), k, "m", None, 1, "d", "r", who, v) for i, d, k, v, who in offered],
                                  "load_id long, loaded_at timestamp, " + ATTRS + ", vehicle_type string")
    for part in (loads.where("load_id < 4"), loads, loads.where("load_id = 3")):
        apply_loads_as_versions(spark, path, dim, part)
    got = sorted((r.truck_id, r.version, r.driver, r.vehicle_type, r.valid_from, r.valid_to) for r in read_versions(spark, path).collect())
    day = [t0 + timedelta(days=d) for d in range(6)]
    assert got == [("a", 1, "ann", None, None, day[2]), ("a", 2, "bob", "van", day[2], day[4]), ("a", 3, "ann", None, day[4], None),
                   ("b", 1, None, None, None, None), ("c", 1, "cid", None, day[0], None)]
    segments = spark.createDataFrame([("a", day[1], 1.0), ("a", day[2], 2.0), ("a", day[2], 3.5), ("a", day[5], 4.0), ("c", day[1], 5.0),
                                      ("c", datetime(2025, 6, 1), 6.0), ("z", day[1], 7.0), ("b", None, 1.0)],
                                     "truck_id string, event_ts timestamp, segment_km double")
    got = {tuple(r)[0:1] + (str(r.event_date),) + tuple(r)[2:] for r in misattributed_days(segments, dim, read_versions(spark, path)).collect()}
    assert got == {("a", "2025-06-12", "ann", "bob", 2, 5.5), ("c", "2025-06-11", None, "cid", 1, 5.0)}


def test_events_are_computed_once(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/gps_pings.parquet").selectExpr("truck_id", "lat", "lon", "truck_id AS home_depot")
    plan = observed_depots(events, spark.createDataFrame([(1, "d", 1.0, 1.0, 1.0)], SITES))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("parquet") == 1
