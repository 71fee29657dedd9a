"""A hand-computed two-batch case through refinement and the truck-day summary.

The rows are made up for the test: trucks T1, T2 in the dimension, T9 unknown.
One degree along the equator is 111.194927 km.
"""

import datetime as dt

import pytest

from fleetlake.plans.gold import summarize_truck_days
from fleetlake.plans.silver import refine
from fleetlake.schemas import DELIVERED, TRUCK_DIMENSION

B0 = dt.datetime(2024, 1, 2, 1, 10)   # both landing hours fall after the events
B1 = dt.datetime(2024, 1, 2, 3, 10)

ROWS = [
    ("e1", "T1", "2024-01-01T23:00:00Z", 0.0, 0.0, 10.0, "f0", B0),
    ("e2", "T1", "2024-01-01T23:30:00Z", 0.0, 1.0, 20.0, "f0", B0),
    ("e2", "T1", "2024-01-01T23:30:00Z", 0.0, 1.0, 20.0, "f0", B0),
    ("e3", "T1", "2024-01-02T00:30:00Z", 0.0, 2.0, 30.0, "f0", B0),
    ("e4", "T1", "2024-01-01T23:10:00Z", 125.0, -250.0, 40.0, "f0", B0),
    ("e5", "T1", "2024-01-01T23:20:00Z", 0.0, None, 40.0, "f0", B0),
    ("e6", "T2", "2024-01-01T00:00:00Z", 90.0, 180.0, None, "f0", B0),
    ("e7", "T9", "2024-01-01T00:00:00Z", -90.0, -180.0, 50.0, "f0", B0),
    ("e1", "T1", "2024-01-01T23:00:00Z", 0.0, 0.0, 10.0, "f1", B1),
    ("e8", "T1", "2024-01-01T23:45:00Z", 0.0, 1.5, 60.0, "f1", B1),
]


@pytest.fixture(scope="module")
def refined(spark):
    pings = spark.createDataFrame(ROWS, DELIVERED)
    dim = spark.createDataFrame([("T1", "Make", "M1", 20000, "Depot", "Region", "Driver"),
                                 ("T2", "Make", "M2", 26000, "Depot", "Region", "Driver")], TRUCK_DIMENSION)
    return refine(pings, dim)


def test_metrics(refined):
    rows = {r["batch_id"]: r for r in refined.metrics.collect()}
    b0, b1 = sorted(rows)
    pick = ("processed_count", "invalid_coordinate_count", "duplicate_count", "silver_inserted_count")
    assert tuple(rows[b0][k] for k in pick) == (8, 2, 2, 5)
    assert tuple(rows[b1][k] for k in pick) == (2, 0, 0, 1)
    for r in rows.values():
        assert (r["invalid_coordinate_count"] + r["duplicates_removed_count"] + r["already_seen_count"]
                + r["silver_inserted_count"]) == r["processed_count"]


def test_quarantine_reasons(refined):
    got = {r["event_id"]: r["rejection_reason"] for r in refined.quarantine.collect()}
    assert got == {"e4": "INVALID_LATITUDE", "e5": "INVALID_LONGITUDE"}


def test_truck_days(refined):
    gold = {(r["truck_id"], r["event_date"].day): r for r in summarize_truck_days(refined.silver).collect()}
    t1d1, t1d2 = gold[("T1", 1)], gold[("T1", 2)]
    assert (t1d1["total_events"], t1d1["avg_speed_kmh"], t1d1["max_speed_kmh"], t1d1["min_speed_kmh"]) == \
        (3, 30.0, 60.0, 10.0)
    assert t1d1["distance_km"] == 166.79 and t1d1["active_hours"] == 0.75
    assert (t1d2["total_events"], t1d2["distance_km"], t1d2["active_hours"]) == (1, 55.6, 0.0)
    t2 = gold[("T2", 1)]
    assert (t2["avg_speed_kmh"], t2["max_speed_kmh"], t2["distance_km"], t2["active_hours"]) == \
        (None, None, 0.0, 0.0)
    t9 = gold[("T9", 1)]
    assert (t9["make"], t9["avg_speed_kmh"], t9["distance_km"]) == (None, 50.0, 0.0)


def test_first_batch_only(spark):
    pings = spark.createDataFrame([r for r in ROWS if r[7] == B0], DELIVERED)
    dim = spark.createDataFrame([("T1", "Make", "M1", 20000, "Depot", "Region", "Driver")], TRUCK_DIMENSION)
    gold = {(r["truck_id"], r["event_date"].day): r
            for r in summarize_truck_days(refine(pings, dim).silver).collect()}
    assert (gold[("T1", 1)]["total_events"], gold[("T1", 1)]["distance_km"], gold[("T1", 1)]["active_hours"]) == \
        (2, 111.19, 0.5)
    assert gold[("T1", 2)]["distance_km"] == 111.19


def test_null_ids_collapse_per_batch(spark):
    # made-up rows: two NULL ids in each of two batches
    rows = [(None, "T1", "2024-01-01T10:00:00Z", 1.0, 1.0, 1.0, "f0", B0),
            (None, "T1", "2024-01-01T10:05:00Z", 1.0, 1.0, 1.0, "f0", B0),
            (None, "T1", "2024-01-01T11:00:00Z", 1.0, 1.0, 1.0, "f1", B1),
            (None, "T1", "2024-01-01T11:05:00Z", 1.0, 1.0, 1.0, "f1", B1)]
    dim = spark.createDataFrame([], TRUCK_DIMENSION)
    out = refine(spark.createDataFrame(rows, DELIVERED), dim)
    assert out.silver.count() == 2
    assert sum(r["duplicate_count"] for r in out.metrics.collect()) == 0
