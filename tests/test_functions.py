"""Column expressions: event-time parsing, distance, coordinate rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine_km
from fleetlake.functions.quality import rejection_reason
from fleetlake.functions.time import batch_no, parse_event_ts, parse_event_ts_sql

UTC = dt.timezone.utc

# Made-up event-time texts and positions covering each accepted and rejected form.
CASES = [
    ("2025-06-02T05:53:05Z", dt.datetime(2025, 6, 2, 5, 53, 5)),
    ("2025-06-02T05:53:05.250Z", dt.datetime(2025, 6, 2, 5, 53, 5, 250000)),
    ("2025-06-02T05:53:05+02:00", dt.datetime(2025, 6, 2, 3, 53, 5)),
    ("2025-06-02T23:30:00-02:00", dt.datetime(2025, 6, 3, 1, 30, 0)),
    ("2025-06-02 06:17:25", dt.datetime(2025, 6, 2, 6, 17, 25)),
    ("2025-06-31T00:00:00Z", None),
    ("2025-06-02T25:00:00Z", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    ("20250602", None),
    ("2025-06-02", None),
    ("not-a-time", None),
    (None, None),
]


def _naive_utc(v):
    if v is None:
        return None
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


@pytest.mark.parametrize("use_sql", [False, True])
def test_parse_event_ts(spark, use_sql):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "event_ts string")
    col = F.expr(parse_event_ts_sql("event_ts")) if use_sql else parse_event_ts("event_ts")
    got = [r[0] for r in df.select(col).collect()]
    assert [_naive_utc(g) for g in got] == [e for _, e in CASES]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 1.0),
                                (10.0, 10.0, 10.0, 10.0), (None, 1.0, 1.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 2) == 20015.09
    assert round(got[1], 2) == 111.19
    assert round(got[2], 6) == 111.194927
    assert got[3] == 0.0
    assert got[4] is None


def test_rejection_reason_order(spark):
    rows = [(125.0, -250.0), (None, 0.0), (0.0, None), (90.0, 180.0), (-90.0, -180.0),
            (90.000001, 0.0), (0.0, 360.0), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(rejection_reason()).collect()]
    assert got == ["INVALID_LATITUDE", "INVALID_LATITUDE", "INVALID_LONGITUDE", None, None,
                   "INVALID_LATITUDE", "INVALID_LONGITUDE", None]


def test_batch_no_counts_landing_hours(spark):
    df = spark.createDataFrame([("2025-06-02 00:00:00",), ("2025-06-02 00:59:59",), ("2025-06-03 01:00:00",)],
                               "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [r[0] for r in df.select(batch_no("t")).collect()] == [0, 0, 25]


def test_event_time_refuses_a_final_line_feed(spark):
    df = spark.createDataFrame([("2025-06-02T00:00:00\n",), ("2025-06-02T00:00:00",)], "t string")
    assert [r[0] is None for r in df.selectExpr(parse_event_ts_sql("t")).collect()] == [True, False]
