"""Approximate and sampled reports stay within their stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import queries as Q
from fleetlake.plans.silver import refine


@pytest.fixture(scope="module")
def silver(spark, mid_dir):
    pings = spark.read.parquet(f"{mid_dir}/gps_pings.parquet")
    return refine(pings, spark.read.parquet(f"{mid_dir}/truck_details.parquet")).silver.checkpoint()


def _rank_ok(values, q, est):
    values = sorted(values)
    n = len(values)
    lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
    ranks = [i + 1 for i, v in enumerate(values) if v == est]
    return any(lo <= r <= hi for r in ranks)


def test_distinct_trucks_per_region_day(spark, mid_dir):
    got = {(r[0], r[1]): r[2] for r in Q.approx_distinct_trucks_per_region_day(spark, mid_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in Q.refined_silver(spark, mid_dir)
             .filter("event_ts IS NOT NULL AND truck_id IS NOT NULL")
             .groupBy("region", F.to_date("event_ts")).agg(F.countDistinct("truck_id")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_speed_quantiles_have_bounded_rank_error(spark, mid_dir, silver):
    speeds = {}
    for t, v in silver.filter("speed_kmh IS NOT NULL AND truck_id IS NOT NULL").select("truck_id", "speed_kmh").collect():
        speeds.setdefault(t, []).append(v)
    rows = Q.approx_speed_quantiles_per_truck(spark, mid_dir).collect()
    assert {r["truck_id"] for r in rows} == set(speeds)
    for r in rows:
        vals = speeds[r["truck_id"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["truck_id"], col)


def test_distinct_event_ids_per_day(spark, mid_dir):
    got = {r[0]: (r[1], r[2]) for r in Q.approx_distinct_event_ids_per_day(spark, mid_dir).collect()}
    parsed = Q.parse_ping_times(spark, mid_dir).filter("event_ts IS NOT NULL AND event_id IS NOT NULL")
    exact = {r[0]: (r[1], r[2]) for r in parsed.groupBy(F.to_date("event_ts"))
             .agg(F.count(F.lit(1)), F.countDistinct("event_id")).collect()}
    assert got.keys() == exact.keys()
    for d, (rows, ids) in exact.items():
        assert got[d][0] == rows and abs(got[d][1] - ids) <= 0.02 * ids


def test_heavy_hitters(spark, mid_dir):
    pings = spark.read.parquet(f"{mid_dir}/gps_pings.parquet")
    total = pings.count()
    counts = {r[0]: r[1] for r in pings.groupBy("truck_id").count().collect() if r[0] is not None}
    got = {r["truck_id"]: r["rows_estimate"] for r in Q.approx_heavy_hitter_trucks(spark, mid_dir).collect()}
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.009 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * total


def test_audit_sample_size(spark, mid_dir):
    n = spark.read.parquet(f"{mid_dir}/gps_pings.parquet").count()
    k = Q.sample_pings_for_audit(spark, mid_dir).count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_sample_per_truck_counts(spark, mid_dir, silver):
    sizes = {r[0]: r[1] for r in silver.filter("truck_id IS NOT NULL").groupBy("truck_id").count().collect()}
    got = {r[0]: r[1] for r in Q.sample_pings_per_truck(spark, mid_dir).groupBy("truck_id").count().collect()}
    assert got == {t: min(n, 100) for t, n in sizes.items()}


def test_daily_distance_quantiles(spark, mid_dir):
    gold = Q.summarize_truck_days(spark, mid_dir).filter("event_date IS NOT NULL")
    values = {}
    for reg, km in gold.select("region", "distance_km").collect():
        values.setdefault(reg, []).append(km)
    for r in Q.approx_daily_distance_quantiles(spark, mid_dir).collect():
        vals = values[r["region"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])


def test_arrival_delay_quantiles(spark, mid_dir):
    pings = spark.read.parquet(f"{mid_dir}/gps_pings.parquet")
    delays = {}
    for landed, ts in (Q.parse_ping_times(spark, mid_dir).join(
            pings.select("source_file", "landed_at").distinct(), "source_file")
            .filter("event_ts IS NOT NULL").select("landed_at", "event_ts").collect()):
        delays.setdefault(landed.date(), []).append((landed - ts).total_seconds())
    for r in Q.approx_arrival_delay_quantiles(spark, mid_dir).collect():
        vals = delays[r["landed_date"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r["landed_date"], col)
