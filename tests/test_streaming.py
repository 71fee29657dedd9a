"""Stream jobs: restarts, replays, idempotent reruns and the watermark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.gold import summarize_truck_days
from fleetlake.plans.silver import refine
from fleetlake.session import new_work_dir
from fleetlake.sources.landing import landing_records
from fleetlake.streaming import ingest as I
from fleetlake.streaming import upserts as U
from fleetlake.streaming import windows as W
from tests.compare import assert_same, spark_pdf

CUT = "2025-06-16 00:00:00"


class Boom(RuntimeError):
    pass


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def pings(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/gps_pings.parquet")


def _deliver(df, folder, first):
    cond = F.col("landed_at") < F.lit(CUT).cast("timestamp")
    df.filter(cond if first else ~cond).write.mode("append").parquet(folder)


def test_ingest_takes_each_file_once(spark, small_dir):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    root = new_work_dir(spark, "t-ingest")
    paths = I.IngestPaths.under(f"{root}/out")
    _deliver(files, f"{root}/landing", True)
    I.ingest_landing(spark, I.raw_parquet_files(spark, f"{root}/landing"), paths)
    _deliver(files, f"{root}/landing", False)
    I.ingest_landing(spark, I.raw_parquet_files(spark, f"{root}/landing"), paths)
    I.ingest_landing(spark, I.raw_parquet_files(spark, f"{root}/landing"), paths)
    cols = ["event_id", "truck_id", "event_ts", "lat", "lon", "speed_kmh", "source_file", "landed_at"]
    assert _rows(I.raw_records(spark, paths).select(*cols)) == _rows(landing_records(files).select(*cols))
    assert I.ingested_files(spark, paths).count() == files.count()


def test_hourly_counts_stream_drops_rows_behind_watermark(spark):
    # made-up clean events delivered in three micro-batches
    root = new_work_dir(spark, "t-watermark")
    src, out, ck = f"{root}/silver", f"{root}/counts", f"{root}/ck"
    schema = "truck_id string, event_ts timestamp, speed_kmh double"

    def deliver(rows):
        spark.createDataFrame([(t, dt.datetime.fromisoformat(s), v) for t, s, v in rows], schema) \
            .write.mode("append").parquet(src)
        W.run_to_table(spark, W.hourly_counts_stream(spark.readStream.schema(schema).parquet(src)), out, ck)

    deliver([("T1", "2025-06-02 10:10:00", 10.0), ("T1", "2025-06-02 13:30:00", 20.0)])
    deliver([("T1", "2025-06-02 10:50:00", 30.0), ("T1", "2025-06-02 11:20:00", 40.0)])
    deliver([("T1", "2025-06-02 16:00:00", 50.0)])
    got = {r["window_start"].hour: r["pings"] for r in spark.read.parquet(out).collect()}
    # the watermark after the first batch is 11:30: the 10:00 window is closed,
    # so the late 10:50 row is dropped; 11:00 and 13:00 windows are emitted later
    assert got == {10: 1, 11: 1, 13: 1}


def test_latest_position_upsert_is_replay_stable(spark, small_dir, pings):
    dim = spark.read.parquet(f"{small_dir}/truck_details.parquet")
    silver = refine(pings, dim).silver
    table = f"{new_work_dir(spark, 't-latest')}/latest"
    early = silver.filter(F.col("landed_at") < F.lit(CUT).cast("timestamp"))
    late = silver.filter(F.col("landed_at") >= F.lit(CUT).cast("timestamp"))
    U.upsert_latest_positions(spark, early, table)
    U.upsert_latest_positions(spark, late, table)
    once = _rows(U.read_latest_positions(spark, table))
    U.upsert_latest_positions(spark, late, table)
    assert _rows(U.read_latest_positions(spark, table)) == once
    from fleetlake.plans.reports import latest_truck_position
    assert once == _rows(latest_truck_position(silver))


def test_truck_day_upsert_matches_full_summary(spark, small_dir, pings):
    dim = spark.read.parquet(f"{small_dir}/truck_details.parquet")
    silver = refine(pings, dim).silver.checkpoint()
    table = f"{new_work_dir(spark, 't-days')}/days"
    early = silver.filter(F.col("landed_at") < F.lit(CUT).cast("timestamp"))
    late = silver.filter(F.col("landed_at") >= F.lit(CUT).cast("timestamp"))
    U.write_truck_days(summarize_truck_days(early), table)
    U.upsert_truck_days(spark, late, silver, table)
    U.upsert_truck_days(spark, late, silver, table)
    assert_same(U.read_truck_days(spark, table), spark_pdf(summarize_truck_days(silver)), "upsert")


def test_sliding_and_session_streams_equal_batch_plans(spark, small_dir, pings):
    dim = spark.read.parquet(f"{small_dir}/truck_details.parquet")
    silver = refine(pings, dim).silver
    root = new_work_dir(spark, "t-windows")
    src = f"{root}/silver"
    early = F.col("landed_at") < F.lit(CUT).cast("timestamp")
    silver.filter(early).write.parquet(src)
    def stream():
        return spark.readStream.schema(silver.schema).parquet(src)
    W.run_to_table(spark, W.sliding_speed(stream()), f"{root}/sliding", f"{root}/ck1", mode="complete")
    W.run_to_table(spark, W.session_trips_stream(stream()), f"{root}/sessions", f"{root}/ck2", mode="complete")
    silver.filter(~early).write.mode("append").parquet(src)
    W.run_to_table(spark, W.sliding_speed(stream()), f"{root}/sliding", f"{root}/ck1", mode="complete")
    W.run_to_table(spark, W.session_trips_stream(stream()), f"{root}/sessions", f"{root}/ck2", mode="complete")
    assert_same(spark.read.parquet(f"{root}/sliding"), spark_pdf(W.sliding_speed(silver)), "sliding")
    assert_same(spark.read.parquet(f"{root}/sessions"), spark_pdf(W.session_trips(silver)), "sessions")
