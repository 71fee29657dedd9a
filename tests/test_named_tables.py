"""Separate jobs that meet in named tables."""

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import named_tables as T
from fleetlake.plans.gold import summarize_truck_days
from fleetlake.plans.silver import refine
from fleetlake.sources.landing import landing_records
from fleetlake.streaming.ingest import raw_parquet_files
from tests.compare import assert_same, spark_pdf


def test_jobs_meet_in_one_schema(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet").withColumn("late", F.expr("landed_at >= DATE'2025-06-16'"))
    dim, landing = f"{small_dir}/truck_details.parquet", f"{tmp_path}/landing"
    files.drop("late").limit(0).write.parquet(landing)
    with pytest.raises(Exception):
        T.run_all(T.Lake(spark, "fl_none", str(tmp_path)), raw_parquet_files(spark, landing), f"{tmp_path}/no_dimension")
    assert not (tmp_path / "fl_none").exists()

    lake = T.Lake(spark, "fl_dev", str(tmp_path))
    for part in (None, "NOT late", "late"):
        if part:
            files.where(part).drop("late").write.mode("append").parquet(landing)
        T.run_all(T.Lake(spark, "fl_dev", str(tmp_path)), raw_parquet_files(spark, landing), dim)
        if part is None:
            assert [lake.rows(t) for t in T.TABLES] == [0] * 5
        assert lake.rows(T.REJECTED) + lake.rows(T.CLEAN) <= lake.rows(T.BRONZE)
    records = landing_records(files).drop("ingest_ts")
    want = refine(records, spark.read.parquet(dim))
    assert lake.rows(T.BRONZE) == records.count() and lake.rows(T.REJECTED) == want.quarantine.count()
    assert lake.rows(T.METRICS) == want.metrics.count()
    assert_same(spark.table("fl_dev.silver_gps_events"), spark_pdf(want.silver), "clean events")
    assert_same(spark.table("fl_dev.truck_daily_summary"), spark_pdf(summarize_truck_days(want.silver)), "summary")
    assert T.Lake(spark, "fl_prod", str(tmp_path)).rows(T.CLEAN) == 0
