"""Physical plan properties: no Python UDFs, one shuffle for deduplication,
pruned scans, and no single-task sort of a whole truck's history."""

import inspect
import re

import pytest

from fleetlake.plans import queries as Q

SKIP = {"infer_landing_schema", "add_vehicle_type_column", "load_truck_dimension", "export_truck_days_by_date"}
NAMES = sorted(n for n, f in inspect.getmembers(Q, inspect.isfunction)
               if f.__module__ == Q.__name__ and not n.startswith("_") and n not in SKIP)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, name


def test_silver_dedup_scans_and_shuffles_once(spark, small_dir):
    plan = _plan(Q.refined_silver(spark, small_dir))
    on_key = [line for line in plan.splitlines() if "Exchange hashpartitioning(_grp" in line]
    assert len(on_key) == 1
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "gps_pings" in line]
    assert len(scans) == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(Q.latest_truck_position(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "gps_pings" in line]
    assert scans and all("ReadSchema" in s for s in scans)
    df = Q.file_ingest_audit(spark, small_dir)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("speed_kmh" not in s for s in schemas)


def test_truck_windows_are_bucketed(spark, small_dir):
    plan = _plan(Q.ping_segment_distances(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line and "truck_id" in line]
    assert not any("windowspecdefinition(truck_id#" in w and "_tb_major" not in w for w in windows)
    assert "_tb_major" in plan


@pytest.mark.parametrize("name", ["ping_segment_distances"])
def test_tracks_compute_their_input_once(spark, small_dir, name):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        df = getattr(Q, name)(spark, small_dir)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("FileScan parquet" in line and "gps_pings" in line for line in plan.splitlines()) == 1
    assert "ReusedExchange" in plan
