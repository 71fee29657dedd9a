"""Dimension loads: refused loads, insert-only application, idempotent changes."""

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fleetlake.operators.dimension import apply_loads, validate_loads
from fleetlake.schemas import TRUCK_DIMENSION
from fleetlake.session import new_work_dir
from fleetlake.sources.dimension_table import (
    add_column_if_missing,
    apply_loads_to_table,
    create_dimension_if_absent,
    read_dimension,
)

LOADS = StructType([StructField("load_id", LongType()), StructField("loaded_at", TimestampType()),
                    StructField("truck_id", StringType()), StructField("make", StringType()),
                    StructField("model", StringType()), StructField("capacity_lbs", LongType()),
                    StructField("home_depot", StringType()), StructField("region", StringType()),
                    StructField("driver", StringType()), StructField("vehicle_type", StringType())])


def _load(load_id, truck, make="M", vtype=None):
    return (load_id, None, truck, make, "X", 1, "D", "R", "P", vtype)


@pytest.fixture()
def inputs(spark):
    # made-up dimension and loads
    dim = spark.createDataFrame([("T1", "Old", "X", 1, "D", "R", "P")], TRUCK_DIMENSION)
    loads = spark.createDataFrame([
        _load(1, "T1", "New"), _load(1, "T2", vtype="reefer"),            # accepted: T2 new, T1 kept as is
        _load(2, "T3"), _load(2, "T3"),                                    # refused: repeated key
        _load(3, "T4"), _load(3, None),                                    # refused: NULL key
        _load(4, "T2", "Changed"), _load(4, "t2 "), _load(4, "T5"),       # accepted: t2 and T5 new
    ], LOADS)
    return dim, loads


def test_apply_loads(inputs):
    dim, loads = inputs
    got = {r["truck_id"]: (r["make"], r["vehicle_type"]) for r in apply_loads(dim, loads).collect()}
    assert got == {"T1": ("Old", None), "T2": ("M", "reefer"), "t2 ": ("M", None), "T5": ("M", None)}


def test_validate_loads(inputs):
    dim, loads = inputs
    got = {r["load_id"]: (r["row_count"], r["null_key_count"], r["repeated_key_count"], r["accepted"],
                          r["new_truck_count"]) for r in validate_loads(dim, loads).collect()}
    assert got == {1: (2, 0, 0, True, 1), 2: (2, 0, 1, False, 0), 3: (2, 1, 0, False, 0),
                   4: (3, 0, 0, True, 2)}


def test_stored_table_is_idempotent(spark, inputs):
    dim, loads = inputs
    path = new_work_dir(spark, "dim-test")
    assert create_dimension_if_absent(spark, path, dim)
    assert not create_dimension_if_absent(spark, path, dim)
    assert add_column_if_missing(spark, path, "vehicle_type")
    assert not add_column_if_missing(spark, path, "VEHICLE_TYPE")
    apply_loads_to_table(spark, path, loads)
    once = sorted(tuple(r) for r in read_dimension(spark, path).collect())
    apply_loads_to_table(spark, path, loads)
    assert sorted(tuple(r) for r in read_dimension(spark, path).collect()) == once
    assert len(once) == 4 and read_dimension(spark, path).columns[-1] == "vehicle_type"


def test_null_key_refused(spark):
    path = new_work_dir(spark, "dim-null")
    bad = spark.createDataFrame([(None, "M", "X", 1, "D", "R", "P")],
                                "truck_id string, make string, model string, capacity_lbs bigint, "
                                "home_depot string, region string, driver string")
    with pytest.raises(Exception):
        create_dimension_if_absent(spark, path, bad)
